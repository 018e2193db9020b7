"""Exact top-k search by inner product: every part of the vectors has its own M-tree.

Vectors are dealt out evenly by id, so that copies of one vector spread too. Each query first gets a
score that its answers must reach, from a small sample of the vectors; this prunes every tree from the
start. The trees' answers meet in a ranking of at most k rows for each query and part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.metric_tree import MetricTree
from riskloom.llm.runtime import prepare, stored

SCALE = 1024
TOP = 10
#: Vectors that give the queries their first bound. Results don't depend on it.
SAMPLE = 1024
#: Vectors of one tree, and queries that meet it at once, at most.
PART_VECTORS, PART_QUERIES = 50_000, 10_000
LEAST_PARTS = 24


def whole_numbers(vector: Column) -> Column:
    """floor(1024 * x) of every component; null if the vector or a component is null or not finite."""
    x = F.transform(vector.cast("array<double>"), lambda v: v)
    good = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return F.when(good, F.transform(x, lambda v: F.floor(v * SCALE)))


def _matrix(table: pa.Table, column: str, width: int) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy().reshape(-1, width) if table.num_rows else np.zeros((0, width), np.int64)


def nearest(vectors: DataFrame, queries: Column, k: int = TOP) -> DataFrame:
    """The k best-scoring rows for each row that ``queries`` selects: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding. The score is the inner product of ``whole_numbers``; ties go
    to the smaller vec_id. Rows with a query's own vec_id don't count for it. Vectors without a
    vec_id, and such as ``whole_numbers`` makes null, take no part. Missing components of
    shorter vectors count as 0. Of rows with one vec_id, the smallest vector counts.
    """
    spark = vectors.sparkSession
    prepare(spark)
    usable = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("v"), queries.alias("asks")).where("vec_id is not null and v is not null")
    usable = stored(usable.groupBy("vec_id").agg(F.min("v").alias("v"), F.bool_or("asks").alias("asks")), "vectors")
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, asking, width, longest = usable.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v")), F.max(square)).first()
    if not n or not width:
        width, longest = 1, 0.0
    parts, blocks = max(LEAST_PARTS, -(-n // PART_VECTORS)), max(1, -(-asking // PART_QUERIES))
    padded = F.slice(F.concat("v", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    usable = usable.select("vec_id", padded.alias("v"), "asks")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    sample_ids, sample_vectors = np.array([r.vec_id for r in sample], np.int64), np.array([r.v for r in sample], np.int64).reshape(-1, width)
    # Products of doubles are exact up to 2 ** 53 and much faster.
    number = float if longest < 2**52 else np.int64

    def bounded(batches):
        for batch in batches:
            ids, at = batch.column("vec_id").to_numpy(), _matrix(pa.Table.from_batches([batch]), "v", width)
            scores = (at.astype(number) @ sample_vectors.T.astype(number)).astype(np.int64)
            scores[ids[:, None] == sample_ids] = np.iinfo(np.int64).min
            enough = np.sort(scores, 1)[:, -k] if len(sample_ids) >= k else np.full(len(ids), np.iinfo(np.int64).min)
            yield batch.append_column("least", pa.array(np.maximum(enough, -(2**62)), pa.int64()))

    asked = usable.where("asks").select("vec_id", "v").mapInArrow(bounded, "vec_id long, v array<long>, least long")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        tree = MetricTree(left.column("vec_id").to_numpy(), _matrix(left, "v", width).astype(number), longest)
        asks = _matrix(right, "v", width).astype(number)
        found = [(q, *tree.search(q, v, k, s)) for q, v, s in zip(right.column("vec_id").to_pylist(), asks, right.column("least").to_pylist(), strict=True)]
        return pa.table({
            "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
            "vec_id": pa.array(np.concatenate([i for _, i, _ in found] or [[]]).astype(np.int64)),
            "score": pa.array(np.concatenate([s for _, _, s in found] or [[]]).astype(np.int64)),
        })

    part, block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    stored_side = usable.select(part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "v")
    asking_side = asked.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), block.alias("block"), "vec_id", "v", "least")
    answers = stored_side.groupBy("part", "block").cogroup(asking_side.groupBy("part", "block")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
