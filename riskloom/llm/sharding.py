"""Sharding by jump consistent hashing, with a gapless slot for every row of a shard.

A row's key alone decides its shard for any number of shards, without a ring table: the key visits
an increasing chain of shard numbers, and the last one below the number of shards is its own.
Appending a shard moves just the rows whose chain visits it, and only into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.runtime import stored

SHARDS = 24
#: Rows numbered together. A scan task's rows fall into blocks of this size.
BLOCK_BITS = 16
#: Chains nearly always end within so many visits; longer ones go on separately.
USUAL_VISITS = 64


def jump(key: Column, shards: int) -> Column:
    """Struct of ``shard`` (0 to shards - 1) and ``next``, the first shard number beyond that would take the key."""

    def following(shard: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 1) / F.lit(float(1 << 53))
        return F.struct(shard.alias("shard"), F.floor(F.least((shard + 1) / chance, F.lit(1e15))).alias("next"))

    def visit(visits: int, start: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(visits)), start, lambda at, _: F.when(at["next"] < shards, following(at["next"])).otherwise(at))

    usual = visit(min(shards, USUAL_VISITS), following(F.lit(0).cast("long")))
    if shards <= USUAL_VISITS:
        return usual
    return F.when(usual["next"] < shards, visit(shards, usual)).otherwise(usual)


def assign_shards(docs: DataFrame, key: str = "doc_id", shards: int = SHARDS, columns: dict[str, Column] | None = None) -> DataFrame:
    """``key``, shard, grown_shard (with one shard more), slot (from 0 in each shard) and ``columns``.

    Rows with equal keys, null included, share a shard, but every row has a slot of its own.
    ``columns`` are computed from ``docs`` in the same scan; the text itself is never shuffled.
    """
    home = jump(F.col(key), shards)
    placed = stored(
        docs.select(F.col(key), *[c.alias(n) for n, c in (columns or {}).items()], home.alias("home"), F.monotonically_increasing_id().alias("row")).select(
            "*",
            F.col("home.shard").cast("int").alias("shard"),
            F.when(F.col("home.next") == shards, F.lit(shards)).otherwise(F.col("home.shard")).cast("int").alias("grown_shard"),
            F.shiftright("row", BLOCK_BITS).alias("block"),
        ).drop("home"),
        "shards",
    )
    # Number the rows of each block, then add what the shard's earlier blocks hold.
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    numbered = placed.withColumn("place", F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1)
    slots = numbered.join(counts.select("shard", "block", earlier.alias("before")), ["shard", "block"])
    return slots.select(key, *(columns or {}), "shard", "grown_shard", (F.col("place") + F.col("before")).cast("long").alias("slot"))


def shard_report(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every document's size, checksum, shard and slot. A null text has size 8 and the checksum of no bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = assign_shards(docs, "doc_id", shards, {"size": F.octet_length(text).cast("long") + 8, "text_crc32": F.crc32(text)})
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
