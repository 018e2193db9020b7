"""Source divergence audit: how far the word use of each source lies from that of its language.

Arrow's compute functions lower, split, encode and count the words of whole batches inside
``mapInArrow``, so that only counts leave a task. Spark merges them by language and term. The terms
that enough documents use are then dealt into shards, each a small matrix of terms by sources, whose
partial distances add up to those between whole sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import words
from riskloom.llm.runtime import prepare, stored

#: What parts terms: runs of ASCII characters other than letters.
GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 30
#: Most telling terms reported for each source.
TOP_TERMS = 50
#: Shares are whole numbers of this, so that equal inputs give equal results on any machine.
SCALE = 1_000_000_000
#: Occurrences that every term has beforehand.
PRIOR = 5
#: Rows of counts that a task gathers before it merges and sends them.
HELD_ROWS = 400_000
SHARD_TERMS = 20_000
#: Cells of a shard's matrix that are compared at once.
BLOCK_CELLS = 2_000_000

_KEYS = ["lang", "source", "term"]


def _counted(part: pa.RecordBatch) -> pa.Table:
    """Occurrences (n) and documents (n_docs) of each term in each group of one slice of documents."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(part.column("text"), "")), pattern=GAPS)
    term = pc.list_flatten(pieces).dictionary_encode()
    lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
    found = pa.table({"row": pc.list_parent_indices(pieces), "term": term.indices})
    found = found.group_by(["row", "term"]).aggregate([([], "count_all")])
    row = found["row"]
    found = pa.table({"lang": lang.indices.take(row), "source": source.indices.take(row), "term": found["term"], "n": found["count_all"]})
    found = found.group_by(_KEYS).aggregate([("n", "sum"), ("n", "count")])
    names = {"lang": lang.dictionary, "source": source.dictionary, "term": term.dictionary}
    columns = {c: names[c].take(found[c].combine_chunks()) for c in _KEYS}
    return pa.table(columns | {"n": found["n_sum"], "n_docs": found["n_count"]}).filter(pc.not_equal(columns["term"], ""))


def _merged(tables: list[pa.Table]) -> pa.Table:
    every = pa.concat_tables(tables).group_by(_KEYS).aggregate([("n", "sum"), ("n_docs", "sum")])
    return every.select([*_KEYS, "n_sum", "n_docs_sum"]).rename_columns([*_KEYS, "n", "n_docs"])


def partial_counts(docs: DataFrame) -> DataFrame:
    """Term counts of parts of ``docs`` (lang, source, text): lang, source, term, n, n_docs.

    A group and term can have several rows, which add up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for part in words.slices(batch):
                held.append(_counted(part))
                if sum(t.num_rows for t in held) > HELD_ROWS:
                    held = [_merged(held)]
                    if held[0].num_rows > HELD_ROWS // 2:
                        yield from held.pop().to_batches(max_chunksize=50_000)
        if held:
            yield from _merged(held).to_batches(max_chunksize=50_000)

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, n_docs long")


def kept_terms(docs: DataFrame, least: int) -> DataFrame:
    """Terms that ``least`` documents of their language hold: lang, term, n, and counts by source."""
    # One shuffle by language and term serves both groupings.
    counts = partial_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return terms.where(F.col("n_docs") >= least).drop("n_docs")


def share(n: str, total: str, terms: str) -> F.Column:
    """A term's smoothed share in billionths, at least 1, without rounding errors or overflow."""
    part = f"cast({SCALE} as decimal(10,0)) * cast({n} + {PRIOR} as decimal(20,0))"
    return 1 + F.expr(f"({part}) div cast({total} + {PRIOR} * {terms} as decimal(20,0))")


def _distances(table: pa.Table) -> pa.Table:
    """Partial distances between all sources of one shard; rows without a term hold a source's least share."""
    source, p = table["source"].combine_chunks().dictionary_encode(), table["p"].to_numpy()
    names, at = source.dictionary, source.indices.to_numpy()
    term = table["term"].combine_chunks().dictionary_encode().indices
    known = term.is_valid().to_numpy(zero_copy_only=False)
    least = np.zeros(len(names), np.int64)
    least[at[~known]] = p[~known]
    row, at, p = term.drop_null().to_numpy(), at[known], p[known]
    order = np.argsort(row, kind="stable")
    row, at, p = row[order], at[order], p[order]
    n, found = int(row[-1]) + 1 if len(row) else 0, np.zeros((len(names), len(names)), np.int64)
    step = max(1, BLOCK_CELLS // len(names))
    for start in range(0, n, step):
        a, b = np.searchsorted(row, [start, start + step])
        block = np.tile(least, (min(step, n - start), 1))
        block[row[a:b] - start, at[a:b]] = p[a:b]
        for i in range(len(names)):
            found[i] += np.abs(block - block[:, i : i + 1]).sum(0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.repeat(table["lang"][0], len(one))
    return pa.table({"lang": lang, "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": found[one, other]})


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between sources of one language, and the terms that mark each source.

    Columns: lang, source, part, item, value (billionths), rank (from 1). Part ``pair`` has a row for each
    other source of the language, with the summed difference of all terms' shares. Part ``term`` has
    the ``top`` terms that a source uses more than its language does. Larger values come first, equal
    ones in the items' order. Terms are runs of letters (every non-ASCII character counts as one), without
    regard to ASCII case, that ``least`` documents of the language hold.

    Nulls in text, lang and source are read as empty strings. Sources without terms still take part; where no
    term is kept, all distances are 0. Repeated rows count each. An empty table gives no rows; other columns are ignored.
    """
    prepare(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(kept_terms(docs, least), "kept-terms")
    by_source = kept.select("lang", "term", "n", F.inline("sources").alias("source", "own"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    own = by_source.groupBy("lang", "source").agg(F.sum("own").alias("own_total"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(own, ["lang", "source"], "left")
    groups = stored(groups.fillna(0, ["terms", "total", "own_total"]), "sources")

    shares = by_source.join(groups, ["lang", "source"]).select("lang", "source", "term", "terms", share("own", "own_total", "terms").alias("p"), share("n", "total", "terms").alias("q"))
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    marks = marks.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)

    shards = F.greatest(F.ceil(F.col("terms") / SHARD_TERMS), F.lit(1))
    dealt = shares.select("lang", F.pmod(F.xxhash64("term"), shards).alias("shard"), "source", "term", "p")
    # A language without kept terms divides 0 by 0; its least shares are never used.
    lowest = F.coalesce(share("0", "own_total", "greatest(terms, 1)"), F.lit(1))
    absent = groups.select("lang", F.explode(F.sequence(F.lit(0), shards - 1).cast("array<long>")).alias("shard"), "source", F.lit(None).cast("string").alias("term"), lowest.alias("p"))
    parts = absent.union(dealt).groupBy("lang", "shard").applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    pairs = pairs.select("lang", "source", "part", "item", "value").withColumn("rank", F.row_number().over(first))
    return pairs.union(marks)
