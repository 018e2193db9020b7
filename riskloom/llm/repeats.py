"""Repeated passages: find those of fifty words or more that stand in several places.

Every window of fifty words is hashed, and windows that several documents have merge into passages.
A content rule says where windows meet: each is anchored at the smallest hash among its first words
(a minimiser), which is the same wherever the window stands, and goes where the words from there on
send it. Windows side by side mostly share an anchor and travel together; those around words that
stand nowhere else leave without being compared.

What a slice of documents repeats within itself is known before anything is shuffled; it sends
one copy of it for the others to meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import words
from riskloom.llm.runtime import prepare

PASSAGE_WORDS = 50
#: First words of a window, whose hashes choose its anchor.
ANCHOR_SPAN = 32
SLICE_BYTES = (4 << 20) - 1

#: Suffixes by bucket: their hashes and numbers of windows; the windows' hashes, documents and
#: starts. Without suffixes, it has passages that are known already: documents, starts and ends.
_PACKED = "bucket int, suffixes binary, counts binary, windows binary, rows binary, starts binary, ends binary"


def _runs(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` word hashes, each from two halves that may overlap."""
    width = 1
    while width * 2 <= n:
        h = words.mix(h[: len(h) - width] * np.uint64(3) + h[width:]) if len(h) > width else h[:0]
        width *= 2
    return words.mix(h[: len(h) - (n - width)] * np.uint64(5) + h[n - width :] + np.uint64(n)) if len(h) > n - width else h[:0]


def _anchors(h: np.ndarray, span: int) -> np.ndarray:
    """For each position, that of the smallest of the next ``span`` hashes; the first of equals."""
    at = np.arange(len(h))
    width = 1
    while width < span:
        step = min(width, span - width)
        other = at[step:]
        own = at[: len(other)]
        at = np.where(h[other] < h[own], other, own)
        width += step
    return at


def _slice(part: pa.RecordBatch, size: int, span: int, buckets: int) -> Iterator[dict]:
    w = words.scan(part.column("text"), words.SPACED)
    h, owner = w.hashes(), w.owner()
    if len(h) < size:
        return
    windows = _runs(h, size)
    inside = np.flatnonzero(owner[: len(windows)] == owner[size - 1 :])
    anchor = _anchors(h, span)[inside]
    suffix = _runs(h, size - span + 1)[anchor]
    windows, starts, rows = windows[inside], inside - w.first[owner[inside]], part.column("doc_id").to_numpy()[owner[inside]]
    # Windows that several documents here have are known; the first place sends them on to the others.
    order = np.lexsort((owner[inside], windows))
    new = np.ones(len(order), bool)
    new[1:] = windows[order][1:] != windows[order][:-1]
    other = rows[order] != rows[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    group = np.cumsum(new) - 1
    again = np.zeros(len(order), bool)
    again[order] = (np.bincount(group, other) > 0)[group] if len(group) else False
    if again.any():
        row, start, end = _merged(rows[again], starts[again], size)
        yield {"bucket": int(row[0] % buckets), "rows": row.tobytes(), "starts": start.tobytes(), "ends": end.tobytes()}
    first = np.zeros(len(order), bool)
    first[order[new]] = True
    use = first | ~again
    windows, starts, rows, suffix = windows[use], starts[use], rows[use], suffix[use]
    bucket = (suffix % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in range(buckets):
        at = order[ends[b] : ends[b + 1]]
        if len(at):
            s = suffix[at]
            begins = np.flatnonzero(np.concatenate(([True], s[1:] != s[:-1])))
            yield {
                "bucket": b,
                "suffixes": s[begins].tobytes(),
                "counts": np.diff(np.concatenate((begins, [len(s)]))).astype(np.int32).tobytes(),
                "windows": windows[at].tobytes(),
                "rows": rows[at].tobytes(),
                "starts": starts[at].astype(np.int32).tobytes(),
            }


def _merged(rows: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows merged into passages: document, start and end in words."""
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (starts[1:] > starts[:-1] + size)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(rows))[: len(first)] - 1
    return rows[first], starts[first].astype(np.int32), (starts[last] + size).astype(np.int32)


def _compare(table: pa.Table, size: int) -> pa.Table:
    """Passages of one bucket: those known before, and windows around equal suffixes that two documents have."""

    def column(part: pa.Table, name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(part.column(name).to_pylist()), kind)

    known = table.filter(pc.is_null(table.column("suffixes")))
    table = table.filter(pc.is_valid(table.column("suffixes")))
    suffixes, counts = column(table, "suffixes", "<u8"), column(table, "counts", "<i4")
    order = np.argsort(suffixes, kind="stable")
    equal = suffixes[order][1:] == suffixes[order][:-1]
    shared = np.zeros(len(suffixes), bool)
    shared[order[1:][equal]] = shared[order[:-1][equal]] = True
    use = np.repeat(shared, counts)
    rows, starts = column(table, "rows", "<i8")[use], column(table, "starts", "<i4")[use]
    key = column(table, "windows", "<u8")[use]
    _, which = np.unique(key, return_inverse=True)
    low, high = np.full(len(key), np.iinfo(np.int64).max), np.full(len(key), np.iinfo(np.int64).min)
    np.minimum.at(low, which, rows)
    np.maximum.at(high, which, rows)
    again = (low < high)[which]
    found = _merged(rows[again], starts[again], size)
    old = column(known, "rows", "<i8"), column(known, "starts", "<i4"), column(known, "ends", "<i4")
    return pa.table(dict(zip(("doc_id", "start", "end"), map(np.concatenate, zip(old, found, strict=True)), strict=True)))


def repeated_passages(docs: DataFrame, size: int = PASSAGE_WORDS, span: int = ANCHOR_SPAN) -> DataFrame:
    """doc_id, start_word and end_word (exclusive) of every passage that also stands elsewhere.

    A passage is a longest run of words of which each belongs to ``size`` consecutive words that
    another document has too, without regard to ASCII case. Words are parted by white space. Shorter,
    null and empty texts have none. Rows that share a doc_id count as one document, and rows without
    one are left out.
    """
    prepare(docs.sparkSession)
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    binary = ("suffixes", "counts", "windows", "rows", "starts", "ends")
    kinds = pa.schema([("bucket", pa.int32()), *[(n, pa.binary()) for n in binary]])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, size=SLICE_BYTES):
                yield pa.RecordBatch.from_pylist(list(_slice(part, size, span, buckets)), kinds)

    dealt = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(deal, _PACKED)
    found = dealt.groupBy("bucket").applyInArrow(lambda table: _compare(table, size), "doc_id long, start int, end int")

    def extend(done: Column, part: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], part["end"]).alias("end"))
        joins = (F.size(done) > 0) & (part["start"] <= F.try_element_at(done, F.lit(-1))["end"])
        return F.when(joins, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(part)))

    parts = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("parts"))
    whole = F.aggregate("parts", F.array().cast("array<struct<start:int,end:int>>"), extend)
    return parts.select("doc_id", F.explode(whole).alias("p")).select("doc_id", F.col("p.start").alias("start_word"), F.col("p.end").alias("end_word"))
