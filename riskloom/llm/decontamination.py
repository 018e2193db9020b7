"""Benchmark decontamination: find phrases of test items in training documents.

The items' phrases (all runs of ten words) travel to the documents. Each task turns its shard of
documents into symbols, one for each word that the items use, drops stretches too short to hold a
phrase, and builds an FM-index over the rest. All phrases are searched backward in it at once,
and the occurrences' word ranges are merged into removal spans. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import words
from riskloom.llm.fm_index import FMIndex
from riskloom.llm.runtime import prepare

PHRASE_WORDS = 10
#: Bytes of item text that go to the tasks at once; more items are searched block after block.
ITEM_BLOCK_BYTES = 8 << 20
SHARD_BYTES = (4 << 20) - 1

SPANS = "array<struct<start:int,end:int>>"


@dataclass
class Phrases:
    """Distinct phrases of a block of items, as numbers of the words that they use."""

    vocabulary: np.ndarray  # sorted word hashes
    rows: np.ndarray  # a phrase each, filled up on the left
    lengths: np.ndarray
    items: list[np.ndarray]  # of each phrase, as indexes of ids
    ids: list[str | None]


def phrases(items: list[tuple[str | None, str | None]], size: int) -> Phrases:
    found = words.scan(pa.array([text for _, text in items], pa.string()), words.ALNUM)
    vocabulary, numbers = np.unique(found.hashes(), return_inverse=True)
    of: dict[tuple[int, ...], set[int]] = {}
    for i in range(len(items)):
        own = numbers[found.first[i] : found.first[i + 1]].tolist()
        for k in range(max(1, len(own) - size + 1) if own else 0):
            of.setdefault(tuple(own[k : k + size]), set()).add(i)
    rows = np.zeros((len(of), size), np.int64)
    for r, phrase in enumerate(of):
        rows[r, size - len(phrase) :] = phrase
    lengths = np.array([len(p) for p in of], np.int64)
    return Phrases(vocabulary, rows, lengths, [np.array(sorted(x)) for x in of.values()], [i for i, _ in items])


def occurrences(found: words.Words, wanted: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place of a phrase in a shard: its phrase, first word and word after the last."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(wanted.rows) or not len(found.starts):
        return nothing
    h = found.hashes()
    number = np.minimum(np.searchsorted(wanted.vocabulary, h), len(wanted.vocabulary) - 1)
    known = wanted.vocabulary[number] == h
    # Stretches of known words within a document; a phrase lies in one of them.
    fresh = known.copy()
    fresh[1:] &= ~known[:-1]
    fresh[found.first[:-1][found.counts > 0]] |= known[found.first[:-1][found.counts > 0]]
    begins = np.flatnonzero(fresh)
    if not len(begins):
        return nothing
    lengths = np.add.reduceat(known.astype(np.int64), begins)
    long = lengths >= wanted.lengths.min()
    begins, lengths = begins[long], lengths[long]
    if not len(begins):
        return nothing
    # A stretch and a symbol that no phrase holds, again and again.
    room = np.cumsum(lengths + 1) - (lengths + 1)
    where = np.arange(int((lengths + 1).sum())) - np.repeat(room - begins, lengths + 1)
    gaps = room + lengths
    symbols = number[np.minimum(where, len(h) - 1)].astype(np.int64)
    symbols[gaps] = len(wanted.vocabulary)
    index = FMIndex(symbols, len(wanted.vocabulary) + 1)
    low, high = index.search(wanted.rows, wanted.lengths)
    times = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(times)), times)
    suffix = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low, times)
    first = where[index.locate(suffix)]
    return phrase, first, first + wanted.lengths[phrase]


def _search(wanted: Phrases) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, size=SHARD_BYTES):
                found = words.scan(part.column("text"), words.ALNUM)
                phrase, first, last = occurrences(found, wanted)
                owner = np.searchsorted(found.first, first, "right") - 1
                change = np.zeros(len(found.starts) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, last, -1)
                hit = np.cumsum(change)[:-1] > 0
                spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
                ids: list[set] = [set() for _ in range(part.num_rows)]
                for d, p in set(zip(owner.tolist(), phrase.tolist(), strict=True)):
                    ids[d].update(wanted.ids[i] for i in wanted.items[p])
                for d in set(owner.tolist()):
                    a, b = found.first[d], found.first[d + 1]
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].astype(np.int8), [0]))))
                    spans[d] = [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
                schema = part.schema
                old_spans, old_ids = part.column("spans").to_pylist(), part.column("items").to_pylist()
                values = {
                    "n_words": pa.array(found.counts, pa.int64()),
                    "spans": pa.array([merged(x + y) for x, y in zip(old_spans, spans, strict=True)], schema.field("spans").type),
                    "items": pa.array([sorted({*x, *y} - {None}) for x, y in zip(old_ids, ids, strict=True)], schema.field("items").type),
                }
                yield pa.RecordBatch.from_arrays([values.get(f.name, part.column(i)) for i, f in enumerate(schema)], schema=schema)

    return run


def merged(spans: list[dict]) -> list[dict]:
    """The union of word ranges, in order; ranges that touch become one."""
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["end"]:
            out[-1] = {"start": out[-1]["start"], "end": max(out[-1]["end"], s["end"])}
        else:
            out.append(dict(s))
    return out


def find_contamination(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS, block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """``docs`` (with a column text) and, for each row, what it holds of ``items`` (item_id, text).

    Added columns: ``n_words``; ``spans``, the merged word ranges [start, end) that lie within an
    occurrence of a phrase; ``items``, the sorted ids (as strings) of the items that such phrases
    come from. Columns of ``docs`` with these names are replaced.

    A phrase is a run of ``size`` words of an item; an item with fewer, but not none, is one
    phrase. Words are letters and digits without regard to ASCII case. Null and empty texts have
    no words and hold nothing; items without words are held by nothing; an item without an id
    still marks words. Repeated rows each get their own result.
    """
    spark = docs.sparkSession
    prepare(spark)
    items = items.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    held = docs.drop("n_words", "spans", "items").withColumns({
        "n_words": F.lit(0).cast("long"),
        "spans": F.array().cast(SPANS),
        "items": F.array().cast("array<string>"),
    })
    for b in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b)
        wanted = phrases([(r.id, r.text) for r in part.collect()], size)
        held = held.mapInArrow(_search(wanted), held.schema)
    return held


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: words, words hit, items found with a digest of their ids, and the verdict."""
    found = find_contamination(docs.select("doc_id", "text"), items)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
