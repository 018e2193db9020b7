"""N-gram Jaccard join: link documents whose sets of word shingles are nearly equal.

The join is exact and uses relations between sets to skip work:

* Equal sets are one set; its documents share whatever is found for it.
* Every shingle is counted over the corpus. A set that shares too few of its shingles with any
  other set can have no link and leaves, which removes nearly all unrelated documents.
* The rest are indexed by their rarest shingles. Pairs of an index list that stand too far on in
  their sets to reach the similarity are dropped before their shingles are compared.
* In each list, the set with the most common content is compared first. Sets linked to the same
  such centre are known to be connected, so only pairs without a common centre remain.

Counting runs on compact arrays of hashes, dealt out by hash, never by document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import words
from riskloom.llm.components import smallest_reachable
from riskloom.llm.runtime import prepare, stored, text_bytes

SHINGLE_WORDS = 5
SIMILARITY = Fraction(4, 5)
KEY_BYTES = 16
#: Bytes of each shingle's hash that are shuffled. Of two compared sets with a thousand shingles each, two
#: different ones are taken for the same about once in 300 million pairs.
HASH_BYTES = 6
SLICE_BYTES = (2 << 20) - 1
#: Bytes of text whose shingles are counted in one bucket. Each set names itself in every bucket
#: that it reaches, so that small ones cost more than they hold.
BUCKET_BYTES = 32 << 20
#: Sets that hold a shingle are counted up to here. A slice of documents that alone has as many
#: sends one of them to be counted, and the others past the count.
COMMON = 32
#: Ranges of hashes into which a bucket is cut, so that only one range at a time is sorted.
RANGES = 8


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, list[bytes | None]]]:
    """For each slice of documents: its rows, the sorted shingles of each set, sets' sizes and keys."""
    for part in words.slices(batch, size=SLICE_BYTES):
        hashes, owner = words.shingles(words.scan(part.column("text"), words.SPACED), size)
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        hashes, sizes = hashes[fresh], np.bincount(owner[fresh], minlength=part.num_rows)
        ends = np.cumsum(sizes)
        keys = [hashlib.blake2b(hashes[e - n : e].tobytes(), digest_size=KEY_BYTES).digest() if n else None for n, e in zip(sizes.tolist(), ends.tolist(), strict=True)]
        yield part, hashes, sizes, keys


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles and a key that only equal sets share (null without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, sizes, keys in _sets(batch, size):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "n_shingles", "key"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, key binary")


def _dealt(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """All shingles of all sets, packed by bucket of their hash: one row per bucket and slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task sends each set once, however many copies it reads.
        known: set[bytes | None] = {None}
        for batch in batches:
            for _, hashes, sizes, keys in _sets(batch, size):
                use = np.array([k not in known and not known.add(k) for k in keys])
                rows, own = [i for i, u in enumerate(use) if u], np.repeat(use, sizes)
                hashes = hashes[own] >> np.uint64(64 - 8 * HASH_BYTES)
                owner = np.repeat(np.arange(len(rows), dtype=np.int32), sizes[use])
                _, first, at, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                often = np.where(times[at] >= COMMON, PAST, 1).astype(np.int8)
                often[first[times >= COMMON]] = COMMON
                bucket = np.where(often == PAST, owner, hashes % np.uint64(buckets)).astype(np.int64) % buckets
                yield _packed(hashes, owner, bucket, [keys[i] for i in rows], sizes[use], often)

    return docs.select("text").mapInArrow(run, _PACKED)


#: Marks a shingle that is known to be common and needn't be counted.
PAST = -1
#: Shingle hashes sorted by set, with how many sets each stands for; the sets' keys, sizes and
#: numbers of shingles in this row.
_PACKED = "bucket int, hashes binary, counts binary, keys binary, sizes binary, often binary"


def _packed(hashes: np.ndarray, owner: np.ndarray, bucket: np.ndarray, keys: list[bytes], sizes: np.ndarray, often: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    hashes, owner, bucket, often = hashes[order], owner[order], bucket[order], often[order]
    begins = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(bucket) else np.zeros(0, np.int64)
    table = np.frombuffer(b"".join(keys), f"V{KEY_BYTES}")
    out: list[tuple] = []
    for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(bucket)], strict=False):
        sets, counts = np.unique(owner[a:b], return_counts=True)
        short = np.ascontiguousarray(hashes[a:b].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
        out.append((int(bucket[a]), short.tobytes(), counts.astype(np.int32).tobytes(), table[sets].tobytes(), sizes[sets].astype(np.int32).tobytes(), often[a:b].tobytes()))
    columns = list(zip(*out, strict=True)) or [()] * 6
    kinds = [pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "hashes", "counts", "keys", "sizes", "often"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, and for each the number of its set; the sets' keys and sizes; how often each hash occurs."""

    def parts(name: str) -> list[np.ndarray]:
        return [words.buffers(chunk)[0] for chunk in table.column(name).chunks]

    def column(name: str, kind: str) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint8), *parts(name)]).view(kind)

    keys, number = np.unique(column("keys", "<u8").reshape(-1, 2), axis=0, return_inverse=True)
    sizes = np.zeros(len(keys), np.int32)
    sizes[number] = column("sizes", "<i4")
    often, done = column("often", "<i1"), 0
    hashes = np.zeros((len(often), 8), np.uint8)
    for part in parts("hashes"):
        short = part.reshape(-1, HASH_BYTES)
        hashes[done : done + len(short), :HASH_BYTES] = short
        done += len(short)
    return hashes.view("<u8").reshape(-1), np.repeat(number.astype(np.int32), column("counts", "<i4")), keys, sizes, often


def _distinct(hashes: np.ndarray, owner: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each shingle of a set once, with the largest number of sets that it stands for."""
    order = np.lexsort((-often, owner, hashes))
    hashes, owner, often = hashes[order], owner[order], often[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], owner[fresh], often[fresh]


def _shared(hashes: np.ndarray, owner: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles that several sets hold, with their number of sets."""
    hashes, owner, often = _distinct(hashes, owner, often)
    _, at = np.unique(hashes, return_inverse=True)
    often = np.minimum(np.bincount(at, often), COMMON).astype(np.int8)[at] if len(at) else often
    return hashes[often > 1], owner[often > 1], often[often > 1]


def _count(buckets: int):
    """Of one bucket of shingles, those in several sets, with their number of sets, dealt out by set."""

    def run(table: pa.Table) -> pa.Table:
        hashes, owner, keys, sizes, often = _unpacked(table)
        past = often == PAST
        span = (hashes >> np.uint64(8 * HASH_BYTES - 8)).astype(np.uint8) // (256 // RANGES)
        span[past] = RANGES
        found = [_shared(hashes[at], owner[at], often[at]) for at in (np.flatnonzero(span == k) for k in range(RANGES))]
        found.append((hashes[past], owner[past], np.full(np.count_nonzero(past), COMMON, np.int8)))
        hashes, owner, often = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.argsort(owner, kind="stable")
        hashes, owner, often = hashes[order], owner[order], often[order]
        names = [k.tobytes() for k in keys]
        return pa.Table.from_batches([_packed(hashes, owner, (keys[owner, 0] % np.uint64(buckets)).astype(np.int64), names, sizes, often)])

    return run


def _remaining(least: Fraction):
    """Sets that share enough shingles to have a link, with these in order from rare to common."""

    def run(table: pa.Table) -> pa.Table:
        hashes, owner, keys, sizes, often = _unpacked(table)
        hashes, owner, often = _distinct(hashes, owner, often)
        shared = np.bincount(owner, minlength=len(keys))
        keep = shared * least.denominator >= sizes.astype(np.int64) * least.numerator
        order = np.lexsort((hashes, often, owner))
        hashes, ends = hashes[order].view(np.int64), np.cumsum(shared)
        rows = np.flatnonzero(keep).tolist()
        return pa.table({
            "key": pa.array([keys[i].tobytes() for i in rows], pa.binary()),
            "n": pa.array(sizes[rows], pa.int32()),
            "shared": pa.array([hashes[ends[i] - shared[i] : ends[i]] for i in rows], pa.list_(pa.int64())),
        })

    return run


def candidate_sets(docs: DataFrame, size: int, least: Fraction) -> DataFrame:
    """Distinct shingle sets that may have a link: key, n (shingles), shared (those in other sets too)."""
    buckets = 1 + text_bytes(docs) // BUCKET_BYTES
    counted = _dealt(docs, size, buckets).groupBy("bucket").applyInArrow(_count(buckets), _PACKED)
    return counted.groupBy("bucket").applyInArrow(_remaining(least), "key binary, n int, shared array<long>")


def linked_sets(sets: DataFrame, least: Fraction) -> DataFrame:
    """Links (a, b) between sets (node, n, shared) that connect all sets which similarity connects."""
    num, den = F.lit(least.numerator), F.lit(least.denominator)
    n_rare = F.col("n") - F.size("shared")
    # A partner shares num/den of the set at least, so one of these first shingles.
    first = F.floor(F.col("n") * (den - num) / den).cast("int") + 1 - n_rare
    entries = stored(
        sets.where(first > 0)
        .select("node", "n", F.posexplode(F.slice("shared", F.lit(1), first)).alias("i", "shingle"), n_rare.alias("rare"))
        .select("shingle", "node", "n", "rare", (F.col("i") + F.col("rare")).alias("position")),
        "index",
    )

    def reachable(a: str, b: str):
        """Whether the shingles from this position on suffice for a link."""
        most = F.least(F.col(f"{a}.n") - F.col(f"{a}.position"), F.col(f"{b}.n") - F.col(f"{b}.position"))
        return most * (den + num) >= num * (F.col(f"{a}.n") + F.col(f"{b}.n"))

    centre = entries.groupBy("shingle").agg(F.min(F.struct("rare", "node", "n", "position")).alias("c"), F.count("*").alias("members"))
    centre = centre.where("members > 1").select("shingle", "c.*")
    spokes = entries.alias("x").join(centre.alias("y"), "shingle").where("x.node <> y.node").where(reachable("x", "y"))
    near = stored(similar(spokes.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), sets, least), "centres")

    # Pairs that no common centre connects.
    home = near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("home"))
    known = entries.join(home, "node", "left").withColumn("home", F.coalesce("home", "node"))
    mixed = known.groupBy("shingle").agg(F.min("home").alias("low"), F.max("home").alias("high")).where("low <> high").select("shingle")
    open_lists = known.join(mixed, "shingle", "left_semi")
    reach = F.floor(F.col("n") * (den - num) / den).cast("int")  # no link begins after it
    x, y = open_lists.where(F.col("position") <= reach).alias("x"), open_lists.where(F.col("position") <= reach).alias("y")
    pairs = x.join(y, "shingle").where("x.node < y.node and x.home <> y.home").where(reachable("x", "y"))
    rest = similar(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), sets, least)
    return near.union(rest)


def similar(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Those of ``pairs`` (a, b) whose Jaccard similarity is ``least`` or more."""
    a = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("s_a"))
    b = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("shared").alias("s_b"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    enough = both * (least.denominator + least.numerator) >= least.numerator * (F.col("n_a") + F.col("n_b"))
    return pairs.join(a, "a").join(b, "b").where(enough).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, least: Fraction = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    A document's set holds its distinct runs of ``size`` words (parted by white space, without
    regard to ASCII case); a shorter text is one run. Two documents link when the intersection
    of their sets is at least ``least`` of the union. ``component_id`` is the smallest doc_id that
    links lead to. Null, empty and blank texts have no shingles and link with nothing; rows without
    a doc_id stay, and give no component its name. Repeated rows stay and belong together.
    """
    prepare(docs.sparkSession)
    own = stored(shingle_sets(docs, size), "shingle-sets")
    node = own.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("node")).where("node is not null")
    sets = stored(candidate_sets(docs, size, least).join(node, "key").drop("key"), "candidates")
    roots = smallest_reachable(linked_sets(sets, least))
    named = node.join(roots, "node", "left").select("key", F.coalesce("root", "node").alias("component"))
    return own.join(named, "key", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
