"""BPE encoding by a table of distinct words.

Texts are split into words in slices of some megabytes. A slice keeps, for each position, only the
number of its word; its distinct words go to the table's buckets, by hash. There each word is encoded
once, however many slices hold it, and its ids return to the slices, which join them back by
position. Ids are decoded by looking up their pieces, again by position.

Only packed numbers and distinct words are shuffled, never texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm import word_split, words
from riskloom.llm.runtime import prepare, text_bytes

SLICE_BYTES = 4 << 20
#: Bytes of text for each bucket of the word table.
BUCKET_BYTES = 16 << 20
#: Words whose ids a task holds before it starts anew.
HELD_WORDS = 500_000
#: Words given to the tokenizer at once.
STEP_WORDS = 2000


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Ids of words, and pieces of ids, by one tokenizer file."""

    def __init__(self, data: str):
        settings = json.loads(data)
        splitter = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError("the tokenizer isn't a plain byte-level BPE")
        if any(t[k] for t in settings["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens with conditions aren't supported")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(data)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = sorted((t["content"].encode() for t in settings["added_tokens"]), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added))) if added else None

    def ids(self, found: list[str], known: dict[str, bytes]) -> list[bytes]:
        """Each word's ids, as int32 bytes; ``known`` has those of earlier words and gets the new ones."""
        if len(known) > HELD_WORDS:
            known.clear()
        new = [w for w in found if w not in known]
        for start in range(0, len(new), STEP_WORDS):
            step = new[start : start + STEP_WORDS]
            for word, code in zip(step, self.tokenizer.encode_batch(step, add_special_tokens=False), strict=True):
                known[word] = np.array(code.ids, "<i4").tobytes()
        return [known[w] for w in found]

    @property
    def pieces(self) -> pa.Array:
        """The bytes that each id stands for, by id; null where there is none."""
        # Printable stand-ins of all bytes, in the order of the vocabulary's alphabet.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        names = dict(zip(map(chr, [*plain, *range(256, 512)]), [*plain, *(b for b in range(256) if b not in plain)], strict=False))
        assert set(names) == set(ByteLevel.alphabet())
        table: list[bytes | None] = [None] * (max(self.tokenizer.get_vocab().values(), default=-1) + 1)
        for piece, i in self.tokenizer.get_vocab().items():
            table[i] = bytes(map(names.__getitem__, piece)) if set(piece) <= set(names) else piece.encode()
        return pa.array(table, pa.binary())


@lru_cache(maxsize=1)
def encoder(data: str) -> WordEncoder:
    return WordEncoder(data)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32 compressed byte by byte: all lowest bytes first."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def _slices(batches: Iterator[pa.RecordBatch], data: str) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray, np.ndarray, pa.Array]]:
    """For each slice: its name, rows, first word of each row, each position's word number, distinct words.

    Frequent words have small numbers. Two passes over the same rows give the same slices.
    """
    task, n = TaskContext.get(), 0
    for batch in batches:
        for part in words.slices(batch, size=SLICE_BYTES):
            found, first = word_split.split(part.column("text"), encoder(data).added)
            coded = found.dictionary_encode()
            at = coded.indices.to_numpy()
            order = np.argsort(-np.bincount(at, minlength=len(coded.dictionary)), kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            yield f"{task.partitionId() if task else 0}-{n}", part, first, rank[at], coded.dictionary.take(pa.array(order))
            n += 1


def word_positions(docs: DataFrame, data: str) -> DataFrame:
    """Each slice of ``docs`` (doc_id, text) with its documents' words as numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, part, first, at, found in _slices(batches, data):
            ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("doc_id"))
            yield pa.RecordBatch.from_arrays([pa.array([name]), ids, pa.array([_packed(first)]), pa.array([_packed(at)]), pa.array([len(found)])], ["slice", "doc_ids", "first", "at", "n"])

    return docs.mapInArrow(run, "slice string, doc_ids array<long>, first binary, at binary, n long")


def distinct_words(docs: DataFrame, data: str, buckets: int) -> DataFrame:
    """Distinct words of each slice, packed by bucket of their hash, with their numbers in the slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, _, _, found in _slices(batches, data):
            raw, ends = words.buffers(found)
            bucket = (words.exact_hashes(raw, ends) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            rows, edges = [], np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                use = order[a:b]
                text = found.take(pa.array(use))
                own, stops = words.buffers(text)
                rows.append((name, int(bucket[use[0]]), _packed(np.diff(use, prepend=0)), _packed(np.diff(stops)), zstandard.compress(own.tobytes(), 1)))
            kinds = [pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["slice", "bucket", "numbers", "lengths", "words"])

    return docs.mapInArrow(run, "slice string, bucket int, numbers binary, lengths binary, words binary")


def encoded_words(found: DataFrame, data: str, buckets: int) -> DataFrame:
    """The rows of ``distinct_words`` with their words' ids. A bucket's words meet in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            counts, ids = [], []
            for lengths, text in zip(batch["lengths"].to_pylist(), batch["words"].to_pylist(), strict=True):
                stops = np.append(0, np.cumsum(_unpacked(lengths))).astype(np.int64)
                own = pa.LargeStringArray.from_buffers(len(stops) - 1, pa.py_buffer(stops), pa.py_buffer(zstandard.decompress(text)))
                codes = encoder(data).ids(own.to_pylist(), known)
                counts.append(_packed(np.array([len(c) // 4 for c in codes])))
                ids.append(_packed(np.frombuffer(b"".join(codes), "<i4")))
            yield pa.RecordBatch.from_arrays([batch["slice"], batch["numbers"], pa.array(counts, pa.binary()), pa.array(ids, pa.binary())], ["slice", "numbers", "counts", "ids"])

    return found.repartition(buckets, "bucket").mapInArrow(run, "slice string, numbers binary, counts binary, ids binary")


def _joined(texts: pa.Table, coded: pa.Table) -> pa.Table:
    """Ids of the documents of one slice, from its positions and its words' ids."""
    first, at = _unpacked(texts["first"][0].as_py()), _unpacked(texts["at"][0].as_py())
    numbers = [np.cumsum(_unpacked(x), dtype=np.uint32) for x in coded["numbers"].to_pylist()]
    number = np.concatenate([*numbers, np.zeros(0, np.uint32)])
    if len(number) != texts["n"][0].as_py():
        raise RuntimeError("the documents changed between two passes; store them before encoding")
    codes: list[bytes] = [b""] * len(number)
    for own, counts, ids in zip(numbers, coded["counts"].to_pylist(), coded["ids"].to_pylist(), strict=True):
        data, ends = _unpacked(ids).tobytes(), np.cumsum(_unpacked(counts), dtype=np.int64) * 4
        for i, a, b in zip(own.tolist(), [0, *ends.tolist()], ends.tolist(), strict=False):
            codes[i] = data[a:b]
    return pa.table({"doc_id": texts["doc_ids"].combine_chunks().flatten(), "ids": word_split.joined(at, codes, first)})


def encode_texts(docs: DataFrame, data: str) -> DataFrame:
    """doc_id and ids (array of int) of every row of ``docs`` (doc_id: long, text), by the tokenizer file ``data``.

    Whole texts are encoded as the tokenizers library does without adding special tokens; their names
    within a text count as such tokens. Null and empty texts have no ids. Repeated rows and rows without a
    doc_id stay; other columns are ignored.

    ``docs`` is read twice and must come in the same partitions both times, as stored tables do. If
    it doesn't, the job fails.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    buckets = 1 + text_bytes(docs) // BUCKET_BYTES
    coded = encoded_words(distinct_words(docs, data, buckets), data, buckets)
    return word_positions(docs, data).groupBy("slice").cogroup(coded.groupBy("slice")).applyInArrow(_joined, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, data: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``ids`` stand for; null ids stand for none.

    Ids without a piece are left out, and bytes that aren't UTF-8 become U+FFFD. A column named decoded is replaced.
    """
    prepare(encoded.sparkSession)
    to = encoded.withColumn("decoded", F.lit(""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(data).pieces
        for batch in batches:
            found = word_split.looked_up(batch["ids"], pieces)
            try:
                text = found.cast(pa.large_string())
            except pa.ArrowInvalid:
                text = pa.array([x.decode("utf-8", "replace") for x in found.to_pylist()], pa.large_string())
            yield batch.set_column(batch.schema.get_field_index("decoded"), "decoded", text.cast(pa.string()))

    return to.mapInArrow(run, to.schema)


def word_token_report(docs: DataFrame, data: str) -> DataFrame:
    """Every document's number of tokens, with digests of the token ids and of the decoded text."""
    return decode_ids(encode_texts(docs, data), data).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
