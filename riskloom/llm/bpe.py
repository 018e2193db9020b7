"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Of all tokens that end a prefix of a piece of text, exactly one is the last token of the prefix's
encoding: the one that stands validly after the last token of the rest. Keeping it for each prefix
gives the encoding of every prefix at once. Bytes can be appended without encoding the
piece again, and after an edit the prefixes before it stay as they are.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import word_split, words
from riskloom.llm.runtime import prepare

#: Pieces and token pairs that a worker remembers before it starts anew.
REMEMBERED = 300_000
#: Bytes of a piece's beginning whose last tokens are remembered for other pieces that begin alike.
HEAD_BYTES = 6


class Vocabulary:
    """Tokens by rank, from lines of a base64 token and its rank."""

    def __init__(self, data: bytes):
        lines = (line.split() for line in data.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self.after: defaultdict[bytes, dict[bytes, bool]] = defaultdict(dict)
        self.n_pairs = 0
        self.table: pa.Array | None = None
        self.heads: dict[bytes, list[bytes]] = {}
        self.known: dict[str, bytes] = {}

    def half(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``."""
        if token not in self.halves:
            ranks, parts = self.ranks, [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                _, i = min((ranks.get(parts[i] + parts[i + 1], len(ranks) * 2), i) for i in range(len(parts) - 1))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = (parts[0], parts[1])
        return self.halves[token]

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether encoding the two tokens' joint bytes gives just these tokens.

        Goes back through the merges that made them. At each stage, the parts that touch must not
        merge before the next merge of either; equal merges go from left to right.
        """
        ranks = self.ranks
        left_end = right_end = len(ranks) * 2
        while True:
            merged = ranks.get(left + right)
            if merged is not None and merged < left_end and merged <= right_end:
                return False
            born_left = ranks[left] if len(left) > 1 else -1
            born_right = ranks[right] if len(right) > 1 else -1
            if born_left < 0 and born_right < 0:
                return True
            if born_left > born_right:
                left_end, left = born_left, self.half(left)[1]
            else:
                right_end, right = born_right, self.half(right)[0]

    def last_tokens(self, piece: bytes, known: list[bytes] | None = None) -> list[bytes]:
        """The last token of each non-empty prefix's encoding; ``known`` has those of the first prefixes."""
        last, ranks = list(known or []), self.ranks
        if self.n_pairs > REMEMBERED:
            self.after.clear()
            self.n_pairs = 0
        # What is known of the tokens that follow each prefix; any token can follow the empty one.
        after = [self.after[token] for token in [b"", *last]]
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = piece[start:end]
                fits = after[start].get(token)
                if fits is None and token in ranks:
                    fits = after[start][token] = start == 0 or self.fits(last[start - 1], token)
                    self.n_pairs += 1
                if fits:
                    last.append(token)
                    after.append(self.after[token])
                    break
            else:
                raise ValueError(f"the vocabulary has no token for a byte of {piece!r}")
        return last

    def encode_piece(self, piece: bytes) -> list[int]:
        head = piece[:HEAD_BYTES]
        if head not in self.heads:
            if len(self.heads) > REMEMBERED:
                self.heads.clear()
            self.heads[head] = self.last_tokens(head)
        last, end, ids = self.last_tokens(piece, self.heads[head]), len(piece), []
        while end:
            token = last[end - 1]
            ids.append(self.ranks[token])
            end -= len(token)
        return ids[::-1]

    def forget(self) -> None:
        """Free what was remembered, so that a worker that stays alive leaves its memory to other jobs."""
        for table in (self.known, self.heads, self.after):
            table.clear()
        self.n_pairs = 0
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of whole texts. Each different piece is looked up once for all texts."""
        found, first = word_split.split(texts)
        coded, known = found.dictionary_encode(), self.known
        if len(known) > REMEMBERED:
            known.clear()
        codes = []
        for piece in coded.dictionary.to_pylist():
            code = known.get(piece)
            if code is None:
                code = known[piece] = np.array(self.encode_piece(piece.encode()), "<i4").tobytes()
            codes.append(code)
        return word_split.joined(coded.indices.to_numpy(), codes, first)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        if self.table is None:
            self.table = pa.array([self.tokens.get(i) for i in range(max(self.tokens) + 1)], pa.binary())
        return word_split.looked_up(ids, self.table).cast(pa.binary())


@lru_cache(maxsize=2)
def vocabulary(data: bytes) -> Vocabulary:
    return Vocabulary(data)


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file at ``path``; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, data: bytes) -> DataFrame:
    """``docs`` with ``ids``, the tokens of the whole ``text``; null and empty texts have none.

    A column named ids is replaced.
    """
    prepare(docs.sparkSession)
    to = docs.withColumn("ids", F.array().cast("array<int>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                yield part.set_column(part.schema.get_field_index("ids"), "ids", vocabulary(data).encode(part.column("text")))
        vocabulary(data).forget()

    return to.mapInArrow(run, to.schema)


def decode_ids(encoded: DataFrame, data: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``ids`` stand for; null ids stand for none.

    A column named decoded is replaced.
    """
    prepare(encoded.sparkSession)
    to = encoded.withColumn("decoded", F.lit(b""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(batch.schema.get_field_index("decoded"), "decoded", vocabulary(data).decode(batch.column("ids")))

    return to.mapInArrow(run, to.schema)


def token_report(docs: DataFrame, data: bytes) -> DataFrame:
    """Every document's number of tokens, with digests of the token ids and of the decoded bytes."""
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), data).drop("text"), data)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
