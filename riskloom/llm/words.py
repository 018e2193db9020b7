"""Word scanning and hashing of whole Arrow text columns with NumPy.

A word is a maximal run of bytes of one class, so UTF-8 text needs no decoding. ``scan`` finds
every word of a slice of documents at once and hashes any byte range of it in constant time
from running sums, which keeps the cost of a corpus pass at a few nanoseconds a byte.
Texts are taken in slices of bounded size; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
#: Slices up to this size share one table of powers. It stays in the worker's memory, and grows in steps.
USUAL_BYTES, STEP_BYTES = 4 << 20, 256 << 10

_BYTES = np.arange(256)
#: Words parted by white space: every byte but space and 09 to 0D.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words of letters and digits: a-z, A-Z, 0-9 and every byte of a non-ASCII character.
ALNUM = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums of them make good hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _folded() -> np.ndarray:
    """A 64-bit value for each byte, equal for A-Z and a-z."""
    low = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
    return mix((low + 1).astype(np.uint64) * np.uint64(_BASE))


_VALUES = _folded()


_kept = [np.zeros(0, np.uint64)] * 2


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, as many as a text of ``size`` bytes needs."""
    if size > USUAL_BYTES:
        return _new_powers(size)
    if size > len(_kept[0]):
        _kept[:] = _new_powers(-(-size // STEP_BYTES) * STEP_BYTES)
    return _kept[0], _kept[1]


def _new_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out, out=out)

    return run(_BASE), run(_INVERSE)


@dataclass
class Words:
    """The words of a slice of documents: byte ranges in ``data``, in text order."""

    data: np.ndarray
    offsets: np.ndarray  # of documents in data, one more than documents
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # each document's first word, one more than documents
    _sums: np.ndarray
    _inverse: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of byte ranges, without regard to ASCII case; of all words by default."""
        s = self.starts if starts is None else starts
        e = self.ends if ends is None else ends
        return mix((self._sums[e] - self._sums[s]) * self._inverse[s])


def scan(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """The words of one slice of texts; a null has none."""
    data, offsets = buffers(texts)
    n = len(data)
    powers, inverse = _powers(n + 1)
    inside = word_bytes[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    after = np.concatenate((inside[1:], [False])) if n else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.take(_VALUES, data, out=sums[1:])
    sums[1:] *= powers[:n]
    np.cumsum(sums[1:], out=sums[1:])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), sums, inverse)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text or binary column and where each value begins in them; a null is empty."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    _, where, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def exact_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """64-bit hashes of the whole strings that ``offsets`` cut from ``data``; case counts."""
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[offsets[1:]] - sums[offsets[:-1]]) * inverse[offsets[:-1]])


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with at most ``size`` bytes of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(total, total[start] + size, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a document, and the document of each.

    A document with fewer words, but not none, has its whole word sequence as the only one.
    """
    h, counts, owner = words.hashes(), words.counts, words.owner()
    n = len(h)
    found = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        found = found * np.uint64(_BASE) + h[k : k + len(found)]
    whole = owner[: len(found)] == owner[size - 1 :] if len(found) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    brief = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        use = counts[short] > k
        at = np.minimum(words.first[short] + k, max(0, n - 1))
        brief = np.where(use, (brief + np.uint64(size - k)) * np.uint64(_BASE) + h[at], brief) if n else brief
    return mix(np.concatenate((found[whole], brief))), np.concatenate((owner[: len(found)][whole], short))
