"""Splitting whole Arrow text columns into the pieces that byte-level BPE encodes separately.

The usual pattern takes contractions, runs of letters, of digits and of other characters, each with one
space before it, and what remains of white space. Each of these begins where a character's class
changes, so that NumPy finds all pieces of a batch at once.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from riskloom.llm import words

LETTER, NUMBER, SPACE = 1, 2, 3
#: Letters that follow an apostrophe in a contraction.
SHORT, LONG = "stmd", ("re", "ve", "ll")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other (0)."""
    found = np.zeros(0x110000, np.uint8)
    # Later planes have neither letters, digits nor white space. Small parts keep the memory low.
    for first in range(0, 0x40000, 0x2000):
        part = "".join(chr(c) for c in range(first, first + 0x2000) if not 0xD800 <= c < 0xE000)
        for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
            # The tokenizers' own tables, as others know newer or older characters.
            runs = Split(Regex(f"{pattern}+"), "removed", invert=True).pre_tokenize_str(part) if part else []
            found[[ord(c) for run, _ in runs for c in run]] = kind
    return found


def split(texts: pa.Array, whole: re.Pattern[bytes] | None = None) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in order, and each text's first piece (one more than texts).

    What ``whole`` matches in the UTF-8 bytes is a piece of its own. The pieces together are the texts;
    a null is empty.
    """
    data, offsets = words.buffers(texts)
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(begins)
    codes = data if n == len(data) else np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = _classes()[codes]
    edge = np.zeros(n + 1, bool)
    edge[np.searchsorted(begins, offsets)] = True
    kept = [m.span() for m in whole.finditer(data.tobytes())] if whole else []
    ends = offsets[np.searchsorted(offsets, [a for a, _ in kept], "right")]
    kept = [np.searchsorted(begins, span) for span, end in zip(kept, ends.tolist(), strict=True) if span[1] <= end]
    for a, b in kept:
        edge[[a, b]] = True

    start = edge.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last character of white space before another one stands alone; a space joins what follows.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:n])
    start[last] = True
    start[last[codes[last] == 0x20] + 1] = False
    quotes = np.flatnonzero(start[:-1] & (codes == 0x27))
    after = [codes[np.minimum(quotes + k, n - 1)] * ~edge[np.minimum(quotes + k, n)] for k in (1, 2)] if n else [codes, codes]
    short = np.isin(after[0], [ord(c) for c in SHORT])
    long = np.any([(after[0] == ord(a)) & (after[1] == ord(b)) for a, b in LONG], axis=0) & ~edge[np.minimum(quotes + 1, n)]
    start[quotes[short | long] + 1] = False
    start[quotes[short] + 2] = True
    start[quotes[long] + 3] = True
    for a, b in kept:
        start[a + 1 : b] = False

    at = np.flatnonzero(start[:n])
    where = np.append(begins[at], len(data))
    pieces = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(where.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
    return pieces, np.searchsorted(where[:-1], offsets)


def joined(at: np.ndarray, codes: list[bytes], first: np.ndarray) -> pa.ListArray:
    """Ids of texts whose pieces are numbered ``at``: ``codes`` has each number's ids as int32 bytes."""
    counts = np.array([len(c) // 4 for c in codes], np.int64)
    table = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(np.frombuffer(b"".join(codes), "<i4")))
    ends = np.append(0, np.cumsum(counts[at]))
    return pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), table.take(pa.array(at)).flatten())


def looked_up(ids: pa.ListArray, pieces: pa.BinaryArray) -> pa.LargeBinaryArray:
    """The joined pieces of each list of ids; nulls and ids without a piece stand for nothing."""
    flat, ends = ids.flatten(), np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))
    flat = pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(pieces))), flat, None)
    found = pc.fill_null(pieces.take(flat), b"")
    stops = np.append(0, np.cumsum(pc.binary_length(found).to_numpy(), dtype=np.int64))
    whole = pc.binary_join(pa.LargeListArray.from_arrays([0, len(found)], found), b"").buffers()[-1]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(stops[ends]), whole or pa.py_buffer(b"")])
