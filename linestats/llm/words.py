"""Words of a text column, found and hashed one Arrow batch at a time.

Texts are handled as UTF-8 bytes. Words are told apart by a table of 256
flags, one per byte value, and hashed to 64 bits with a polynomial over the
bytes, so that a batch costs a few array operations instead of a Python loop
over its words. ASCII capitals count as small letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Words are runs of anything but white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Words are runs of digits, ASCII letters and characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_SPAN = 1 << 17
_LONG = 1 << 12
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


#: Powers of an odd number and of its inverse, to hash any part of up to 128 KB from one running sum.
UP = _powers(_BASE, _SPAN + _LONG)
DOWN = _powers(pow(_BASE, -1, 1 << 64), _SPAN + _LONG)
_VALUES = mix(LOWER.astype(np.uint64) + np.uint64(1))


class Words(NamedTuple):
    """Words of several texts, in order; those of text ``i`` have the indexes
    ``bounds[i]`` up to ``bounds[i + 1]``. ``begin`` and ``end`` are places in
    ``data``, the bytes of all texts."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each begins (with
    one more entry for the end). A null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have ``most`` bytes together, or
    of one row where a single text is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def find_words(texts: pa.Array, kind: np.ndarray, hashed: bool = True, sides: np.ndarray | None = None) -> Words:
    """The words of every text; ``kind`` flags the bytes that words consist of.
    With ``sides``, words are also cut between bytes of side 1 and bytes of side 2."""
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    if sides is not None:
        side = sides[data]
        edge[1:-1] |= side[1:] + side[:-1] == 3
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    hashes = _hash(data, begin, end) if hashed else np.zeros(0, np.uint64)
    return Words(data, begin, end, hashes, np.searchsorted(begin, at))


def _hash(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64 bits for each word; words of over 4096 bytes take theirs from BLAKE2."""
    out = np.zeros(len(begin), np.uint64)
    long = end - begin > _LONG
    if long.any():
        for i in np.flatnonzero(long):
            digest = hashlib.blake2b(LOWER[data[begin[i] : end[i]]].tobytes(), digest_size=8).digest()
            out[i] = np.frombuffer(digest, np.uint64)[0]
        short = ~long
        out[short] = _hash(data, begin[short], end[short])
        return out
    lo = 0
    while lo < len(begin):
        start = begin[lo]
        hi = max(lo + 1, int(np.searchsorted(begin, start + _SPAN)))
        stop = end[hi - 1]
        total = np.zeros(stop - start + 1, np.uint64)
        np.cumsum(_VALUES[data[start:stop]] * UP[: stop - start], out=total[1:])
        b = begin[lo:hi] - start
        out[lo:hi] = mix((total[end[lo:hi] - start] - total[b]) * DOWN[b])
        lo = hi
    return out


def shingles(words: Words, size: int, whole_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words of one text, and the
    index of each run's first word. With ``whole_short`` a text of fewer words,
    but not none, gives one run of all its words."""
    h, n = words.hashes, len(words.hashes)
    counts = np.diff(words.bounds)
    q = _powers(0xD6E8FEB86659FD93, size)
    if n >= size:
        total = np.zeros(n - size + 1, np.uint64)
        for j in range(size):
            total += h[j : n - size + 1 + j] * q[j]
        last = np.repeat(words.bounds[1:], counts)[: n - size + 1]
        first = np.flatnonzero(np.arange(n - size + 1) + size <= last)
        out = mix(total[first] + np.uint64(size))
    else:
        first, out = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if whole_short and ((counts > 0) & (counts < size)).any():
        few = np.flatnonzero((counts > 0) & (counts < size))
        at = words.bounds[few]
        sums = np.array([np.sum(h[a : a + c] * q[:c], dtype=np.uint64) + np.uint64(c) for a, c in zip(at, counts[few])], np.uint64)
        first, out = np.concatenate([first, at]), np.concatenate([out, mix(sums)])
        order = np.argsort(first, kind="stable")
        first, out = first[order], out[order]
    return out, first
