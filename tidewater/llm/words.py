"""Words and word shingles of whole Arrow text columns, as numpy arrays of 64-bit hashes.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; ``A``-``Z`` count as ``a``-``z``.  All functions work on the bytes of a
whole column at once, in pieces of bounded size, so neither a long text nor a long word
needs more than a few times its own memory.

The hash of a word is a polynomial in its bytes modulo 2**64, followed by a mixing step; words
of more than 256 bytes take xxHash instead.  Two of 10**9 distinct values share a hash with a
probability of about 3 %; with n values it is n**2 / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_PIECE = 1 << 17
_LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTES = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[65:91] += np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POW = _powers(_BASE, _PIECE + _LONG_WORD)
_INV = _powers(pow(_BASE, -1, 1 << 64), _PIECE + _LONG_WORD)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it adds no collisions)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for large arrays much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column without nulls, and where each text begins and the last ends."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, at: np.ndarray, outside: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which words begin and end; no word reaches over the end of its text.

    ``outside`` tells for each byte whether it stands between words.
    """
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(outside[data], out=inside[1:-1])
    change = inside[1:] != inside[:-1]
    bounds = at[1:-1]
    joined = bounds[(bounds > 0) & (bounds < len(data))]
    joined = distinct(joined[inside[joined] & inside[joined + 1]])
    edges = np.flatnonzero(change)
    starts, ends = edges[::2], edges[1::2]
    if len(joined):
        starts = np.sort(np.concatenate([starts, joined]))
        ends = np.sort(np.concatenate([ends, joined]))
    return starts, ends


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, A-Z as a-z if ``fold``; spans are ascending and disjoint."""
    values = _LOWER if fold else _BYTES
    out = np.empty(len(starts), np.uint64)
    long = ends - starts > _LONG_WORD
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, base + _PIECE)))
        stop = min(int(ends[j - 1]), int(base) + _PIECE + _LONG_WORD)
        total = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(values[data[base:stop]] * _POW[: stop - base], out=total[1:])
        a, b = starts[i:j] - base, np.minimum(ends[i:j], stop) - base
        out[i:j] = (total[b] - total[a]) * _INV[a]
        i = j
    for i in np.flatnonzero(long):
        word = data[starts[i] : ends[i]].tobytes()
        out[i] = xxhash.xxh3_64_intdigest(word.lower() if fold else word)
    return mix(out)


def pieces(batch: pa.RecordBatch, text: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``most`` bytes of text, or one longer text."""
    column = batch.column(batch.schema.get_field_index(text))
    _, at = text_bytes(column)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def hashed_words(column: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, A-Z as a-z if ``fold``, and where the words of each text begin and the last end."""
    data, at = text_bytes(column)
    starts, ends = word_spans(data, at)
    return hash_spans(data, starts, ends, fold), np.searchsorted(starts, at)


_STEP = [np.uint64(x) for x in _powers(0xC2B2AE3D27D4EB4F, 33)[1:]]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of ``size`` words; fewer words are one shingle, no word none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out += words[k : k + n] * _STEP[k]
    return mix(out)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed planes of bytes."""
    planes = np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


class Lookup:
    """Finds which of many hashes belong to a fixed sorted set, most of them by one table read."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.table = np.zeros(1 << 20, bool)
        self.table[keys & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are in the set, and the index in the set of each."""
        at = np.flatnonzero(self.table[hashes & np.uint64((1 << 20) - 1)])
        if not len(at) or not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[place] == hashes[at]
        return at[same], place[same]
