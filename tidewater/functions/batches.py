"""Groups of equal keys inside Arrow record batches, without turning values into Python objects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def codes(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """An integer for each row, equal where all ``keys`` are equal; nulls are equal to each other."""
    out = np.zeros(len(batch), np.int64)
    for name in keys:
        coded = batch.column(name).dictionary_encode("encode")
        out = out * max(1, len(coded.dictionary)) + coded.indices.to_numpy()
        out = np.unique(out, return_inverse=True)[1]
    return out


def key_values(batch: pa.RecordBatch, keys: list[str], row: int) -> tuple:
    return tuple(batch.column(k)[row].as_py() for k in keys)


def runs(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple, int, int]]:
    """Stretches of neighbouring rows with equal keys: the key, the first row and the row after the last."""
    code = codes(batch, keys)
    edges = np.flatnonzero(np.diff(code)) + 1
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(code)]):
        if b > a:
            yield key_values(batch, keys, a), a, b


def groups(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The rows of each key of a batch, wherever they stand in it, in their order."""
    ordered = batch.take(pa.array(np.argsort(codes(batch, keys), kind="stable")))
    for key, a, b in runs(ordered, keys):
        yield key, ordered.slice(a, b - a)
