"""Fingerprints from locally consistent parsing: the same passage is cut the same way wherever it stands.

A text is cut into phrases of two to four symbols, each phrase gets a name, and the names are cut
into phrases again.  Where to cut is decided by deterministic coin tossing: neighbours are compared by
the lowest bit in which they differ, which leaves small labels, and a phrase begins at each label
that is larger than both neighbours.  So a cut depends on a few symbols to both sides only, and two
texts that share a passage share the names of its phrases, but for some at its ends.

The fingerprint keeps, for each of many hash functions, the phrase name with the smallest hash, as
one byte.  The share of equal bytes tells the likeness (Jaccard similarity) of the sets of names.
Equal texts have equal fingerprints; an empty or null text has the fingerprint of no phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import prepare
from tidewater.llm.words import mix, pieces, text_bytes

#: Levels of phrases; those of the last one hold about 14 bytes.
LEVELS = 3
HASHES = 128
_STEPS = mix(np.arange(1, 10, dtype=np.uint64)) | np.uint64(1)
_FACTORS = mix(np.arange(10, 10 + HASHES, dtype=np.uint64)) | np.uint64(1)


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A label for each symbol: the lowest bit that differs from the symbol before, and its value."""
    differs = symbols.copy()
    differs[1:] ^= symbols[:-1]
    differs[first] = 1
    low = differs & (~differs + symbols.dtype.type(1))
    return 2 * np.bitwise_count(low - symbols.dtype.type(1)) + ((symbols & low) != 0)


def _without_repeats(names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each stretch of equal neighbours as one symbol, named by what it repeats and how often."""
    begins = np.ones(len(names), bool)
    begins[1:] = names[1:] != names[:-1]
    begins[at[:-1][np.diff(at) > 0]] = True
    starts = np.flatnonzero(begins)
    times = np.diff(starts, append=len(names))
    once = names[starts]
    many = times > 1
    once[many] = mix(once[many] + times[many].astype(np.uint64) * _STEPS[8])
    return once, np.searchsorted(starts, at)


def phrases(names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrase names of the next level, and where each text's phrases begin and the last end."""
    if not len(names):
        return names, at
    names, at = _without_repeats(names, at)
    first = at[:-1][np.diff(at) > 0]
    labels = _toss(names, first)
    for _ in range(3):
        labels = _toss(labels, first)
    # Labels are 0 to 5 now, and neighbours differ.  The three largest give way to the smallest free one.
    around = np.full(len(labels) + 2, 9, np.uint8)
    around[1:-1] = labels
    for label in (5, 4, 3):
        where = np.flatnonzero(around == label)
        left, right = around[where - 1], around[where + 1]
        left[np.isin(where - 1, first)] = 9
        right[np.isin(where, first)] = 9
        around[where] = np.where((left != 0) & (right != 0), 0, np.where((left != 1) & (right != 1), 1, 2))
    labels = around[1:-1]
    rises, falls = np.ones(len(labels), bool), np.ones(len(labels), bool)
    rises[1:], falls[:-1] = labels[1:] > labels[:-1], labels[:-1] > labels[1:]
    falls[at[1:][np.diff(at) > 0] - 1] = True
    begins = rises & falls
    begins[first] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(starts, append=len(names))
    out = sizes.astype(np.uint64) * _STEPS[7]
    for k in range(int(sizes.max())):
        own = sizes > k
        out[own] += names[starts[own] + k] * _STEPS[k]
    return mix(out), np.searchsorted(starts, at)


def fingerprint(column: pa.Array, levels: int = LEVELS, hashes: int = HASHES) -> np.ndarray:
    """One row of ``hashes`` bytes (128 at most) for each text of a column without nulls."""
    data, at = text_bytes(column)
    names = mix(data.astype(np.uint64) + np.uint64(1))
    for _ in range(levels):
        names, at = phrases(names, at)
    out = np.zeros((len(column), hashes), np.uint64)
    filled = np.diff(at) > 0
    if filled.any():
        for k in range(hashes):
            out[filled, k] = np.minimum.reduceat(names * _FACTORS[k], at[:-1][filled])
    return (mix(out) & np.uint64(255)).astype(np.uint8)


def fingerprints(df: DataFrame, texts: dict[str, str], levels: int = LEVELS, hashes: int = HASHES) -> DataFrame:
    """``df`` with each text column of ``texts`` replaced by its fingerprint, a hexadecimal string under the new name."""
    prepare(df.sparkSession)
    rest = [c for c in df.columns if c not in texts]
    schema = df.select(*rest, *[F.lit("").alias(new) for new in texts.values()]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "_0"):
                own = [piece.column(c) for c in rest]
                made = [pa.array([r.tobytes().hex() for r in fingerprint(piece.column(f"_{i}"), levels, hashes)], pa.string())
                        for i in range(len(texts))]
                yield pa.RecordBatch.from_arrays([*own, *made], names=schema.names)

    filled = [F.coalesce(F.col(c), F.lit("")).alias(f"_{i}") for i, c in enumerate(texts)]
    return df.select(*rest, *filled).mapInArrow(run, schema)


def likeness(one: Column, other: Column, hashes: int = HASHES) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1; bytes that are equal by chance are taken off."""
    both = F.arrays_zip(*[F.regexp_extract_all(c, F.lit("(..)"), F.lit(1)).alias(n) for c, n in ((one, "a"), (other, "b"))])
    same = F.size(F.filter(both, lambda x: x["a"] == x["b"])) / F.lit(float(hashes))
    return F.greatest(F.lit(0.0), (same - 1 / 256) / (1 - 1 / 256))
