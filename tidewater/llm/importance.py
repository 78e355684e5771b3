"""Draws the documents whose word features look most like a target set.

Features (single words, or runs of a few) are hashed into buckets.  A bucket's gain is a thousand times the
logarithm of how much likelier it is in the target than in the corpus, rounded down, and a document's weight is the mean gain
of its features.  Adding noise with a Gumbel distribution to each weight and taking the largest scores draws
without replacement, in proportion to the exponentiated weights.

Weights are exact integers from bit planes.  Plane k of a document has a bit for each bucket whose
count has bit k; plane j of the gains has one for each bucket whose gain has bit j, positive and negative gains apart.  The
number of bits that two planes share, times 2 ** (k + j), summed over all pairs, is the sum of gains.

A null text has no features and weight 0.  Repeated rows are documents of their own.  Counts are
summed by task before they are shuffled; only the counts of buckets and of scores, both of bounded number, come together.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import documents, prepare, table
from tidewater.llm.words import pieces, text_bytes, word_spans
from tidewater.session import stored

BUCKETS = 10_000
_LONG = 64
#: Bytes between words: all of ASCII but letters and digits.
_OUTSIDE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _crc_table() -> np.ndarray:
    """The checksum register after each byte, by the rule of CRC-32."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, (value >> 1) ^ np.uint32(0xEDB88320), value >> 1)
    return value


_CRC = _crc_table()


def _extend(sums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 checksums continued with the bytes of a span each."""
    out = ~sums
    rest = np.flatnonzero(ends - starts <= _LONG)
    for k in range(_LONG):
        rest = rest[ends[rest] - starts[rest] > k]
        if not len(rest):
            break
        out[rest] = _CRC[(out[rest] ^ data[starts[rest] + k]) & 255] ^ (out[rest] >> 8)
    out = ~out
    for i in np.flatnonzero(ends - starts > _LONG):
        out[i] = zlib.crc32(data[starts[i] : ends[i]], int(sums[i]))
    return out


def features(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all runs of 1 to ``longest`` words: the number of their text, and their bucket; then each text's words."""
    data, at = text_bytes(column)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends = word_spans(data, at, _OUTSIDE)
    text = np.searchsorted(at, starts, side="right") - 1
    sums = np.zeros(len(starts), np.uint32)
    space, owners, found = np.array([32], np.uint8), [], []
    for n in range(longest):
        m = len(starts) - n
        if m <= 0:
            break
        if n:
            zeros = np.zeros(m, np.int64)
            sums = _extend(sums[:m], space, zeros, zeros + 1)
        sums = _extend(sums[:m], data, starts[n:], ends[n:])
        whole = text[:m] == text[n:]
        owners.append(text[:m][whole])
        found.append((sums % np.uint32(buckets))[whole])
    none = np.zeros(0, np.int64)
    return np.concatenate([*owners, none]), np.concatenate([*found, none]), np.bincount(text, minlength=len(column))


def bucket_counts(df: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    prepare(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                total += np.bincount(features(piece.column(0), longest, buckets)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    parts = df.select(F.coalesce(text, F.lit("")).alias("text")).mapInArrow(run, "bucket bigint, n bigint")
    total = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus, rounded down."""
    n, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _planes(rows: np.ndarray, places: np.ndarray, values: np.ndarray, n: int, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Bit planes of sparse values, packed: the bit, and ``n`` rows of at least ``width`` bits."""
    for k in range(int(values.max(initial=0)).bit_length()):
        bits = np.zeros((n, -(-width // 64) * 64), bool)
        on = (values >> k) & 1 == 1
        bits[rows[on], places[on]] = True
        yield k, np.packbits(bits, axis=1).view(np.uint64)


def gain_sums(text: np.ndarray, bucket: np.ndarray, n: int, gain: np.ndarray) -> np.ndarray:
    """The sum of the gains of each text's features, by bit planes."""
    width = len(gain)
    cells, counts = np.unique(text * width + bucket, return_counts=True)
    every = np.arange(width)
    signed = [(sign << j, plane[0]) for sign in (1, -1)
              for j, plane in _planes(np.zeros(width, np.int64), every, np.maximum(gain * sign, 0), 1, width)]
    out = np.zeros(n, np.int64)
    for k, plane in _planes(cells // width, cells % width, counts, n, width):
        for factor, gain_plane in signed:
            out += np.bitwise_count(plane & gain_plane).sum(axis=1, dtype=np.int64) * (factor << k)
    return out


def weights(df: DataFrame, key: str, gain: np.ndarray, text: str = "text", longest: int = 1) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight``, the mean gain of a text's features rounded down."""
    prepare(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                owner, bucket, words = features(piece.column(1), longest, len(gain))
                n = np.bincount(owner, minlength=len(piece))
                mean = gain_sums(owner, bucket, len(piece), gain) // np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(words), pa.array(n), pa.array(mean)], names=[key, "n_words", "n_features", "weight"])

    rows = df.select(key, F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"{key} {df.schema[key].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")


def draw(weighted: DataFrame, key: str, percent: int, least_words: int, seed: int) -> DataFrame:
    """Adds ``score``, and ``rank`` for the given share of the texts with enough words; the others' rank is null.

    Ranks are found without a sort of all rows: scores are whole numbers of a small range, so their counts say how many
    rows stand above each score.  Equal scores are ranked by ``key``.  Noise comes from a hash of the seed and the key.
    """
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((F.coalesce(hashed, F.lit(0.0)) + 0.5) / 4294967296.0)))
    scored = stored(weighted.withColumn("score", F.col("weight") + noise), "importance")
    able = F.col("n_words") >= least_words
    counts = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    # No more scores than whole numbers between the least and the largest gain and noise, so they are few.
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = counts.select("score", above.alias("above"), F.sum("n").over(Window.partitionBy()).alias("all"))
    wanted = wanted.selectExpr("score", "above", f"all * {percent} div 100 as wanted").where("above < wanted")
    joined = scored.join(F.broadcast(wanted), "score", "left")
    near = able & F.col("above").isNotNull()
    place = (F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(key))).cast("bigint")
    ranked = joined.where(near).withColumn("place", place).withColumn("rank", F.expr("if(place <= wanted, place, null)"))
    others = joined.where(~near).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.select(*scored.columns, "rank").unionByName(others.select(*scored.columns, "rank"))


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn by their likeness to the benchmark texts."""
    docs = documents(spark, data_dir)
    gain = gains(bucket_counts(docs), bucket_counts(table(spark, data_dir, "benchmark")))
    return draw(weights(docs, "doc_id", gain), "doc_id", 10, 20, 2024).select("doc_id", "n_features", "weight", "score", "rank")
