"""Word counts over text lines: tokens, totals and running counts.

Tokens come from :func:`tidewater.functions.text.space_tokens` (single-space split, no
case folding).  Word frequencies are heavily skewed, so nothing here sends all
occurrences of a word to one task: totals use partial aggregation, and running counts
are generated from per-word totals in bounded pieces spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import space_tokens

PIECE = 100_000


def tokenize(lines: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    out = lines.select(*keep, F.posexplode(space_tokens(F.col(value))).alias("pos", "word"))
    return out.withColumn("pos", F.col("pos").cast("int"))


def word_totals(tokens: DataFrame) -> DataFrame:
    """``word, cnt``: occurrences of each distinct token in the whole input."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def expand_ranges(ranges: DataFrame, piece: int = PIECE) -> DataFrame:
    """Rows ``(word, cnt)`` for every ``cnt`` in ``[lo, hi]`` of each ``(word, lo, hi)`` range.

    A range is first cut into pieces of at most ``piece`` counts, the pieces are spread
    over tasks, and only then expanded, so a word with billions of occurrences is
    generated by many tasks.
    """
    pieces = ranges.select(
        "word",
        F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("hi") - F.col("lo")) / piece).cast("bigint"))
        ).alias("__p"),
        "lo",
        "hi",
    )
    start = F.col("lo") + F.col("__p") * piece
    stop = F.least(F.col("hi"), start + (piece - 1))
    spread = pieces.repartition("word", "__p")
    return spread.select("word", F.explode(F.sequence(start, stop)).alias("cnt"))


def running_word_counts(tokens: DataFrame, piece: int = PIECE) -> DataFrame:
    """``(word, count so far)`` for every occurrence; as a multiset ``(word, 1..total)``."""
    totals = word_totals(tokens)
    ranges = totals.select("word", F.lit(1).cast("bigint").alias("lo"), F.col("cnt").alias("hi"))
    return expand_ranges(ranges, piece)
