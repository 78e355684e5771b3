"""Running word counts over an unbounded stream of lines.

Spark's streaming aggregation keeps one total per word in the checkpoint, adds up each task's
tokens before the shuffle, and hands on the totals that a micro-batch changed.  These are stored per
micro-batch.  A word's occurrences in a micro-batch are those between its total before and its
total now, so one row per occurrence is made when the result is read, not while the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import words
from tidewater.streaming import runner


def run_counts(lines: DataFrame, out: str, checkpoint: str, value: str = "value") -> None:
    """Count the words of everything that has arrived; goes on from the checkpoint of an earlier run."""
    totals = words.word_totals(words.tokenize(lines, [], value))
    runner.each_batch(totals, lambda batch, batch_id: runner.overwrite_batch(batch, out, batch_id), checkpoint, "update")


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(word, cnt)``: one row per occurrence of a word, with its count so far."""
    changed = spark.read.schema("word string, cnt bigint, batch_id bigint").parquet(out)
    before = F.lag("cnt", 1, 0).over(Window.partitionBy("word").orderBy("batch_id"))
    return words.expand_ranges(changed.select("word", (before + 1).alias("lo"), F.col("cnt").alias("hi")))
