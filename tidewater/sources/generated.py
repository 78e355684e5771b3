"""Generated rows: ``count`` values computed from an index, as a table or a rate-limited stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def numbered(index: Column, prefix: str = "num-") -> Column:
    """The default row of a generator: the prefix followed by the index."""
    return F.concat(F.lit(prefix), index.cast("string"))


def sequence_source(spark: SparkSession, count: int, start: int = 0, prefix: str = "num-") -> DataFrame:
    """``count`` rows ``value`` for the indexes ``start .. start + count - 1`` (a batch table)."""
    return spark.range(start, start + count).select(numbered(F.col("id"), prefix).alias("value"))


def sequence_stream(
    spark: SparkSession, count: int, rows_per_second: int, start: int = 0, prefix: str = "num-"
) -> DataFrame:
    """The same rows as a stream produced at ``rows_per_second``.

    Spark's rate source numbers rows from 0 and never ends; rows past ``count`` are
    filtered out, so the caller stops the query once ``count`` rows have arrived.
    """
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.where(F.col("value") < count).select(numbered(F.col("value") + start, prefix).alias("value"))
