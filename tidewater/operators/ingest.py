"""Sensor-line ingest: typed readings for valid lines, a quarantine with reasons for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.lines import reading_columns


def parse_lines(lines: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """Add ``id``, ``ts``, ``vc`` and ``reason`` (null when the line is valid) to each line."""
    cols = reading_columns(F.col(value))
    return lines.select(*keep, *[c.alias(n) for n, c in cols.items()])


def valid_readings(lines: DataFrame, keep: list[str], value: str = "value", on_invalid: str = "skip") -> DataFrame:
    """The typed readings of valid lines, with the ``keep`` columns in front.

    ``on_invalid="skip"`` leaves invalid lines out (see :func:`rejected_lines` for the
    quarantine); ``"fail"`` stops the job at the first invalid line, naming it.
    """
    parsed = parse_lines(lines, keep + ([] if value in keep else [value]), value)
    if on_invalid == "fail":
        problem = F.concat(F.lit("invalid sensor line ("), F.col("reason"), F.lit("): "), F.col(value))
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(problem)))
    return parsed.where(F.col("reason").isNull()).select(*keep, "id", "ts", "vc")


def rejected_lines(lines: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """Invalid lines unchanged, with the first rule they fail as ``reason``."""
    parsed = lines.select(*keep, F.col(value).alias("__v"), reading_columns(F.col(value))["reason"].alias("reason"))
    return parsed.where(F.col("reason").isNotNull()).select(*keep, F.col("__v").alias(value), "reason")
