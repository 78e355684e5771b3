"""File outputs: one folder per value of a routing column, and time-bucketed text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(
    df: DataFrame,
    path: str,
    by: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    max_records_per_file: int = 5_000_000,
) -> None:
    """Write each value of ``by`` to its own folder ``by=<value>`` in one pass.

    Every task writes its own rows into the folders of the values it holds, so a route
    that takes most rows is still written by all tasks (no shuffle by route); files are
    capped at ``max_records_per_file`` rows.
    """
    (
        df.write.mode(mode)
        .format(fmt)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(by)
        .save(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: str, by: str, fmt: str = "parquet") -> DataFrame:
    """Read back a folder written by :func:`write_partitioned`."""
    return spark.read.schema(schema).format(fmt).load(path).select(*[c.split()[0] for c in schema.split(",")])


def hour_bucket(time: Column, session_time_zone: str = "UTC") -> Column:
    """The default time bucket of a row: its UTC hour as ``yyyy-MM-dd--HH``.

    ``date_format`` renders in the session time zone, so the instant is first shifted
    by that zone's offset; pass the session's ``spark.sql.session.timeZone``.
    """
    return F.date_format(F.to_utc_timestamp(time, session_time_zone), "yyyy-MM-dd--HH")


def write_bucketed_text(df: DataFrame, path: str, value: str, bucket: Column, max_records_per_file: int = 100_000) -> None:
    """UTF-8 lines in one folder per time bucket, files rolled by row count."""
    (
        df.select(F.col(value).alias("value"), bucket.alias("bucket"))
        .write.mode("append")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("bucket")
        .text(path)
    )


def read_bucketed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back :func:`write_bucketed_text` output: ``bucket`` and ``value`` per line.

    Files are read whole and cut at ``\n`` so every byte of a line is kept.
    """
    raw = spark.read.format("text").schema("value string, bucket string").option("wholetext", True).load(path)
    parts = F.split(F.col("value"), "\n", -1)
    lines = F.slice(parts, 1, F.size(parts) - 1)
    return raw.select("bucket", F.explode(lines).alias("value"))


def stream_bucketed_text(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    value: str,
    bucket: Column,
    max_records_per_file: int = 100_000,
    trigger_interval: str = "10 seconds",
):
    """Start a stream writing UTF-8 lines into time-bucket folders, a micro-batch every interval.

    Spark's file sink commits each micro-batch exactly once through its log in
    ``path``; files roll by row count and by micro-batch.  Returns the running query.
    """
    return (
        stream.select(F.col(value).alias("value"), bucket.alias("bucket"))
        .writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("bucket")
        .trigger(processingTime=trigger_interval)
        .start()
    )
