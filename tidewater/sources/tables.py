"""Typed readers for the workload's Parquet tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers pass an
explicit schema, so nothing is inferred, and return lazy frames: column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "sensor_readings": "seq bigint, id string, ts bigint, vc int, arrived_at timestamp",
    "sensor_lines": "file_name string, line_no int, landed_at timestamp, value string",
    "word_lines": "file_name string, line_no int, landed_at timestamp, value string",
    "topic_records": "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary",
    "cdc_envelopes": "capture_topic string, captured_at timestamp, envelope string",
    "tag_snapshot": "id bigint, tags string",
    "ws_rows": "id string, ts bigint, vc int",
    "sensor_marks": "mark_id bigint, id string, label string, n int, marked_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as a batch frame with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as an append-only stream with its declared schema.

    The path is given as a one-file glob when the table is a single file, because a
    streaming file source reads folders and globs, not plain files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    head, _, last = path.rpartition("/")
    return reader.parquet(f"{head}/[{last[0]}]{last[1:]}")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines")


def word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines")


def marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_marks")
