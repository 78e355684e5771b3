"""Restartable ingest of landed sensor lines into a readings table and a quarantine.

One streaming query reads the landing folder; each micro-batch is parsed once and
written to two tables, ``readings`` (valid lines, typed) and ``rejects`` (invalid
lines with file, line number and reason), each under ``batch_id=N``.  A replayed batch
overwrites its own folders, so after any number of stops and restarts every landed
line is in exactly one of the two tables, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import ingest
from tidewater.sources import landing
from tidewater.streaming import runner

POSITION = ["file_name", "line_no"]


def run_ingest(
    spark: SparkSession, landing_dir: str, out: str, checkpoint: str, files_per_trigger: int = 1000
) -> tuple[str, str]:
    """Ingest everything landed so far; returns the readings and rejects table paths."""
    readings_path, rejects_path = f"{out}/readings", f"{out}/rejects"

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_lines(batch, POSITION + ["landed_at", "value"]).persist()
        try:
            valid = parsed.where("reason IS NULL").select(*POSITION, "id", "ts", "vc")
            bad = parsed.where("reason IS NOT NULL").select(*POSITION, "value", "reason")
            runner.overwrite_batch(valid, readings_path, batch_id)
            runner.overwrite_batch(bad, rejects_path, batch_id)
        finally:
            parsed.unpersist()

    landing.each_landed(spark, landing_dir, write, checkpoint, files_per_trigger)
    return readings_path, rejects_path


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("file_name", "line_no", "id", "ts", "vc")


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("file_name", "line_no", "value", "reason")
