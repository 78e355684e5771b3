"""Jobs over text: scanning landed files, tokenizing, word counts (batch, bounded, unbounded)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import words
from tidewater.sources import landing, tables
from tidewater.streaming import runner
from tidewater.streaming.word_counts import read_counts, run_counts

TOKENIZE_LINES_SQL = """
WITH t AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM word_lines
)
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word
FROM t, range(1, len(toks) + 1) r(i)
"""
WORD_COUNT_BATCH_SQL = f"""
SELECT word, count(*) AS cnt FROM ({TOKENIZE_LINES_SQL}) GROUP BY word
"""
WORD_COUNT_RUNNING_SQL = f"""
SELECT word, row_number() OVER (PARTITION BY word) AS cnt FROM ({TOKENIZE_LINES_SQL})
"""
TEXT_SCAN_SQL = "SELECT value FROM word_lines"
LINE_STREAM_SQL = "SELECT value FROM sensor_lines"
FILES_PER_TRIGGER = 500


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-space token of each ``word_lines`` line, with its position."""
    return words.tokenize(tables.word_lines(spark, data_dir), ["file_name", "line_no"])


def text_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed text files as one row per line (``value string``), bytes kept as they are."""
    return landing.read_landed_lines(spark, landing_dir).select("value")


def word_count_batch(spark: SparkSession, landing_dir: str, out: str) -> DataFrame:
    """Batch job: each word's total over landed files, written as a Parquet table."""
    lines = landing.read_landed_lines(spark, landing_dir)
    words.word_totals(words.tokenize(lines, [])).write.parquet(out)
    return spark.read.schema("word string, cnt bigint").parquet(out)


def word_count_running(spark: SparkSession, landing_dir: str, out: str, checkpoint: str) -> DataFrame:
    """Bounded stream: landed files read once as a stream; ``(word, count so far)`` per occurrence."""
    lines = landing.stream_landed_lines(spark, landing_dir)
    run_counts(lines, out, checkpoint)
    return read_counts(spark, out)


def word_count_landing_stream(
    spark: SparkSession, landing_dir: str, out: str, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Unbounded job: running word counts over files arriving in a landing folder.

    Processes what has landed, a bounded number of files per micro-batch, and stops;
    calling it again with the same ``checkpoint`` continues with files landed since,
    each word's count carried over.
    """
    lines = landing.stream_landed_lines(spark, landing_dir, files_per_trigger)
    run_counts(lines, out, checkpoint)
    return read_counts(spark, out)


def line_stream(
    spark: SparkSession, landing_dir: str, out: str, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Lines of files arriving in a landing folder, as a stream into a file table.

    The checkpoint records which files were processed, so a restart neither skips nor
    repeats a file.
    """
    landing.each_landed(
        spark, landing_dir, lambda lines, batch_id: runner.overwrite_batch(lines, out, batch_id), checkpoint, files_per_trigger)
    return spark.read.schema("file_name string, line_no int, landed_at timestamp, value string").parquet(out)
