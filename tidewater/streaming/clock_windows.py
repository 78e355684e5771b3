"""Windows of processing time: each is given out when the clock passes its end, with or without new data.

A reading belongs to the window in which its micro-batch started.  The open window of each key is
kept in the checkpoint with a timer, so it survives a stop and is given out by the next run.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.session import ship_package

OUTPUT = "id string, window_start timestamp, window_end timestamp, row_count bigint, vc_sum bigint"


def _totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per sensor and Arrow batch, so that the shuffle carries totals and no sensor's rows go to one task."""
    for batch in batches:
        yield batch[batch["reading"]].groupby(["id", "now_ms"], dropna=False, as_index=False)[["n", "known", "vc"]].sum()


def _processor(size_ms: int):
    def advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start, rows, known, total = state.get if state.exists else (None, 0, 0, 0)

        def window() -> pd.DataFrame:
            begin = pd.Timestamp(start, unit="ms")
            total_or_null = pd.array([total if known else None], dtype="Int64")
            return pd.DataFrame({"id": [key[0]], "window_start": [begin], "window_end": [begin + pd.Timedelta(size_ms, "ms")],
                                 "row_count": [rows], "vc_sum": total_or_null})

        if state.hasTimedOut:
            state.remove()
            yield window()
            return
        for batch in batches:
            for now, n, has, vc in zip(*[batch[c].tolist() for c in ("now_ms", "n", "known", "vc")]):
                if start is not None and now >= start + size_ms:
                    yield window()
                    start, rows, known, total = None, 0, 0, 0
                start = now - now % size_ms if start is None else start
                rows, known, total = rows + n, known + has, total + vc
        state.update((start, rows, known, total))
        state.setTimeoutDuration(max(1, start + size_ms - state.getCurrentProcessingTimeMs()))

    return advance


def clock_windows(readings: DataFrame, seconds: int) -> DataFrame:
    """Per sensor and window of processing time: bounds, rows and vc sum."""
    spark = readings.sparkSession
    ship_package(spark)
    schema = "id string, now_ms bigint, n bigint, known bigint, vc bigint"
    # One tick a second keeps micro-batches coming, so that timers fire without new readings.
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(
        F.lit(None).cast("string").alias("id"), F.lit(None).cast("int").alias("vc"), F.lit(False).alias("reading"))
    rows = readings.select("id", "vc", F.lit(True).alias("reading")).unionByName(ticks).select(
        "id", F.unix_millis(F.current_timestamp()).alias("now_ms"), F.lit(1).cast("bigint").alias("n"),
        F.col("vc").isNotNull().cast("bigint").alias("known"), F.coalesce("vc", F.lit(0)).cast("bigint").alias("vc"), "reading")
    return rows.mapInPandas(_totals, schema).groupBy("id").applyInPandasWithState(
        _processor(seconds * 1000), outputStructType=OUTPUT, stateStructType="start bigint, n bigint, known bigint, total bigint",
        outputMode="append", timeoutConf=GroupStateTimeout.ProcessingTimeTimeout)


def start_windows(readings: DataFrame, seconds: int, folder: str):
    """Start the endless job; ``folder`` keeps its results and its checkpoint."""
    return clock_windows(readings, seconds).writeStream.format("parquet").option("path", f"{folder}/windows").option(
        "checkpointLocation", f"{folder}/checkpoint").trigger(processingTime="1 second").start()


def run_windows(spark: SparkSession, readings: DataFrame, seconds: int, folder: str) -> DataFrame:
    """Take in all readings there are, wait until the clock has passed the last window, and stop."""
    query = start_windows(readings, seconds, folder)
    try:
        while not _idle(query):
            time.sleep(0.2)
            if not query.isActive:
                raise query.exception() or RuntimeError("the query was stopped")
    finally:
        query.stop()
    return spark.read.schema(OUTPUT).parquet(f"{folder}/windows")


def _idle(query) -> bool:
    """Whether the last micro-batch read no reading and left no window open."""
    last = query.lastProgress
    if last is None or not last["stateOperators"]:
        return False
    readings = [s["numInputRows"] for s in last["sources"] if not s["description"].startswith("Rate")]
    return not sum(readings) and not last["stateOperators"][0]["numRowsTotal"]
