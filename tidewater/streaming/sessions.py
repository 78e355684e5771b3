"""Sessions over a stream, each given out once, when it can no longer grow.

Spark keeps the open sessions of each key in the checkpoint and closes one when the latest
arrival seen, less the delay, has passed its end.  So the last sessions stay open for as long as
nothing newer arrives; :func:`close` ends the input and gives them out as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.windows import sum_long
from tidewater.streaming import runner

#: Stands after every reading, so that all sessions before it are over.
END_OF_INPUT = "9999-01-01"


def session_totals(readings: DataFrame, gap: str, delay: str) -> DataFrame:
    """Per sensor and session of arrival time: bounds, rows and vc sum.

    A reading that arrives more than ``delay`` behind the newest one may be left out.
    """
    session = F.session_window("arrived_at", gap)
    out = readings.withWatermark("arrived_at", delay).groupBy("id", session.alias("s")).agg(
        F.count(F.lit(1)).alias("row_count"), sum_long("vc").alias("vc_sum"))
    return out.select("id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "row_count", "vc_sum")


def run_sessions(spark: SparkSession, readings: DataFrame, folder: str, gap: str, delay: str, close: bool) -> DataFrame:
    """Take in everything that has arrived; returns all sessions given out so far.

    ``folder`` keeps results and checkpoint: a run with an earlier run's folder goes on with the sessions left open.  With
    ``close`` the input ends here: open sessions are closed, and the folder takes no further readings.
    """
    # Each hot sensor's rows are merged into sessions before the shuffle.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    end, out = f"{folder}/end", f"{folder}/sessions"
    marks = spark.createDataFrame([], readings.schema)
    marks.write.mode("append").parquet(end)

    def run() -> None:
        rows = readings.unionByName(spark.readStream.schema(readings.schema).parquet(end))
        runner.to_files(session_totals(rows, gap, delay), out, f"{folder}/checkpoint")

    run()
    if close:
        mark = spark.range(1).select(*[
            F.lit(END_OF_INPUT if f.name == "arrived_at" else None).cast(f.dataType).alias(f.name) for f in readings.schema])
        mark.write.mode("append").parquet(end)
        run()
    return spark.read.schema("id string, session_start timestamp, session_end timestamp, row_count bigint, vc_sum bigint").parquet(out)
