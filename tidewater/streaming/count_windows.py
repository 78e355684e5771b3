"""Count windows over a stream: the last ``size`` readings of a key, fired every ``slide``.

A tumbling count window is the case ``slide == size``.  Each micro-batch numbers its readings per key by ``seq``,
going on from those before it, and emits every window that fires.  What is carried on are the last ``size - 1``
readings of each key with their numbers.  A hot key's readings are split over many tasks, and none holds them all.
Readings that do not complete a window wait until later micro-batches fill it, so an unfinished tail is never emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import running as run
from tidewater.operators import windows as win
from tidewater.streaming.carried import run_carried


def count_windows_stream(
    readings: DataFrame, size: int, slide: int | None, folder: str, rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Fired count windows of a streaming readings frame so far (``slide`` None: tumbling).

    Columns: ``id``, ``rn`` (the firing reading's number), ``row_count``, ``vc_sum``, ``first_seq`` and ``last_seq``.
    """
    keep = max(1, size - 1)

    def compute(rows: DataFrame) -> DataFrame:
        new = rows.where("NOT carried")
        # One row before a key's new readings stands for all earlier ones.
        earlier = rows.groupBy("id").agg(F.min(F.when(~F.col("carried"), F.col("seq") - 1)).alias("seq"), F.max("__rn").alias("n"))
        earlier = earlier.where("seq IS NOT NULL AND n IS NOT NULL").selectExpr("seq", "id", "CAST(NULL AS INT) AS vc", "n", "true AS carried")
        counted = new.selectExpr("seq", "id", "vc", "1L AS n", "carried").unionByName(earlier)
        counted = run.running(counted, ["id"], "seq", [run.run_sum("__rn", "n")], rows_per_chunk=rows_per_chunk).where("NOT carried")
        numbered = counted.select("seq", "id", "vc", F.col("__rn").cast("bigint").alias("__rn"), "carried")
        numbered = numbered.unionByName(rows.where("carried").select(*numbered.columns))
        fired = win.numbered_count_windows(numbered, ["id"], "seq", size, slide or size, [
            win.sum_long("vc").alias("vc_sum"), F.min_by("seq", "__rn").alias("first_seq"), F.max_by("carried", "__rn").alias("before")])
        return fired.where("NOT before").select("id", "rn", "row_count", "vc_sum", "first_seq", "last_seq")

    def carry(rows: DataFrame) -> DataFrame:
        latest = Window.partitionBy("id").orderBy("carried", F.desc("__rn"), F.desc("seq"))
        last = rows.withColumn("nth", F.row_number().over(latest)).where(F.col("nth") <= keep)
        seen = rows.groupBy("id").agg((F.count_if(~F.col("carried")) + F.coalesce(F.max("__rn"), F.lit(0))).alias("seen"))
        last = last.join(seen.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id")))
        return last.withColumn("__rn", F.col("seen") - F.col("nth") + 1)

    stream = readings.selectExpr("seq", "id", "vc", "CAST(NULL AS BIGINT) AS __rn")
    return run_carried(stream, compute, carry, "carried", folder)
