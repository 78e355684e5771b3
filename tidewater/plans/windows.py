"""Jobs computing running aggregates and time, session and count windows over readings.

Arrival windows use ``arrived_at``; the daily job uses the reading's own ``ts`` read as
epoch milliseconds.  A null sensor id is a key of its own everywhere.  Running
aggregates and count windows follow arrival order, which is ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import aggregates, folds
from tidewater.operators import running as run
from tidewater.operators import windows as win
from tidewater.sources import tables

KEY = ["id"]

SENSOR_DAILY_REDUCE_SQL = """
SELECT id,
       to_timestamp((ts // 86400000) * 86400) AS window_start,
       to_timestamp((ts // 86400000 + 1) * 86400) AS window_end,
       arg_max(ts, seq) AS ts, sum(CAST(vc AS BIGINT)) AS vc_sum, count(*) AS row_count
FROM sensor_readings WHERE ts IS NOT NULL
GROUP BY id, ts // 86400000
"""
SENSOR_WINDOW_REDUCE_SQL = """
SELECT id,
       to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(arrived_at) // 5000000 + 1) * 5) AS window_end,
       arg_max({'t': ts}, seq).t AS ts, sum(CAST(vc AS BIGINT)) AS vc_sum, count(*) AS row_count
FROM sensor_readings
GROUP BY id, epoch_us(arrived_at) // 5000000
"""
SENSOR_WINDOW_SUM_SQL = """
SELECT id,
       to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(arrived_at) // 5000000 + 1) * 5) AS window_end,
       CAST(coalesce(sum(CAST(vc AS BIGINT)), 0) AS VARCHAR) AS vc_sum
FROM sensor_readings
GROUP BY id, epoch_us(arrived_at) // 5000000
"""
SENSOR_WINDOW_CONTENTS_SQL = """
SELECT id,
       to_timestamp((epoch_us(arrived_at) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(arrived_at) // 10000000 + 1) * 10) AS window_end,
       count(*) AS row_count,
       list({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY seq) AS readings
FROM sensor_readings
GROUP BY id, epoch_us(arrived_at) // 10000000
"""
SLIDING_WINDOW_SQL = """
WITH w AS (
  SELECT id, vc, epoch_us(arrived_at) // 5000000 - k AS slot
  FROM sensor_readings, range(2) r(k)
)
SELECT id, to_timestamp(slot * 5) AS window_start, to_timestamp(slot * 5 + 10) AS window_end,
       count(*) AS row_count, sum(CAST(vc AS BIGINT)) AS vc_sum
FROM w GROUP BY id, slot
"""
WINDOW_ALL_SQL = """
SELECT to_timestamp((epoch_us(arrived_at) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(arrived_at) // 10000000 + 1) * 10) AS window_end,
       count(*) AS row_count, count(DISTINCT id) AS distinct_ids, sum(CAST(vc AS BIGINT)) AS vc_sum
FROM sensor_readings
GROUP BY epoch_us(arrived_at) // 10000000
"""
SESSION_WINDOW_SQL = """
WITH r AS (
  SELECT id, seq, vc, epoch_us(arrived_at) AS s, epoch_us(arrived_at) + 5000000 AS e FROM sensor_readings
), f AS (
  SELECT *, max(e) OVER (PARTITION BY id ORDER BY s, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM r
), g AS (
  SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY s, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT id, make_timestamptz(min(s)) AS session_start, make_timestamptz(max(e)) AS session_end,
       count(*) AS row_count, sum(CAST(vc AS BIGINT)) AS vc_sum
FROM g GROUP BY id, sid
"""
SENSOR_DYNAMIC_SESSIONS_SQL = """
WITH r AS (
  SELECT id, seq, vc, epoch_us(arrived_at) AS s, epoch_us(arrived_at) + CAST(vc AS BIGINT) * 1000000 AS e
  FROM sensor_readings WHERE vc > 0
), f AS (
  SELECT *, max(e) OVER (PARTITION BY id ORDER BY s, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM r
), g AS (
  SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY s, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT id, make_timestamptz(min(s)) AS session_start, make_timestamptz(max(e)) AS session_end,
       count(*) AS row_count, sum(CAST(vc AS BIGINT)) AS vc_sum
FROM g GROUP BY id, sid
"""
SENSOR_DYNAMIC_SESSION_REJECTS_SQL = "SELECT * FROM sensor_readings WHERE vc IS NULL OR vc <= 0"
COUNT_WINDOW_SQL = """
WITH n AS (
  SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM sensor_readings
)
SELECT id, (rn - 1) // 5 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(CAST(vc AS BIGINT)) AS vc_sum
FROM n GROUP BY id, (rn - 1) // 5 HAVING count(*) = 5
"""
SENSOR_SLIDING_COUNT_WINDOWS_SQL = """
WITH n AS (
  SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM sensor_readings
)
SELECT id, rn,
       count(*) OVER w AS row_count,
       sum(CAST(vc AS BIGINT)) OVER w AS vc_sum,
       seq AS last_seq
FROM n
WINDOW w AS (PARTITION BY id ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
QUALIFY rn % 2 = 0
"""
SENSOR_RUNNING_SUM_SQL = """
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       sum(CAST(vc AS BIGINT)) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS vc_sum
FROM sensor_readings
"""
SENSOR_RUNNING_REDUCE_SQL = """
SELECT seq, id, ts,
       sum(CAST(vc AS BIGINT)) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS vc_sum
FROM sensor_readings
"""
RUNNING_MAX_SQL = """
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       max(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS vc_max
FROM sensor_readings
"""
RUNNING_MIN_SQL = """
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       min(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS vc_min
FROM sensor_readings
"""
RUNNING_MAX_BY_SQL = """
WITH h AS (
  SELECT seq, id,
         max(CASE WHEN vc IS NOT NULL THEN {'vc': vc, 'neg': -seq, 'seq': seq, 'ts': ts} END)
           OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS held,
         first_value({'seq': seq, 'ts': ts, 'vc': vc}) OVER (PARTITION BY id ORDER BY seq) AS first_row
  FROM sensor_readings
)
SELECT seq, id,
       coalesce(held.seq, first_row.seq) AS held_seq,
       CASE WHEN held IS NULL THEN first_row.ts ELSE held.ts END AS ts,
       CASE WHEN held IS NULL THEN first_row.vc ELSE held.vc END AS vc
FROM h
"""
SENSOR_DAILY_LEVELS_SQL = """
SELECT id, date_trunc('day', arrived_at) AS window_start, date_trunc('day', arrived_at) + INTERVAL 1 DAY AS window_end,
       count(vc) AS level_count, quantile_disc(vc, 0.05) AS p05, quantile_disc(vc, 0.5) AS p50, quantile_disc(vc, 0.95) AS p95
FROM sensor_readings GROUP BY ALL
"""


def daily_reduce(df: DataFrame) -> DataFrame:
    """Per sensor and UTC day of the reading's own ``ts``: last-arrived ts, vc sum, rows."""
    return win.time_windows(
        df.where(F.col("ts").isNotNull()),
        KEY,
        F.timestamp_millis("ts"),
        "1 day",
        [
            win.last_by("ts", "seq").alias("ts"),
            win.sum_long("vc").alias("vc_sum"),
            F.count(F.lit(1)).alias("row_count"),
        ],
    )


def window_reduce(df: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Per sensor and arrival window: the fold of last-arrived ts and summed vc, with rows."""
    return win.time_windows(
        df,
        KEY,
        "arrived_at",
        size,
        [
            win.last_by("ts", "seq").alias("ts"),
            win.sum_long("vc").alias("vc_sum"),
            F.count(F.lit(1)).alias("row_count"),
        ],
    )


def window_sum_text(df: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Incremental vc sum per sensor and arrival window, as decimal text ("0" if all null)."""
    return win.time_windows(
        df,
        KEY,
        "arrived_at",
        size,
        [F.coalesce(win.sum_long("vc"), F.lit(0).cast("bigint")).cast("string").alias("vc_sum")],
    )


def window_contents(df: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Per sensor and arrival window: bounds, row count and all rows sorted by seq."""
    return win.time_windows(
        df,
        KEY,
        "arrived_at",
        size,
        [F.count(F.lit(1)).alias("row_count"), win.window_contents(["seq", "ts", "vc"], "seq").alias("readings")],
    )


def window_counts(df: DataFrame, size: str, slide: str | None = None, keys: list[str] = KEY) -> DataFrame:
    """Per key (or over all rows when ``keys`` is empty) and arrival window: rows and vc sum."""
    return win.time_windows(
        df,
        keys,
        "arrived_at",
        size,
        [F.count(F.lit(1)).alias("row_count"), win.sum_long("vc").alias("vc_sum")],
        slide=slide,
    )


def all_sensor_windows(df: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Arrival windows over all sensors together: rows, distinct non-null ids, vc sum."""
    return win.time_windows(
        df,
        [],
        "arrived_at",
        size,
        [
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            win.sum_long("vc").alias("vc_sum"),
        ],
    )


def gap_sessions(df: DataFrame, gap_seconds: int = 5, rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor, arrival sessions that close after ``gap_seconds`` without a reading."""
    out = win.sessions(
        df.select("seq", "id", "vc", "arrived_at"),
        KEY,
        "arrived_at",
        gap_seconds,
        [F.count(F.lit(1)).alias("row_count"), win.sum_long("vc").alias("vc_sum")],
        tiebreak=["seq"],
        rows_per_chunk=rows_per_chunk,
    )
    return out.select("id", "session_start", "session_end", "row_count", "vc_sum")


def vc_gap_sessions(df: DataFrame, rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK) -> tuple[DataFrame, DataFrame]:
    """Sessions whose gap is each reading's vc in seconds, and the readings without a valid gap."""
    valid, rejects = win.split_by_gap(df, F.col("vc"))
    out = win.sessions(
        valid.select("seq", "id", "vc", "arrived_at"),
        KEY,
        "arrived_at",
        F.col("vc"),
        [F.count(F.lit(1)).alias("row_count"), win.sum_long("vc").alias("vc_sum")],
        tiebreak=["seq"],
        rows_per_chunk=rows_per_chunk,
    )
    return out.select("id", "session_start", "session_end", "row_count", "vc_sum"), rejects


def reading_count_windows(df: DataFrame, size: int = 5, rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor, consecutive windows of ``size`` readings in arrival order."""
    out = win.count_windows(
        df.select("seq", "id", "vc"), KEY, "seq", size, [win.sum_long("vc").alias("vc_sum")], rows_per_chunk
    )
    return out.select("id", "window_no", "first_seq", "last_seq", "vc_sum")


def reading_sliding_count_windows(
    df: DataFrame, size: int = 5, slide: int = 2, rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Per sensor, the last ``size`` readings, fired on every ``slide``-th reading."""
    out = win.sliding_count_windows(
        df.select("seq", "id", "vc"), KEY, "seq", size, slide, [win.sum_long("vc").alias("vc_sum")], rows_per_chunk
    )
    return out.select("id", "rn", "row_count", "vc_sum", "last_seq")


def running_sum(df: DataFrame, rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Running vc sum per sensor; ts stays that of the sensor's first reading."""
    out = run.running(
        df.select("seq", "id", "ts", "vc"), KEY, "seq",
        [run.key_first("first_ts", "ts"), run.run_sum("vc_sum", F.col("vc").cast("bigint"))],
        rows_per_chunk=rows_per_chunk,
    )
    return out.select("seq", "id", F.col("first_ts").alias("ts"), "vc_sum")


def running_reduce(df: DataFrame, rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Running fold per sensor: the row's own (last-arrived) ts with the vc sum so far."""
    out = run.running(
        df.select("seq", "id", "ts", "vc"), KEY, "seq",
        [run.run_sum("vc_sum", F.col("vc").cast("bigint"))], rows_per_chunk=rows_per_chunk,
    )
    return out.select("seq", "id", "ts", "vc_sum")


def running_extreme(df: DataFrame, kind: str, rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Largest (``kind="max"``) or smallest (``"min"``) vc so far per sensor; ts of the first reading."""
    agg = run.run_max("vc_" + kind, "vc") if kind == "max" else run.run_min("vc_" + kind, "vc")
    out = run.running(
        df.select("seq", "id", "ts", "vc"), KEY, "seq", [run.key_first("first_ts", "ts"), agg],
        rows_per_chunk=rows_per_chunk,
    )
    return out.select("seq", "id", F.col("first_ts").alias("ts"), "vc_" + kind)


def running_max_row(df: DataFrame, rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The whole reading holding the largest vc so far per sensor; the earliest wins a tie.

    The held row is the maximum of ``(vc, -seq)`` over rows with a vc; while every vc so
    far is null it is the sensor's first row.
    """
    held = F.when(
        F.col("vc").isNotNull(),
        F.struct(F.col("vc"), (-F.col("seq")).alias("neg"), F.col("seq"), F.col("ts")),
    )
    first = F.struct(F.col("vc"), F.col("seq"), F.col("ts"))
    out = run.running(
        df.select("seq", "id", "ts", "vc"), KEY, "seq", [run.run_max("held", held), run.key_first("first", first)],
        rows_per_chunk=rows_per_chunk,
    )
    pick = F.coalesce(F.col("held").dropFields("neg"), F.col("first"))
    return out.select("seq", "id", pick.seq.alias("held_seq"), pick.ts.alias("ts"), pick.vc.alias("vc"))


def triggered_totals(df: DataFrame, fire: Column, rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One endless window per sensor, emitted wherever ``fire`` holds.

    ``fire`` may use ``row_count`` and ``vc_sum``, the window's cumulative values at the
    current reading, and the reading's own columns.
    """
    out = run.running(
        df.select("seq", "id", "vc"), KEY, "seq",
        [run.run_count("row_count"), run.run_sum("vc_sum", F.col("vc").cast("bigint"))],
        rows_per_chunk=rows_per_chunk,
    )
    out = out.withColumn("row_count", F.col("row_count").cast("bigint"))
    return out.where(fire).select("id", "seq", "row_count", "vc_sum")


def every_nth(n: int) -> Column:
    """A count trigger: fires on every ``n``-th reading of a sensor."""
    return F.col("row_count") % n == 0


def daily_levels(df: DataFrame, percentages: list[int]) -> DataFrame:
    """Per sensor and day of arrival: readings with a vc, and the vc that each percentage of them doesn't exceed."""
    day = F.window("arrived_at", "1 day")
    days = df.select("id", "vc", day.start.alias("window_start"), day.end.alias("window_end"))
    names = ", ".join(f"p{p:02d} int" for p in percentages)
    return aggregates.aggregate(
        days, ["id", "window_start", "window_end"], ["vc"], aggregates.Levels("vc", percentages), f"level_count bigint, {names}")


def moved_by(least: int) -> folds.Step:
    """A fold over vc that keeps a reading once it is ``least`` or more away from the last one kept."""
    def step(kept: int | None, vc: int | None) -> tuple[int | None, bool]:
        keep = vc is not None and (kept is None or abs(vc - kept) >= least)
        return (vc if keep else kept), keep

    return step


def thinned(df: DataFrame, least: int, rows_per_chunk: int = folds.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor, the readings whose vc has moved by ``least`` or more since the last one kept."""
    return folds.fold(df, KEY, "seq", moved_by(least), ["vc"], "__kept boolean", rows_per_chunk).where("__kept").drop("__kept")


def sum_reaches(limit: int) -> folds.Step:
    """A trigger that fires once the sum of vc is ``limit`` or more; nulls add nothing."""
    def trigger(total: int | None, vc: int | None) -> tuple[int, bool]:
        total = (total or 0) + (vc or 0)
        return total, total >= limit

    return trigger


def trigger_windows(df: DataFrame, trigger: folds.Step, rows_per_chunk: int = folds.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sensor, windows that a trigger over vc ends: first and last reading, rows and vc sum."""
    return folds.triggered_windows(
        df.select("seq", "id", "vc"), KEY, "seq", trigger, ["vc"],
        [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("row_count"),
         win.sum_long("vc").alias("vc_sum")], rows_per_chunk)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.readings(spark, data_dir)


def sensor_daily_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day of the reading's own time: last-arrived ts, vc sum, rows."""
    return daily_reduce(_readings(spark, data_dir))


def sensor_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 5-second arrival window: last-arrived ts, summed vc, rows."""
    return window_reduce(_readings(spark, data_dir))


def sensor_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental vc sum per sensor and 5-second arrival window, as decimal text."""
    return window_sum_text(_readings(spark, data_dir))


def sensor_window_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10-second arrival window: bounds, row count and all rows by seq."""
    return window_contents(_readings(spark, data_dir))


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, 10-second arrival windows every 5 seconds: row count and vc sum."""
    return window_counts(_readings(spark, data_dir), "10 seconds", "5 seconds")


def window_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second arrival windows over all sensors together."""
    return all_sensor_windows(_readings(spark, data_dir))


def session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, arrival sessions that close after 5 seconds without a reading."""
    return gap_sessions(_readings(spark, data_dir), 5)


def sensor_dynamic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, arrival sessions with a per-reading gap of vc seconds."""
    return vc_gap_sessions(_readings(spark, data_dir))[0]


def sensor_dynamic_session_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings left out of dynamic sessions because vc is null, zero or negative."""
    return win.split_by_gap(_readings(spark, data_dir), F.col("vc"))[1]


def count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, consecutive windows of 5 readings in arrival order."""
    return reading_count_windows(_readings(spark, data_dir), 5)


def sensor_sliding_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the last 5 readings, fired on every 2nd reading."""
    return reading_sliding_count_windows(_readings(spark, data_dir), 5, 2)


def sensor_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running vc sum per sensor; ts stays that of the sensor's first reading."""
    return running_sum(_readings(spark, data_dir))


def sensor_running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fold per sensor: the row's own ts with the vc sum so far."""
    return running_reduce(_readings(spark, data_dir))


def running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest vc so far per sensor; ts stays that of the sensor's first reading."""
    return running_extreme(_readings(spark, data_dir), "max")


def running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest vc so far per sensor; ts stays that of the sensor's first reading."""
    return running_extreme(_readings(spark, data_dir), "min")


def running_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole reading holding the largest vc so far per sensor; the earliest wins a tie."""
    return running_max_row(_readings(spark, data_dir))


def global_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """One endless window per sensor, emitting its running count and vc sum on every 10th reading."""
    return triggered_totals(_readings(spark, data_dir), every_nth(10))


def sensor_daily_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day of arrival, the levels that 5, 50 and 95 % of its readings don't exceed."""
    return daily_levels(_readings(spark, data_dir), [5, 50, 95])


def sensor_readings_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the readings that are 20 or more away from the last one kept."""
    return thinned(_readings(spark, data_dir), 20)


def sensor_trigger_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, one window after another, each emptied once its vc sum reaches 1,000."""
    return trigger_windows(_readings(spark, data_dir), sum_reaches(1000))


def sensor_sessions_stream(
    spark: SparkSession, data_dir: str, delay: str = "2 days", folder: str | None = None, close: bool = True,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per sensor, arrival sessions of a stream, each given out once it can no longer grow; equals :func:`session_window`.

    ``delay`` is how far a reading may lag behind the newest one; a shorter one gives sessions out sooner.  ``folder``
    and ``close`` are those of :func:`tidewater.streaming.sessions.run_sessions`.
    """
    from tidewater.session import work_dir
    from tidewater.streaming.sessions import run_sessions

    stream = tables.stream_table(spark, data_dir, "sensor_readings", files_per_trigger)
    return run_sessions(spark, stream, folder or work_dir(spark, "sensor_sessions_stream"), "5 seconds", delay, close)


def sensor_clock_windows_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per sensor, 10-second windows of the time at which readings are processed, given out as the clock passes."""
    from tidewater.session import work_dir
    from tidewater.streaming.clock_windows import run_windows

    stream = tables.stream_table(spark, data_dir, "sensor_readings")
    return run_windows(spark, stream, 10, folder or work_dir(spark, "sensor_clock_windows_stream"))


def sensor_running_sum_stream(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None, folder: str | None = None,
    rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """The running vc sum per sensor computed by a stream, one row per reading.

    Same result as :func:`sensor_running_sum` when ``seq`` rises per sensor from one
    micro-batch to the next (readings delivered in arrival order).  Between micro-batches
    each sensor is carried on as one reading: its first ts, the sum so far and its last seq.
    """
    from tidewater.session import work_dir
    from tidewater.streaming.carried import run_carried

    def compute(rows: DataFrame) -> DataFrame:
        sums = run.running(rows, KEY, "seq", [run.key_first("first_ts", "ts"), run.run_sum("vc_sum", "vc")], rows_per_chunk=rows_per_chunk)
        return sums.where("not carried").select("seq", "id", F.col("first_ts").alias("ts"), "vc_sum")

    def carry(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.min_by("ts", "seq").alias("ts"), F.sum("vc").alias("vc"), F.max("seq").alias("seq"))

    stream = tables.stream_table(spark, data_dir, "sensor_readings", files_per_trigger)
    readings = stream.select("seq", "id", "ts", F.col("vc").cast("bigint").alias("vc"))
    return run_carried(readings, compute, carry, "carried", folder or work_dir(spark, "sensor_running_sum_stream"))


def sensor_readings_thinned_stream(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None, folder: str | None = None
) -> DataFrame:
    """The readings of a stream that are 20 or more away from the last one kept, per sensor.

    Same result as :func:`sensor_readings_thinned` when ``seq`` rises per sensor from one micro-batch to the next.
    Between micro-batches each sensor is carried on as its last reading kept.
    """
    from tidewater.session import work_dir
    from tidewater.streaming.carried import run_carried

    def compute(rows: DataFrame) -> DataFrame:
        return thinned(rows, 20).where("not carried").drop("carried")

    def carry(rows: DataFrame) -> DataFrame:
        return thinned(rows, 20).groupBy("id").agg(F.max_by(F.struct("*"), "seq").alias("kept")).select("kept.*")

    stream = tables.stream_table(spark, data_dir, "sensor_readings", files_per_trigger)
    return run_carried(stream, compute, carry, "carried", folder or work_dir(spark, "sensor_readings_thinned_stream"))


def _count_windows_stream(spark: SparkSession, data_dir: str, name: str, size: int, slide: int | None,
                          files_per_trigger: int | None) -> DataFrame:
    from tidewater.session import work_dir
    from tidewater.streaming.count_windows import count_windows_stream

    stream = tables.stream_table(spark, data_dir, "sensor_readings", files_per_trigger)
    return count_windows_stream(stream, size, slide, work_dir(spark, name))


def sensor_count_window_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Consecutive 5-reading windows per sensor kept by a stream; equals :func:`count_window`."""
    out = _count_windows_stream(spark, data_dir, "sensor_count_window_stream", 5, None, files_per_trigger)
    return out.select("id", (F.col("rn") / 5 - 1).cast("bigint").alias("window_no"), "first_seq", "last_seq", "vc_sum")


def sensor_sliding_count_window_stream(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """The last 5 readings fired every 2nd reading, by a stream; equals the batch job."""
    out = _count_windows_stream(spark, data_dir, "sensor_sliding_count_window_stream", 5, 2, files_per_trigger)
    return out.select("id", "rn", "row_count", "vc_sum", "last_seq")


def sensor_window_reduce_stream(
    spark: SparkSession, data_dir: str, delay: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """5-second arrival windows per sensor kept by a streaming aggregation.

    Each micro-batch emits the windows it changed (update mode); the final value of a window
    is its latest update.  Files may come in any order: without a ``delay`` every reading
    counts and the result equals :func:`sensor_window_reduce`.  With a ``delay`` such as
    ``"1 hour"``, Spark drops the state of windows that far behind the latest arrival, and
    readings that come later than that are left out.
    """
    from tidewater.session import work_dir
    from tidewater.streaming import runner

    stream = tables.stream_table(spark, data_dir, "sensor_readings", files_per_trigger)
    windowed = window_reduce(stream.withWatermark("arrived_at", delay) if delay else stream)
    base = work_dir(spark, "sensor_window_reduce_stream")
    out = f"{base}/updates"
    runner.each_batch(
        windowed, lambda batch, batch_id: runner.overwrite_batch(batch, out, batch_id), f"{base}/checkpoint", "update"
    )
    updates = spark.read.parquet(out)
    last = F.max_by(F.struct("window_end", "ts", "vc_sum", "row_count"), F.col("batch_id"))
    return updates.groupBy("id", "window_start").agg(last.alias("__l")).select(
        "id", "window_start", "__l.window_end", "__l.ts", "__l.vc_sum", "__l.row_count"
    )
