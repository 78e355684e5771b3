"""Jobs over landed sensor lines: validation, quarantine, routing, topics, JDBC, merge."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import combine, ingest, transforms
from tidewater.operators import windows as win
from tidewater.session import work_dir
from tidewater.sinks import custom, files, jdbc
from tidewater.sinks import topics as topic_sink
from tidewater.sources import tables
from tidewater.streaming import runner

LINE_POSITION = ["file_name", "line_no"]
ROUTES = ["s1", "s2"]
LINES_TOPIC = "ws-lines-out"
#: Bounds a micro-batch, and with it what one task orders for a hot key.
FILES_PER_TRIGGER = 100

_VALID_LINE_SQL = """
  WITH f AS (SELECT *, string_split(value, ',') AS p FROM sensor_lines)
  SELECT file_name, line_no, landed_at, p[1] AS id,
         TRY_CAST(p[2] AS BIGINT) AS ts, TRY_CAST(p[3] AS INTEGER) AS vc
  FROM f
  WHERE len(p) >= 3
    AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
"""
SENSOR_LINE_REJECTS_SQL = """
WITH f AS (SELECT *, string_split(value, ',') AS p FROM sensor_lines),
r AS (
  SELECT file_name, line_no, value,
         CASE WHEN len(p) < 3 THEN 'fields'
              WHEN NOT regexp_full_match(p[2], '[+-]?[0-9]+') OR TRY_CAST(p[2] AS BIGINT) IS NULL THEN 'ts'
              WHEN NOT regexp_full_match(p[3], '[+-]?[0-9]+') OR TRY_CAST(p[3] AS INTEGER) IS NULL THEN 'vc'
         END AS reason
  FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
SENSOR_SIDE_OUTPUT_ROUTING_SQL = f"""
WITH v AS ({_VALID_LINE_SQL})
SELECT CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS route, id, ts, vc FROM v
"""
UNION_ALL_SQL = f"""
WITH v AS ({_VALID_LINE_SQL})
SELECT id, ts, vc FROM sensor_readings UNION ALL SELECT id, ts, vc FROM v
"""
SENSOR_READINGS_JDBC_INSERT_SQL = f"""
WITH v AS ({_VALID_LINE_SQL})
SELECT id, ts, vc FROM v
"""
SENSOR_WINDOW_SUM_REPORT_SQL = f"""
WITH v AS ({_VALID_LINE_SQL})
SELECT id, to_timestamp((epoch_us(landed_at) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(landed_at) // 5000000 + 1) * 5) AS window_end,
       count(*) AS row_count, CAST(sum(CAST(vc AS BIGINT)) AS VARCHAR) AS vc_sum
FROM v GROUP BY id, epoch_us(landed_at) // 5000000
"""
SENSOR_WS_MERGE_SQL = f"""
WITH v AS ({_VALID_LINE_SQL}),
latest AS (
  SELECT id, arg_max({{'ts': ts, 'vc': vc}}, (landed_at, file_name, line_no)) AS r FROM v GROUP BY id
)
SELECT coalesce(l.id, w.id) AS id,
       CASE WHEN l.id IS NOT NULL THEN l.r.ts ELSE w.ts END AS ts,
       CASE WHEN l.id IS NOT NULL THEN l.r.vc ELSE w.vc END AS vc
FROM latest l FULL OUTER JOIN ws_rows w ON l.id = w.id
"""
SENSOR_LINES_INGEST_SQL = f"""
WITH v AS ({_VALID_LINE_SQL})
SELECT file_name, line_no, id, ts, vc FROM v
"""
SENSOR_LINES_BUCKETED_FILES_SQL = """
SELECT strftime(landed_at, '%Y-%m-%d--%H') AS bucket, value FROM sensor_lines
"""
SENSOR_LINES_TO_TOPIC_SQL = f"""
SELECT CAST(NULL AS BLOB) AS key, encode(value) AS value, '{LINES_TOPIC}' AS topic FROM sensor_lines
"""
SENSOR_LINES_TO_KEYED_TOPIC_SQL = f"""
SELECT encode(split_part(value, ',', 1)) AS key, encode(value) AS value, '{LINES_TOPIC}' AS topic
FROM sensor_lines
"""


def _valid(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    return ingest.valid_readings(tables.sensor_lines(spark, data_dir), keep)


def sensor_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid sensor line with the first rule it fails."""
    return ingest.rejected_lines(tables.sensor_lines(spark, data_dir), LINE_POSITION)


def sensor_side_output_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings routed to ``s1``, ``s2`` or ``main``, each route written to its own folder."""
    routed = transforms.route(
        _valid(spark, data_dir, []), [(r, F.col("id") == F.lit(r)) for r in ROUTES], default="main"
    )
    out = work_dir(spark, "sensor_side_output_routing")
    files.write_partitioned(routed.select("route", "id", "ts", "vc"), out, "route")
    return files.read_partitioned(spark, out, "route string, id string, ts bigint, vc int", "route")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings and parsed landed lines as one stream of (id, ts, vc)."""
    return combine.union_all(
        tables.readings(spark, data_dir).select("id", "ts", "vc"),
        _valid(spark, data_dir, []),
    )


JDBC_SETTINGS = "spark.tidewater.jdbc."
WS_TABLE = "ws"


def jdbc_target(spark: SparkSession) -> tuple[str, dict[str, str]] | None:
    """The JDBC URL and connection options from session settings ``spark.tidewater.jdbc.*``.

    ``url`` names the database; ``user``, ``password`` and ``driver`` become connection
    options.  Credentials therefore come from the job's configuration, not from code.
    """
    url = spark.conf.get(JDBC_SETTINGS + "url", None)
    if not url:
        return None
    options = {}
    for name in ("user", "password", "driver"):
        value = spark.conf.get(JDBC_SETTINGS + name, None)
        if value:
            options[name] = value
    return url, options


def sensor_readings_jdbc_insert(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Valid landed readings appended to the ``ws`` table in batches of 100; returns the rows handed over.

    When a JDBC target is configured (:func:`jdbc_target`) the rows are inserted with
    :func:`tidewater.sinks.jdbc.append_once`: a failed part is tried again up to three times, and a run that
    stopped half-way goes on if it is started again under the same ``batch`` name.  A key violation fails the job
    and is reported, not hidden.  Without a target the job only returns the rows it would hand.
    """
    rows = _valid(spark, data_dir, [])
    target = jdbc_target(spark)
    if target:
        url, options = target
        jdbc.append_once(rows, url, WS_TABLE, batch or uuid.uuid4().hex, options)
    return rows


def sensor_window_sum_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 5-second window of landing time: bounds, rows and vc sum as text."""
    valid = _valid(spark, data_dir, ["landed_at"])
    return win.time_windows(
        valid,
        ["id"],
        "landed_at",
        "5 seconds",
        [F.count(F.lit(1)).alias("row_count"), win.sum_long("vc").cast("string").alias("vc_sum")],
    )


def latest_per_key(valid: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """The fields of each key's row with the greatest ``order`` (a grouped arg-max)."""
    pick = F.max_by(F.struct(*fields), F.struct(*order))
    return valid.groupBy(key).agg(pick.alias("__r")).select(key, *[F.col(f"__r.{f}").alias(f) for f in fields])


def merge_by_key(current: DataFrame, staged: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The table after upserting ``staged`` into ``current`` by key: staged rows win.

    Merging the same staged rows again gives the same table, so a retry is harmless.
    """
    s = staged.select(F.col(key), F.lit(True).alias("__staged"), *[F.col(f).alias(f"__s_{f}") for f in fields])
    joined = current.join(s, key, "full_outer")
    return joined.select(
        key,
        *[F.when(F.col("__staged"), F.col(f"__s_{f}")).otherwise(F.col(f)).alias(f) for f in fields],
    )


def sensor_ws_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ws`` after upserting each sensor's latest valid landed reading.

    The latest reading per sensor is staged, then merged by id.  With a JDBC target
    configured (:func:`jdbc_target`) the staged rows go to a staging table and one
    ``MERGE`` statement applies them (:func:`tidewater.sinks.jdbc.merge_rows`), and the
    table is read back; otherwise the merge runs in Spark against ``ws_rows``.  Either
    way a retry with the same input leaves the table unchanged.
    """
    staged = latest_per_key(_valid(spark, data_dir, ["landed_at", "file_name", "line_no"]), "id",
                            ["landed_at", "file_name", "line_no"], ["ts", "vc"])
    target = jdbc_target(spark)
    if target:
        url, options = target
        jdbc.merge_rows(spark, staged, url, WS_TABLE, "id", ["ts", "vc"], options)
        return jdbc.read_table(spark, url, WS_TABLE, options).select("id", "ts", "vc")
    current = tables.read_table(spark, data_dir, "ws_rows")
    return merge_by_key(current, staged, "id", ["ts", "vc"])


def _deliver_lines(spark: SparkSession, data_dir: str, folder: str, keyed: bool, files_per_trigger: int) -> DataFrame:
    """Stream the landed lines to a topic target with a checkpoint; returns what was delivered.

    Keyed messages are clustered by key and sorted by landing order within each
    micro-batch, so each key's messages are written in input order.  A run with an earlier
    run's folder sends only what is new.
    """
    stream = tables.stream_table(spark, data_dir, "sensor_lines", files_per_trigger)
    key = topic_sink.key_before_comma(F.col("value")) if keyed else None
    msgs = topic_sink.messages(stream, LINES_TOPIC, F.col("value"), key, carry=["landed_at", "file_name", "line_no"])
    target = topic_sink.TopicTarget(LINES_TOPIC, folder=f"{folder}/topic")
    order = [F.col("landed_at"), F.col("file_name"), F.col("line_no")]

    def deliver(batch: DataFrame, batch_id: int) -> None:
        out = topic_sink.in_key_order(batch, F.col("key"), [F.col("key"), *order]) if keyed else batch
        topic_sink.write_batch(out, target, batch_id)

    runner.each_batch(msgs, deliver, f"{folder}/checkpoint")
    return spark.read.parquet(target.folder).select("key", "value", "topic")


def sensor_lines_to_topic(
    spark: SparkSession, data_dir: str, folder: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Every landed line as a keyless message, delivered with a checkpoint."""
    return _deliver_lines(spark, data_dir, folder or work_dir(spark, "sensor_lines_to_topic"), False, files_per_trigger)


def sensor_lines_to_keyed_topic(
    spark: SparkSession, data_dir: str, folder: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Every landed line keyed by its text before the first comma, in order per key."""
    return _deliver_lines(spark, data_dir, folder or work_dir(spark, "sensor_lines_to_keyed_topic"), True, files_per_trigger)


def sensor_custom_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines handed to a per-task writer; returns what the writers wrote."""
    lines = tables.sensor_lines(spark, data_dir).select("file_name", "line_no", "value")
    out = work_dir(spark, "sensor_custom_sink")
    writer = custom.FolderWriter(out).share()
    custom.deliver(lines, lambda: writer)
    return spark.read.schema("file_name string, line_no int, value string, task int").json(out)


def with_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines stamped with the time their micro-batch was processed."""
    stream = tables.stream_table(spark, data_dir, "sensor_lines")
    stamped = stream.select("file_name", "line_no", "value", F.current_timestamp().alias("processed_at"))
    base = work_dir(spark, "with_arrival_time")
    runner.to_files(stamped, f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(
        "file_name string, line_no int, value string, processed_at timestamp"
    ).parquet(f"{base}/out")


def sensor_lines_bucketed_files(spark: SparkSession, data_dir: str, max_records_per_file: int = 100_000) -> DataFrame:
    """Landed lines written as UTF-8 text into hourly folders of landing time, read back."""
    out = work_dir(spark, "sensor_lines_bucketed_files")
    lines = tables.sensor_lines(spark, data_dir)
    zone = spark.conf.get("spark.sql.session.timeZone")
    files.write_bucketed_text(lines, out, "value", files.hour_bucket(F.col("landed_at"), zone), max_records_per_file)
    return files.read_bucketed_text(spark, out)
