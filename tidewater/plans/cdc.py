"""Change-data-capture jobs over the captured MySQL feed (``cdc_envelopes``) and the
``shop.tags`` snapshot (``tag_snapshot``).

Batch jobs answer "what does the feed say"; the streaming jobs run the same logic as
checkpointed queries that can stop and resume: replays are removed by log position, and
outputs are committed once per micro-batch.  Where order matters, the snapshot is one
stream and the log the next, which starts once every row of the snapshot is delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cdc
from tidewater.session import work_dir
from tidewater.sinks import captured as captured_sink
from tidewater.sinks import topics as topic_sink
from tidewater.sources import tables
from tidewater.streaming import runner
from tidewater.streaming.tag_counts import carried_changes

DATABASES = ["shop"]
CAPTURED_TABLES = ["shop.tags"]
#: Key columns of tables whose key isn't ``id``.
KEY_COLUMNS = {"audit_log": "log_id"}
TAG_FIELDS = ["id", "tags"]
WS_FIELDS = ["id", "ts", "vc"]
RELAY_TOPIC = "shop-tags-changes"
UPSERT_TOPIC = "shop-tags-upsert"
CHECKPOINT_INTERVAL = "5 seconds"
#: Bounds a micro-batch, and with it what one task orders for a key with very many changes.
FILES_PER_TRIGGER = 100
#: A change fetched again is known again for so long; positions are forgotten after that.
REPLAY_HORIZON = "7 days"

_DECODED_SQL = """
  SELECT DISTINCT ON (envelope) capture_topic, envelope,
         json_extract_string(envelope, '$.source.db') AS db,
         json_extract_string(envelope, '$.source.table') AS table_name,
         json_extract_string(envelope, '$.op') AS op,
         json_extract(envelope, '$.before') AS before,
         json_extract(envelope, '$.after') AS after,
         json_extract_string(envelope, '$.source.file') AS file,
         CAST(json_extract(envelope, '$.source.pos') AS BIGINT) AS pos,
         CAST(json_extract(envelope, '$.source.row') AS INTEGER) AS "row",
         CAST(json_extract(envelope, '$.ts_ms') AS BIGINT) AS ts_ms
  FROM cdc_envelopes
  WHERE envelope IS NOT NULL AND json_extract_string(envelope, '$.op') IS NOT NULL
"""
CDC_ENVELOPE_DECODE_SQL = f"""
SELECT db, table_name, op,
       CASE WHEN json_type(before) = 'NULL' THEN NULL ELSE CAST(before AS VARCHAR) END AS before,
       CASE WHEN json_type(after) = 'NULL' THEN NULL ELSE CAST(after AS VARCHAR) END AS after,
       file, pos, "row", ts_ms
FROM ({_DECODED_SQL})
"""
_TAG_CHANGES_SQL = f"""
  SELECT op, file, pos, "row",
         CAST(json_extract(before, '$.id') AS BIGINT) AS before_id,
         json_extract_string(before, '$.tags') AS before_tags,
         CAST(json_extract(after, '$.id') AS BIGINT) AS after_id,
         json_extract_string(after, '$.tags') AS after_tags
  FROM ({_DECODED_SQL})
  WHERE db = 'shop' AND table_name = 'tags'
"""
CDC_SNAPSHOT_AND_CHANGES_SQL = f"""
SELECT 'r' AS op, NULL AS file, CAST(NULL AS BIGINT) AS pos, CAST(NULL AS INTEGER) AS "row",
       CAST(NULL AS BIGINT) AS before_id, CAST(NULL AS VARCHAR) AS before_tags, id AS after_id, tags AS after_tags
FROM tag_snapshot
UNION ALL
{_TAG_CHANGES_SQL}
"""
CDC_CHANGELOG_ROWS_SQL = f"""
WITH ch AS ({CDC_SNAPSHOT_AND_CHANGES_SQL})
SELECT '+I' AS row_kind, file, pos, "row", 0 AS step, after_id AS id, after_tags AS tags FROM ch WHERE op IN ('r', 'c')
UNION ALL SELECT '-U', file, pos, "row", 0, before_id, before_tags FROM ch WHERE op = 'u'
UNION ALL SELECT '+U', file, pos, "row", 1, after_id, after_tags FROM ch WHERE op = 'u'
UNION ALL SELECT '-D', file, pos, "row", 0, before_id, before_tags FROM ch WHERE op = 'd'
"""
CDC_CURRENT_TAGS_SQL = f"""
WITH log AS ({CDC_CHANGELOG_ROWS_SQL}),
last AS (
  SELECT id, arg_max({{'k': row_kind, 't': tags}},
                     (CASE WHEN file IS NULL THEN 0 ELSE 1 END, file, pos, "row", step)) AS l
  FROM log GROUP BY id
)
SELECT id, l.t AS tags FROM last WHERE l.k IN ('+I', '+U')
"""
CDC_TAG_COUNTS_STREAM_SQL = f"""
WITH held AS (SELECT id, trim(unnest(string_split(tags, ',')), ' ') AS tag FROM ({CDC_CURRENT_TAGS_SQL}))
SELECT tag, count(DISTINCT id) AS row_count FROM held WHERE tag <> '' GROUP BY tag
"""
CDC_CURRENT_TAGS_STREAM_SQL = f"""
WITH log AS ({CDC_CHANGELOG_ROWS_SQL}),
last AS (
  SELECT id, arg_max({{'k': row_kind, 't': tags}},
                     (CASE WHEN file IS NULL THEN 0 ELSE 1 END, file, pos, "row", step)) AS l
  FROM log GROUP BY id
)
SELECT id, l.t AS tags, l.k IN ('-U', '-D') AS deleted FROM last
"""
CDC_CURRENT_WS_SQL = f"""
WITH ch AS (
  SELECT op, file, pos, "row",
         json_extract_string(before, '$.id') AS before_id,
         json_extract_string(after, '$.id') AS after_id,
         CAST(json_extract(after, '$.ts') AS BIGINT) AS ts,
         CAST(json_extract(after, '$.vc') AS INTEGER) AS vc
  FROM ({_DECODED_SQL}) WHERE db = 'shop' AND table_name = 'ws'
), ev AS (
  SELECT after_id AS id, (file, pos, "row", 1) AS o, true AS present, ts, vc FROM ch WHERE op IN ('r', 'c', 'u')
  UNION ALL
  SELECT before_id, (file, pos, "row", 0), false, NULL, NULL FROM ch WHERE op = 'd' OR (op = 'u' AND before_id <> after_id)
), last AS (
  SELECT id, arg_max({{'p': present, 'ts': ts, 'vc': vc}}, o) AS l FROM ev GROUP BY id
)
SELECT id, l.ts AS ts, l.vc AS vc FROM last WHERE l.p
"""
CDC_TAGS_HISTORY_SQL = f"""
WITH ch AS (
  SELECT DISTINCT ON (envelope) json_extract(envelope, '$.before') AS b, json_extract(envelope, '$.after') AS a,
         CAST(json_extract(envelope, '$.before.id') AS BIGINT) AS bid, CAST(json_extract(envelope, '$.after.id') AS BIGINT) AS aid,
         to_timestamp(CAST(json_extract(envelope, '$.source.ts_ms') AS BIGINT) / 1000.0) AS t,
         (json_extract_string(envelope, '$.source.file'), CAST(json_extract(envelope, '$.source.pos') AS BIGINT),
          CAST(json_extract(envelope, '$.source.row') AS INTEGER)) AS o
  FROM cdc_envelopes
  WHERE json_extract_string(envelope, '$.op') IN ('c', 'u', 'd')
    AND json_extract_string(envelope, '$.source.db') = 'shop' AND json_extract_string(envelope, '$.source.table') = 'tags'
), ev AS (
  SELECT aid AS id, t, o, true AS starts, json_extract_string(a, '$.tags') AS tags,
         coalesce(aid = bid, false) AS had, json_extract_string(b, '$.tags') AS old FROM ch WHERE aid IS NOT NULL
  UNION ALL
  SELECT bid, t, o, false, NULL, true, json_extract_string(b, '$.tags') FROM ch WHERE bid IS NOT NULL AND aid IS DISTINCT FROM bid
), seen AS (
  SELECT *, lead(t) OVER w AS until, row_number() OVER w AS n FROM ev WINDOW w AS (PARTITION BY id ORDER BY o)
), versions AS (
  SELECT id, 0 AS n, old AS tags, NULL AS valid_from, t AS valid_to FROM seen WHERE n = 1 AND had
  UNION ALL SELECT id, n, tags, t, until FROM seen WHERE starts
  UNION ALL SELECT id, 0, tags, NULL, NULL FROM tag_snapshot WHERE id NOT IN (SELECT id FROM ev)
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY n) AS version, tags, valid_from, valid_to FROM versions
"""
CDC_WS_RECONCILE_SQL = f"""
WITH source AS ({CDC_CURRENT_WS_SQL})
SELECT coalesce(s.id, r.id) AS id,
       CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'different' END AS finding,
       s.ts AS source_ts, s.vc AS source_vc, r.ts AS replica_ts, r.vc AS replica_vc
FROM source s FULL JOIN ws_rows r ON s.id = r.id
WHERE s.id IS NULL OR r.id IS NULL OR s.ts IS DISTINCT FROM r.ts OR s.vc IS DISTINCT FROM r.vc
"""
CDC_DATABASE_COPY_SQL = f"""
WITH ch AS (
  SELECT table_name AS t, op, (1, file, pos, "row", CAST(op <> 'r' AS INTEGER)) AS o, after,
         json_extract_string(before, CASE table_name WHEN 'audit_log' THEN '$.log_id' ELSE '$.id' END) AS old,
         json_extract_string(after, CASE table_name WHEN 'audit_log' THEN '$.log_id' ELSE '$.id' END) AS new
  FROM ({_DECODED_SQL}) WHERE db = 'shop'
  UNION ALL
  SELECT 'tags', 'r', (0, '', 0, 0, 0), json_object('id', id, 'tags', tags), NULL, CAST(id AS VARCHAR) FROM tag_snapshot
), ev AS (
  SELECT t, new AS k, o, after AS r FROM ch WHERE new IS NOT NULL
  UNION ALL
  SELECT t, old, o, NULL FROM ch WHERE old IS NOT NULL AND old IS DISTINCT FROM new
), last AS (
  SELECT t, k, arg_max({{'r': r}}, o) AS l FROM ev GROUP BY t, k
)
SELECT t AS table_name, k AS row_key, CAST(l.r AS VARCHAR) AS row_json FROM last WHERE l.r IS NOT NULL
"""
CDC_CURRENT_WS_STREAM_SQL = f"""
WITH ch AS (
  SELECT op, file, pos, "row",
         json_extract_string(before, '$.id') AS before_id,
         json_extract_string(after, '$.id') AS after_id,
         CAST(json_extract(before, '$.ts') AS BIGINT) AS before_ts,
         CAST(json_extract(before, '$.vc') AS INTEGER) AS before_vc,
         CAST(json_extract(after, '$.ts') AS BIGINT) AS ts,
         CAST(json_extract(after, '$.vc') AS INTEGER) AS vc
  FROM ({_DECODED_SQL}) WHERE db = 'shop' AND table_name = 'ws'
), ev AS (
  SELECT after_id AS id, (file, pos, "row", 1) AS o, false AS gone, ts, vc FROM ch WHERE op IN ('r', 'c', 'u')
  UNION ALL
  SELECT before_id, (file, pos, "row", 0), true, before_ts, before_vc FROM ch WHERE op IN ('d', 'u')
), last AS (
  SELECT id, arg_max({{'g': gone, 'ts': ts, 'vc': vc}}, o) AS l FROM ev GROUP BY id
)
SELECT id, l.ts AS ts, l.vc AS vc, l.g AS deleted FROM last
"""
CDC_RESUMABLE_CAPTURE_SQL = CDC_SNAPSHOT_AND_CHANGES_SQL


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "cdc_envelopes")


def cdc_envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change rows of every table: db, table, op, JSON images, position, ts_ms."""
    changes = cdc.decode(_envelopes(spark, data_dir), dedupe="text")
    return changes.select("db", "table_name", "op", "before", "after", "file", "pos", "row", "ts_ms")


def cdc_compact_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change as compact JSON ``{db, tableName, before, after, op}`` with its position."""
    changes = cdc.decode(_envelopes(spark, data_dir), dedupe="text")
    return changes.select("file", "pos", "row", cdc.compact_json(changes).alias("change_json"))


def capture_parts(
    snapshot: DataFrame,
    envelopes: DataFrame,
    databases: list[str],
    captured: list[str],
    schema: str,
    fields: list[str],
    dedupe: str,
    replay_horizon: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows (``op='r'``), and the listed tables' changes, images flattened; with the same columns."""
    wanted = F.col("db").isin(*databases) & F.concat_ws(".", "db", "table_name").isin(*captured)
    changes = cdc.decode(envelopes, dedupe=dedupe, replay_horizon=replay_horizon, wanted=wanted)
    typed = cdc.typed_changes(changes, schema)
    cols = ["op", "file", "pos", "row"] + [f"before_{f}" for f in fields] + [f"after_{f}" for f in fields]
    return cdc.snapshot_changes(snapshot, fields).select(*cols), typed.select(*cols)


def capture(
    snapshot: DataFrame, envelopes: DataFrame, databases: list[str], captured: list[str], schema: str, fields: list[str], dedupe: str
) -> DataFrame:
    """The rows of :func:`capture_parts` in one frame."""
    rows, changes = capture_parts(snapshot, envelopes, databases, captured, schema, fields, dedupe)
    return rows.unionByName(changes)


def tags_capture(spark: SparkSession, data_dir: str, dedupe: str = "text") -> DataFrame:
    """``shop.tags`` snapshot rows and changes; replays are removed by text unless ``dedupe`` says otherwise."""
    return capture(
        tables.read_table(spark, data_dir, "tag_snapshot"), _envelopes(spark, data_dir), DATABASES, CAPTURED_TABLES,
        cdc.TABLE_SCHEMAS["shop.tags"], TAG_FIELDS, dedupe)


def tags_streams(
    spark: SparkSession, data_dir: str, dedupe: str = "position", files_per_trigger: int = FILES_PER_TRIGGER,
    replay_horizon: str | None = REPLAY_HORIZON,
) -> dict[str, DataFrame]:
    """The same as two streams, ``snapshot`` and ``log``, the first to be finished before the second begins."""
    read = [tables.stream_table(spark, data_dir, name, files_per_trigger) for name in ("tag_snapshot", "cdc_envelopes")]
    snapshot, changes = capture_parts(
        *read, DATABASES, CAPTURED_TABLES, cdc.TABLE_SCHEMAS["shop.tags"], TAG_FIELDS, dedupe, replay_horizon)
    return {"snapshot": snapshot, "log": changes}


def cdc_snapshot_and_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shop.tags``: its snapshot rows, then every later change, in log order."""
    return tags_capture(spark, data_dir).orderBy(cdc.change_order(), "after_id")


def cdc_changelog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shop.tags`` changes as ``+I``/``-U``/``+U``/``-D`` rows, snapshot first."""
    log = cdc.changelog(tags_capture(spark, data_dir), TAG_FIELDS)
    return log.orderBy(cdc.changelog_order(), "id")


def cdc_current_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contents of ``shop.tags`` from its snapshot and changes; replays change nothing."""
    log = cdc.changelog(tags_capture(spark, data_dir, dedupe="none"), TAG_FIELDS)
    return cdc.current_table(log, "id", TAG_FIELDS)


def cdc_tags_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each ``shop.tags`` row and the time in which it held; those without an end are the current rows."""
    wanted = (F.col("db") == "shop") & (F.col("table_name") == "tags") & F.col("op").isin("c", "u", "d")
    changes = cdc.decode(_envelopes(spark, data_dir), dedupe="position", wanted=wanted)
    typed = cdc.typed_changes(changes, cdc.TABLE_SCHEMAS["shop.tags"])
    return cdc.history(typed, tables.read_table(spark, data_dir, "tag_snapshot"), "id", TAG_FIELDS)


def cdc_current_ws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contents of ``shop.ws`` from its change feed alone (snapshot reads included)."""
    wanted = (F.col("db") == "shop") & (F.col("table_name") == "ws")
    changes = cdc.decode(_envelopes(spark, data_dir), dedupe="none", wanted=wanted)
    typed = cdc.typed_changes(changes, cdc.TABLE_SCHEMAS["shop.ws"])
    log = cdc.changelog(typed, WS_FIELDS)
    return cdc.current_table(log, "id", WS_FIELDS)


def cdc_database_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of every table of the captured database, each written as a table of its own; all their rows as JSON."""
    changes = cdc.decode(_envelopes(spark, data_dir), dedupe="none", wanted=F.col("db").isin(*DATABASES))
    snapshot = cdc.snapshot_images(tables.read_table(spark, data_dir, "tag_snapshot"), "tags")
    rows = cdc.current_rows(changes.select(*snapshot.columns).unionByName(snapshot), KEY_COLUMNS)
    root = work_dir(spark, "database_copy")
    rows.write.partitionBy("table_name").parquet(f"{root}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{root}/rows").select(*rows.columns)
    captured_sink.write_tables(rows, f"{root}/tables")
    return rows


def cdc_ws_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in which the replica ``ws_rows`` differs from ``shop.ws`` as its change feed gives it."""
    replica = tables.read_table(spark, data_dir, "ws_rows")
    return cdc.differences(cdc_current_ws(spark, data_dir), replica, "id", ["ts", "vc"])


def cdc_current_tags_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``shop.tags`` maintained by a streaming aggregation in update mode.

    Each micro-batch emits the keys it changed, with ``deleted`` set when the key's last
    change removed it (the key's state is kept, so a later insert revives it).  Updates
    are appended per batch id; the current result is each key's row from its latest
    batch.  Replays need no removal here: they repeat a position already applied.
    ``folder`` keeps results and checkpoint: a run with an earlier run's folder goes on from there.
    """
    streams = tags_streams(spark, data_dir, dedupe="none")
    stream = streams["snapshot"].unionByName(streams["log"])  # positions decide, not the order of arrival
    return current_state_stream(spark, cdc.changelog(stream, TAG_FIELDS), "id", TAG_FIELDS, folder or work_dir(spark, "cdc_current_tags_stream"))


def current_state_stream(spark: SparkSession, log: DataFrame, key: str, fields: list[str], folder: str) -> DataFrame:
    """Run a changelog stream into per-key current state; returns the final state with ``deleted``."""
    state = cdc.last_per_key(log, key, fields)
    out = f"{folder}/updates"
    runner.each_batch(
        state, lambda batch, batch_id: runner.overwrite_batch(batch, out, batch_id), f"{folder}/checkpoint", "update"
    )
    return latest_updates(spark.read.parquet(out), key, [f for f in fields if f != key] + ["deleted"])


def cdc_current_ws_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``shop.ws`` maintained from its change feed by a streaming aggregation, deleted ids flagged."""
    envelopes = tables.stream_table(spark, data_dir, "cdc_envelopes")
    wanted = (F.col("db") == "shop") & (F.col("table_name") == "ws")
    changes = cdc.decode(envelopes, dedupe="none", wanted=wanted)
    typed = cdc.typed_changes(changes, cdc.TABLE_SCHEMAS["shop.ws"])
    folder = folder or work_dir(spark, "cdc_current_ws_stream")
    return current_state_stream(spark, cdc.changelog(typed, WS_FIELDS), "id", WS_FIELDS, folder)


def latest_updates(updates: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Each key's row from the latest batch that updated it."""
    last = F.max_by(F.struct(*[F.col(f) for f in fields]), F.col("batch_id"))
    return updates.groupBy(key).agg(last.alias("__l")).select(key, *[F.col(f"__l.{f}").alias(f) for f in fields])


def cdc_tag_counts_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """How many rows of ``shop.tags`` carry each tag now, kept up to date by a stream of its changes.

    A run with an earlier run's ``folder`` goes on from its counts.
    """
    streams = tags_streams(spark, data_dir, "none", files_per_trigger)
    log = cdc.changelog(streams["snapshot"].unionByName(streams["log"]), TAG_FIELDS)
    tags = F.transform(F.split("tags", ","), lambda t: F.btrim(t, F.lit(" ")))
    folder = folder or work_dir(spark, "cdc_tag_counts_stream")
    changes = carried_changes(log, "id", F.array_distinct(F.filter(tags, lambda t: t != "")), folder)
    return changes.groupBy(F.col("value").alias("tag")).agg(F.sum("change").alias("row_count")).where("row_count > 0")


def cdc_resumable_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``shop.tags`` capture as a checkpointed stream into a file table.

    Source offsets (which snapshot and feed files were read), the replay-removal state
    and the sink's commit log live in the checkpoint, so a stopped run resumes without
    losing or repeating a row, and the snapshot is not read again once processed.
    """
    base = work_dir(spark, "cdc_resumable_capture")
    run_capture(spark, data_dir, f"{base}/out", f"{base}/checkpoint")
    return read_capture(spark, f"{base}/out")


def run_capture(
    spark: SparkSession, data_dir: str, out: str, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER,
    replay_horizon: str | None = REPLAY_HORIZON,
) -> None:
    """Process all available snapshot files, then all feed files, into ``out``; resumable from ``checkpoint``."""
    for phase, stream in tags_streams(spark, data_dir, "position", files_per_trigger, replay_horizon).items():
        runner.to_files(stream, f"{out}/{phase}", f"{checkpoint}/{phase}")


def start_capture(spark: SparkSession, data_dir: str, out: str, checkpoint: str, interval: str = CHECKPOINT_INTERVAL):
    """Finish the snapshot, then follow the feed in an endless query that commits a micro-batch every ``interval``.

    Each trigger records the source position and the replay-removal state in the
    checkpoint before the file sink commits, so stopping the returned query at any point
    and starting it again with the same folders neither loses nor repeats a row.
    """
    streams = tags_streams(spark, data_dir)
    runner.to_files(streams["snapshot"], f"{out}/snapshot", f"{checkpoint}/snapshot")
    return (
        streams["log"].writeStream.format("parquet")
        .option("path", f"{out}/log")
        .option("checkpointLocation", f"{checkpoint}/log")
        .trigger(processingTime=interval)
        .start()
    )


def read_capture(spark: SparkSession, out: str) -> DataFrame:
    snapshot, log = (spark.read.parquet(f"{out}/{phase}") for phase in ("snapshot", "log"))
    return snapshot.unionByName(log).orderBy(cdc.change_order(), "after_id")


def cdc_relay_to_topic(
    spark: SparkSession, data_dir: str, topic: str = RELAY_TOPIC, folder: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER, replay_horizon: str | None = REPLAY_HORIZON,
) -> DataFrame:
    """``shop.tags`` envelopes, byte for byte, to a topic; each key's messages in log order."""
    envelopes = tables.stream_table(spark, data_dir, "cdc_envelopes", files_per_trigger)
    wanted = (F.col("db") == "shop") & (F.col("table_name") == "tags")
    changes = cdc.decode(envelopes, dedupe="position", replay_horizon=replay_horizon, wanted=wanted)
    typed = cdc.typed_changes(changes, cdc.TABLE_SCHEMAS["shop.tags"])
    key_id = F.coalesce(F.col("after_id"), F.col("before_id"))
    msgs = typed.select(
        F.encode(F.to_json(F.struct(key_id.alias("id"))), "UTF-8").alias("key"),
        F.encode(F.col("envelope"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        "file", "pos", "row",
    )
    return _deliver(spark, {"log": msgs}, folder or work_dir(spark, "cdc_relay_to_topic"), topic, cdc.change_order())


def cdc_tags_upsert_sync(
    spark: SparkSession, data_dir: str, topic: str = UPSERT_TOPIC, folder: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER, replay_horizon: str | None = REPLAY_HORIZON,
) -> DataFrame:
    """``shop.tags`` kept in step with an upsert topic: all of its snapshot, then its changes in log order per key."""
    streams = tags_streams(spark, data_dir, "position", files_per_trigger, replay_horizon)
    msgs = {phase: cdc.upsert_messages(s, "id", TAG_FIELDS).withColumn("topic", F.lit(topic)) for phase, s in streams.items()}
    return _deliver(spark, msgs, folder or work_dir(spark, "cdc_tags_upsert_sync"), topic, cdc.changelog_order())


def _deliver(spark: SparkSession, phases: dict[str, DataFrame], folder: str, topic: str, order: Column) -> DataFrame:
    """Send messages to a topic target, one phase after another; with an earlier run's folder, only what is new."""
    for phase, msgs in phases.items():
        target = topic_sink.TopicTarget(topic, folder=f"{folder}/topic/phase={phase}")

        def deliver(batch: DataFrame, batch_id: int) -> None:
            topic_sink.write_batch(topic_sink.in_key_order(batch, F.col("key"), [F.col("key"), order]), target, batch_id)

        runner.each_batch(msgs, deliver, f"{folder}/checkpoint/{phase}")
    return spark.read.parquet(f"{folder}/topic").select("key", "value", "topic")
