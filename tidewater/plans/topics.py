"""Jobs reading the recorded message topics (``topic_records``) as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ingest
from tidewater.operators import windows as win
from tidewater.session import work_dir
from tidewater.sources import tables
from tidewater.functions.text import utf8_text
from tidewater.sources import topics as src
from tidewater.sinks import topics as sink
from tidewater.streaming import once, runner

LINES_TOPIC = "ws-lines"
READINGS_TOPIC = "ws-readings"
REJECTS_TOPIC = "ws-rejects"
TAGS_TOPIC = "tags-upsert"
TAGS_SCHEMA = "id bigint, tags string"

TAGS_TOPIC_CURRENT_SQL = """
WITH last AS (
  SELECT CAST(json_extract(decode(key), '$.id') AS BIGINT) AS id,
         arg_max({'value': value}, ("offset", "partition")) AS l
  FROM topic_records WHERE topic = 'tags-upsert' AND key IS NOT NULL GROUP BY 1
)
SELECT id, json_extract_string(decode(l.value), '$.tags') AS tags FROM last WHERE l.value IS NOT NULL
"""


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stream_table(spark, data_dir, "topic_records")


def _collect(spark: SparkSession, stream: DataFrame, name: str, schema: str) -> DataFrame:
    base = work_dir(spark, name)
    runner.to_files(stream, f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(schema).parquet(f"{base}/out")


def kafka_topic_values(spark: SparkSession, data_dir: str, starting: str = "earliest") -> DataFrame:
    """The ``ws-lines`` topic's values as text, read as a stream from ``starting``."""
    values = src.topic_values(src.from_position(_records(spark, data_dir), starting), LINES_TOPIC)
    return _collect(spark, values, "kafka_topic_values", "value string")


def tags_topic_json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``select *`` over the ``tags-upsert`` topic declared as a JSON table (id, tags)."""
    stream = src.json_table(_records(spark, data_dir), TAGS_TOPIC, TAGS_SCHEMA)
    stream.createOrReplaceTempView("tags_topic")
    result = spark.sql("SELECT * FROM tags_topic")
    return _collect(spark, result, "tags_topic_json_table", TAGS_SCHEMA)


def tags_topic_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``tags-upsert`` topic as the table it stands for: the latest tags of each id not deleted."""
    records = tables.read_table(spark, data_dir, "topic_records")
    return src.keyed_table(records, TAGS_TOPIC, "id", "bigint", "tags string")


def topic_lines_window_sum(spark: SparkSession, data_dir: str, watermark: str | None = None) -> DataFrame:
    """Sensor lines from a topic, parsed, summed per sensor in 5-second windows of record time.

    The stream aggregates in update mode; every micro-batch's updated windows are
    appended per batch id and the final value of a window is its latest update.  With
    ``watermark`` set (e.g. ``"1 hour"``) the state of old windows is dropped, at the
    price of ignoring records later than that; by default every record counts.
    """
    records = _records(spark, data_dir).where(F.col("topic") == LINES_TOPIC)
    if watermark:
        records = records.withWatermark("timestamp", watermark)
    lines = records.select(F.col("timestamp"), utf8_text(F.col("value")).alias("value"))
    valid = ingest.valid_readings(lines.where(F.col("value").isNotNull()), ["timestamp"])
    windows = win.time_windows(
        valid, ["id"], "timestamp", "5 seconds",
        [F.count(F.lit(1)).alias("row_count"), win.sum_long("vc").alias("vc_sum")],
    )
    base = work_dir(spark, "topic_lines_window_sum")
    out = f"{base}/updates"
    runner.each_batch(
        windows, lambda b, i: runner.overwrite_batch(b, out, i), f"{base}/checkpoint", "update"
    )
    updates = spark.read.parquet(out)
    last = F.max_by(F.struct("window_end", "row_count", "vc_sum"), F.col("batch_id"))
    return updates.groupBy("id", "window_start").agg(last.alias("__l")).select(
        "id", "window_start", "__l.window_end", "__l.row_count", "__l.vc_sum"
    )


def relayed(records: DataFrame, readings_topic: str, rejects_topic: str) -> DataFrame:
    """Sensor-line records as messages: typed readings to one topic, every other record unchanged to another."""
    lines = records.select("partition", "offset", "key", F.col("value").alias("raw"), utf8_text(F.col("value")).alias("value"))
    parsed = ingest.parse_lines(lines, ["partition", "offset", "key", "raw"])
    good = F.col("reason").isNull() & F.col("raw").isNotNull()
    reading = F.encode(F.to_json(F.struct("id", "ts", "vc")), "UTF-8")
    return parsed.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.when(good, readings_topic).otherwise(rejects_topic).alias("topic"),
        F.when(good, F.encode("id", "UTF-8")).otherwise(F.col("key")).alias("key"),
        F.when(good, reading).otherwise(F.col("raw")).alias("value"))


def run_relay(records: DataFrame, target: sink.TopicTarget, checkpoint: str,
              readings_topic: str = READINGS_TOPIC, rejects_topic: str = REJECTS_TOPIC) -> None:
    """Relay all records of a stream that were not relayed before; both topics are written together.

    Every message carries the position of its record as a header, by which consumers of a broker can drop the repeats
    of a micro-batch that failed half-way; a folder has none.
    """
    place = ["source_partition", "source_offset"]
    messages = relayed(once.new_records(records), readings_topic, rejects_topic)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.repartition("source_partition", "topic", "key").sortWithinPartitions("topic", "key", *place)
        sink.write_batch(sink.with_record_id(ordered, place), target, batch_id, place)

    runner.each_batch(messages, deliver, checkpoint)


def topic_readings_relay(
    spark: SparkSession, data_dir: str, source: str = LINES_TOPIC, starting: str | dict[int, int] = "earliest",
    folder: str | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """Sensor lines of a topic delivered as typed readings to ``ws-readings``, bad records to ``ws-rejects``, each once.

    Reads the recorded topics of ``data_dir``; :func:`relay_between_topics` does the same on a broker.  A run with an
    earlier run's ``folder`` delivers only what is new.
    """
    folder = folder or work_dir(spark, "topic_readings_relay")
    records = tables.stream_table(spark, data_dir, "topic_records", files_per_trigger).where(F.col("topic") == source)
    run_relay(src.from_position(records, starting), sink.TopicTarget(folder=f"{folder}/topics"), f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/topics").select("source_partition", "source_offset", "topic", "key", "value")


def relay_between_topics(
    spark: SparkSession, servers: str, checkpoint: str, source: str = LINES_TOPIC, starting: str = "earliest",
    readings_topic: str = READINGS_TOPIC, rejects_topic: str = REJECTS_TOPIC,
) -> None:
    """The same relay from one topic of a broker to two others."""
    records = src.subscribe(spark, servers, source, starting)
    run_relay(records, sink.TopicTarget(bootstrap_servers=servers), checkpoint, readings_topic, rejects_topic)
