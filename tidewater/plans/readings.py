"""Jobs over typed sensor readings: projections, filters, maps, sharding, joins.

Every job reads the ``sensor_readings`` table (and ``sensor_marks`` where named) and
returns a lazy DataFrame, except where it writes an output of its own and returns that
output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import utf8_text
from tidewater.operators import combine, ingest, layout, transforms
from tidewater.session import work_dir
from tidewater.sinks import files
from tidewater.sources import tables

# Reference SQL (DuckDB, tables registered as views under their names) for the jobs
# whose result is fully determined by their input.
PROJECT_SENSOR_ID_SQL = "SELECT id FROM sensor_readings"
FILTER_ROWS_SQL = "SELECT * FROM sensor_readings WHERE vc <> 3"
FILTER_BY_ID_SQL = "SELECT * FROM sensor_readings WHERE id = 's1'"
FLAT_MAP_READINGS_SQL = """
SELECT seq, 0 AS pos, vc AS value FROM sensor_readings WHERE id IN ('s1', 's2')
UNION ALL
SELECT seq, 1 AS pos, 33 AS value FROM sensor_readings WHERE id = 's2'
"""
VC_PARITY_SPLIT_SQL = """
SELECT seq, vc, 'even' AS branch FROM sensor_readings WHERE vc % 2 = 0
UNION ALL
SELECT seq, vc, 'odd' AS branch FROM sensor_readings WHERE vc % 2 = 1
"""
CO_MAP_SQL = """
SELECT 'reading' AS side, CAST(vc AS VARCHAR) AS value FROM sensor_readings
UNION ALL
SELECT 'mark' AS side, label AS value FROM sensor_marks
"""
STREAM_JOIN_SQL = """
SELECT r.seq, r.id, r.vc, m.mark_id, m.label, m.n
FROM sensor_readings r JOIN sensor_marks m ON r.id = m.id
"""
SENSOR_READINGS_LAST_MARK_SQL = """
SELECT r.seq, r.id, r.ts, r.vc, r.arrived_at, m.mark_id, m.label, m.n, m.marked_at
FROM sensor_readings r ASOF LEFT JOIN (
  SELECT DISTINCT ON (id, marked_at) * FROM sensor_marks ORDER BY id, marked_at, mark_id DESC
) m ON r.id = m.id AND r.arrived_at >= m.marked_at
"""
REPLICATE_TO_SHARDS_SQL = """
SELECT m.*, CAST(s.shard AS INTEGER) AS shard FROM sensor_marks m, range(4) s(shard)
"""
PARTITION_CUSTOM_SQL = """
SELECT seq, vc, CAST(coalesce(((vc % 2) + 2) % 2, 0) AS INTEGER) AS shard FROM sensor_readings
"""

SENSOR_ID = "s1"
SHARDS = 8
REPLICAS = 4
CUSTOM_SHARDS = 2
SHUFFLE_SEED = 42
# A sensor with more than a thousandth of the readings is split.
JOIN_SHARES = 1000


def project_sensor_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading with only its sensor id."""
    return transforms.project(tables.readings(spark, data_dir), "id")


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose vc is not 3 (a null vc is not kept)."""
    return transforms.filter_rows(tables.readings(spark, data_dir), F.col("vc") != 3)


def filter_by_id(spark: SparkSession, data_dir: str, sensor_id: str = SENSOR_ID) -> DataFrame:
    """Readings of one sensor, matched exactly; pushed down to the Parquet scan."""
    return transforms.filter_by_id(tables.readings(spark, data_dir), sensor_id)


def flat_map_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``s1`` gives its vc, ``s2`` its vc and 33, other sensors nothing."""
    df = tables.readings(spark, data_dir).where(F.col("id").isin("s1", "s2"))
    return transforms.flat_map(df, ["seq"], transforms.sensor_flat_map_outputs())


def map_with_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vc + 1`` per reading, through a resource opened and closed once per task."""
    df = tables.readings(spark, data_dir).select("seq", "vc")
    return transforms.map_with_resource(df, transforms.plus_one, "seq bigint, value bigint, task int")


def vc_parity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even and odd branches by independent predicates, each written to its own folder."""
    df = tables.readings(spark, data_dir).select("seq", "vc")
    split = transforms.split_by_predicates(df, transforms.parity_branches(F.col("vc")))
    out = work_dir(spark, "vc_parity_split")
    files.write_partitioned(split, out, "branch")
    return files.read_partitioned(spark, out, "seq bigint, vc int, branch string", "branch")


def co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings (vc as text) and marks (label) merged into one text stream."""
    return combine.co_map(
        tables.readings(spark, data_dir),
        [F.lit("reading").alias("side"), F.col("vc").cast("string").alias("value")],
        tables.marks(spark, data_dir),
        [F.lit("mark").alias("side"), F.col("label").alias("value")],
    )


def stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with every mark of the same sensor; hot sensors are salted."""
    left = tables.readings(spark, data_dir).select("seq", "id", "vc")
    right = tables.marks(spark, data_dir).select("mark_id", "id", "label", "n")
    joined = combine.keyed_join(left, right, "id", shares=JOIN_SHARES, salt_from=["seq"])
    return joined.select("seq", "id", "vc", "mark_id", "label", "n")


def sensor_readings_last_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the latest mark put on its sensor up to its arrival, if there is one."""
    left = tables.readings(spark, data_dir).select("seq", "id", "ts", "vc", "arrived_at")
    right = tables.marks(spark, data_dir).select("id", "mark_id", "label", "n", "marked_at")
    return combine.latest_before(left, "arrived_at", right, "marked_at", "id", "mark_id")


def readings_once(readings: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """Readings of the collector, of landed lines and of topic records, each once: its first time and its deliveries.

    Deliveries with equal id, ts and vc are one reading.  One without an id or a ts can't be recognised again and stays a
    row of its own; only the collector gives such rows, since a valid line has both.
    """
    collected = readings.select("id", "ts", "vc", F.col("arrived_at").alias("at"))
    landed = ingest.valid_readings(lines, ["landed_at"]).withColumnRenamed("landed_at", "at")
    texts = records.where(F.col("value").isNotNull()).select("timestamp", utf8_text(F.col("value")).alias("value"))
    sent = ingest.valid_readings(texts, ["timestamp"]).withColumnRenamed("timestamp", "at")
    known = F.col("id").isNotNull() & F.col("ts").isNotNull()
    recognised = combine.once_each(combine.union_all(collected.where(known), landed, sent), ["id", "ts", "vc"], "at")
    others = collected.where(~known).withColumnRenamed("at", "first_at").withColumn("deliveries", F.lit(1).cast("bigint"))
    return combine.union_all(recognised, others)


def sensor_readings_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """One table of readings from the collector, the landed files and the topic, however often each was delivered."""
    records = tables.read_table(spark, data_dir, "topic_records").where("topic = 'ws-lines'")
    return readings_once(tables.readings(spark, data_dir), tables.sensor_lines(spark, data_dir), records)


def key_by(spark: SparkSession, data_dir: str, n: int = SHARDS) -> DataFrame:
    """All readings of one sensor in one shard."""
    return layout.key_by(tables.readings(spark, data_dir).select("seq", "id"), "id", n)


def shuffle_rows(spark: SparkSession, data_dir: str, n: int = SHARDS, seed: int = SHUFFLE_SEED) -> DataFrame:
    """A seeded pseudo-random shard per reading, stable under task retries."""
    return layout.shuffle(tables.readings(spark, data_dir).select("seq"), ["seq"], n, seed)


def rebalance(spark: SparkSession, data_dir: str, n: int = SHARDS) -> DataFrame:
    """Round-robin shards, even whatever the hot sensor's share."""
    return layout.rebalance(tables.readings(spark, data_dir).select("seq"), n)


def replicate_to_shards(spark: SparkSession, data_dir: str, n: int = REPLICAS) -> DataFrame:
    """Every mark once per shard."""
    return layout.replicate(tables.marks(spark, data_dir), n)


def partition_custom(spark: SparkSession, data_dir: str, n: int = CUSTOM_SHARDS) -> DataFrame:
    """Shard = vc modulo n, negative remainders wrapped, null vc to shard 0."""
    df = tables.readings(spark, data_dir).select("seq", "vc")
    return layout.partition_custom(df, F.col("vc"), n)
