"""Message-topic records, from Kafka or from a dump with the same columns.

Records have Spark's Kafka-source columns: ``topic``, ``partition``, ``offset``,
``timestamp``, ``key`` and ``value`` (binary).  :func:`subscribe` reads a live topic;
the functions below work on any frame with those columns, batch or stream, so the same
job runs against a broker or a recorded dump.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import utf8_text


def subscribe(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest"
) -> DataFrame:
    """A Kafka topic as a stream, from ``starting_offsets`` (``latest``, ``earliest`` or JSON)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def from_position(records: DataFrame, starting: str | dict[int, int] = "earliest") -> DataFrame:
    """Records at or after a starting position: ``earliest``, ``latest`` or offsets per partition.

    On a recorded dump ``latest`` means after everything recorded, so it yields nothing.
    """
    if starting == "earliest":
        return records
    if starting == "latest":
        return records.where(F.lit(False))
    cond = F.lit(False)
    for partition, offset in starting.items():
        cond = cond | ((F.col("partition") == partition) & (F.col("offset") >= offset))
    return records.where(cond)


def topic_values(records: DataFrame, topic: str) -> DataFrame:
    """One topic's record values as UTF-8 text (invalid bytes replaced), keys ignored."""
    return records.where(F.col("topic") == topic).select(utf8_text(F.col("value")).alias("value"))


def json_object(value: Column, schema: str) -> Column:
    """A binary value as a struct; null stays null, and what is not one JSON object fails the query."""
    # As the only element of an array, a value can be neither empty nor followed by more text.
    listed = F.from_json(F.concat(F.lit("["), utf8_text(value), F.lit("]")), f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    first = F.get(listed, F.lit(0))
    one = F.when((F.size(listed) == 1) & first.isNotNull(), first)
    return F.when(value.isNotNull(), one.otherwise(F.raise_error(F.lit("a value is not one JSON object"))))


def keyed_table(records: DataFrame, topic: str, key: str, key_type: str, fields: str) -> DataFrame:
    """The table an upsert topic stands for: each key's latest row, without deleted keys.

    Record keys are JSON objects that hold ``key``; a null value deletes the row.  Records with a null key
    name no row.  Per key, the greatest offset decides, then the greatest partition.
    """
    own = records.where((F.col("topic") == topic) & F.col("key").isNotNull())
    rows = own.select(
        json_object(F.col("key"), f"{key} {key_type}")[key].alias(key),
        F.struct(json_object(F.col("value"), fields).alias("row")).alias("held"),
        F.struct("offset", "partition").alias("at"),
    )
    return rows.groupBy(key).agg(F.max_by("held", "at").alias("held")).where("held.row is not null").select(key, "held.row.*")


def json_table(records: DataFrame, topic: str, schema: str) -> DataFrame:
    """A JSON topic as an append-only table: every non-null value parsed with ``schema``.

    Null values (deletes of an upsert topic) are skipped; a value that is not a JSON
    object fails the query (``FAILFAST``).  Every version of a key is its own row.
    """
    live = records.where((F.col("topic") == topic) & F.col("value").isNotNull())
    return live.select(json_object(F.col("value"), schema).alias("__r")).select("__r.*")
