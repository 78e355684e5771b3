"""Messages for a topic: building key/value records and delivering them.

A message frame has ``key binary, value binary, topic string``.  Delivery goes to Kafka
(``format("kafka")``) when bootstrap servers are given, otherwise to a folder of Parquet
files with the same columns (a topic dump, also what tests read back).  Spark's Kafka
sink is at-least-once: after a restart a consumer can see a message twice, never zero
times; keyed upsert topics converge because a replayed message repeats the same value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TopicTarget:
    topic: str | None = None
    bootstrap_servers: str | None = None
    folder: str | None = None


def messages(
    df: DataFrame, topic: str, value: Column, key: Column | None = None, carry: list[str] | None = None
) -> DataFrame:
    """A message frame: UTF-8 ``value``, optional UTF-8 ``key`` (null when absent).

    ``carry`` columns (e.g. ordering columns) are kept after the message columns.
    """
    k = F.encode(key, "UTF-8") if key is not None else F.lit(None).cast("binary")
    return df.select(
        k.alias("key"), F.encode(value, "UTF-8").alias("value"), F.lit(topic).alias("topic"), *(carry or [])
    )


def with_record_id(msgs: DataFrame, id_columns: list[str], header: str = "record-id") -> DataFrame:
    """Add a ``headers`` column carrying a stable id of each record's source row.

    Spark's Kafka sink is at-least-once; consumers of non-upsert topics can drop
    repeats after a restart by this header.  The id is a 64-bit hash of ``id_columns``.
    """
    rid = F.encode(F.xxhash64(*[F.col(c) for c in id_columns]).cast("string"), "UTF-8")
    return msgs.withColumn("headers", F.array(F.struct(F.lit(header).alias("key"), rid.alias("value"))))


def key_before_comma(value: Column) -> Column:
    """The text before the first comma, or the whole text when it has none."""
    return F.substring_index(value, ",", 1)


def in_key_order(df: DataFrame, key: Column, order: list[Column]) -> DataFrame:
    """Cluster messages by key and sort each key's messages, so a writer sends them in order."""
    return df.repartition(key).sortWithinPartitions(*order)


def write_batch(batch: DataFrame, target: TopicTarget, batch_id: int | None = None, carry: list[str] | None = None) -> None:
    """Deliver a batch of messages (``key``, ``value``, ``topic``, optional ``headers``) to the target.

    Messages go to the topic that each names, all in one write.  A folder also keeps the ``carry`` columns.
    """
    cols = batch.select("key", "value", "topic", *(["headers"] if "headers" in batch.columns else []))
    if target.bootstrap_servers:
        cols.write.format("kafka").option("kafka.bootstrap.servers", target.bootstrap_servers).save()
    else:
        suffix = f"/batch_id={batch_id}" if batch_id is not None else ""
        kept = batch.select(*cols.columns, *(carry or []))
        kept.write.mode("overwrite").parquet(f"{target.folder}{suffix}")
