"""Sharding rows before a write or a costly step.

Each function adds a ``shard`` column and hands the rows on physically partitioned so
that partition ``i`` holds exactly the rows with ``shard == i`` (``repartitionById``).
Do not shard by key in front of a ``groupBy`` or join on that key: Spark inserts the
exchange it needs by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD = "shard"


def _place(df: DataFrame, shard: Column, n: int) -> DataFrame:
    return df.withColumn(SHARD, shard.cast("int")).repartitionById(n, F.col(SHARD))


def key_by(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows with equal ``key`` (nulls included) share a shard."""
    return _place(df, F.pmod(F.xxhash64(F.col(key)), F.lit(n)), n)


def shuffle(df: DataFrame, row_id: list[str], n: int, seed: int = 0) -> DataFrame:
    """A pseudo-random shard per row, hashed from ``row_id`` columns and the seed.

    The same row and seed always give the same shard, so a retried task places its
    rows exactly as the first attempt did.
    """
    return _place(df, F.pmod(F.xxhash64(*[F.col(c) for c in row_id], F.lit(seed)), F.lit(n)), n)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin over ``n`` shards, whatever the key skew.

    Spark's round-robin exchange deals each input partition's rows in turn (after a
    local sort that makes a retry deal them identically), so shard sizes differ by at
    most the number of input partitions.
    """
    return df.repartition(n).withColumn(SHARD, F.spark_partition_id())


def replicate(df: DataFrame, n: int) -> DataFrame:
    """Every row once per shard ``0 .. n-1``."""
    return _place(df.withColumn(SHARD, F.explode(F.sequence(F.lit(0), F.lit(n - 1)))), F.col(SHARD), n)


def partition_custom(df: DataFrame, shard_fn: Column, n: int) -> DataFrame:
    """The shard is a user expression; negative values wrap into range, null goes to 0."""
    return _place(df, F.coalesce(F.pmod(shard_fn, F.lit(n)), F.lit(0)), n)
