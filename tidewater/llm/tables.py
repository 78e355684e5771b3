"""Readers of the text tables, and the settings that jobs on long texts need."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import configure, ship_package, stored

#: Rows in an Arrow batch.  Texts may be long; with fewer rows a Python worker holds less at once.
BATCH_ROWS = 1000
#: Rows of a few numbers that may be broadcast: about 32 MB.
BROADCAST_ROWS = 1_000_000


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings, and this package on the Python workers."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    ship_package(spark)
    return spark


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the text tables under a data folder."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents: doc_id, text, lang, source, n_chars."""
    return table(spark, data_dir, "documents")


def aside(df: DataFrame, names: set[str]) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``df`` with its columns of the given names renamed, so that steps may use those names for their own.

    The function returned along with it gives a result its columns of ``df`` back under their old names, and further
    columns by name.
    """
    free = "_"
    while any(c.startswith(free) for c in [*df.columns, *names]):
        free += "_"
    moved = {c: f"{free}{i}" for i, c in enumerate(df.columns) if c.lower() in names}

    def back(result: DataFrame, *more: str) -> DataFrame:
        return result.select(*[F.col(moved.get(c, c)).alias(c) for c in df.columns], *more)

    return df.withColumnsRenamed(moved) if moved else df, back


def by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``ids`` (``how="left_semi"``) or is not (``"left_anti"``).

    A null doc_id is among none.  Ids are packed as one bit each, 64 neighbours to a row, and broadcast, so the texts
    stay where they are.  Only ids so many and so far apart that they fill more than ``BROADCAST_ROWS`` rows cost a shuffle.
    """
    own = F.col("doc_id").cast("bigint")
    packed = ids.where(own.isNotNull()).groupBy(F.shiftright(own, 6).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cast(doc_id as bigint) & 63 as int))")).alias("bits"))
    packed = stored(packed, "ids")
    own = docs["doc_id"].cast("bigint")
    found = (F.shiftright(own, 6) == packed["place"]) & (F.getbit(packed["bits"], own.bitwiseAND(F.lit(63))) == 1)
    return docs.join(F.broadcast(packed) if packed.count() <= BROADCAST_ROWS else packed, found, how)
