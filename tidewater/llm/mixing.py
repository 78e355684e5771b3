"""Mixing sources to target weights.

A source's weight is its share of all tokens to the power of an exponent from 0 (all sources
alike) to 1 (as they are), normalised.  The exponent is the smallest one that keeps the entropy of the
weights at or under a target and repetition at or under a limit; it is found by narrowing an
interval.  The most plentiful source is read exactly once, so no document is lost, and the others more often.

Each pass over a source is a block with a permutation of its own.  The last block stops where the
source's token budget is spent.  ``position`` places every copy in the mixture from 0 to 1: in any
stretch of it, the sources have their weights.

Null sources are a source of their own.  Null texts count as one token.  Repeated rows are
documents of their own and go in and out together.  An empty table gives an empty mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import aside, documents, prepare
from tidewater.session import work_dir

CHUNKS = 4096
#: Columns that the steps add.
OWN = {"_source", "_reads", "_full", "_stop", "_s", "_chunk", "reads", "full", "budget", "tokens", "at", "chunk", "before", "block", "position"}
#: Sources that may be broadcast, at about 100 bytes each.
BROADCAST_SOURCES = 100_000


def tokens_of(text: str = "text") -> Column:
    """An estimate of a text's tokens: single spaces and one."""
    body = F.coalesce(F.col(text), F.lit(""))
    return (F.octet_length(body) - F.octet_length(F.replace(body, F.lit(" "), F.lit(""))) + 1).cast("bigint")


def place(seed: Column) -> Column:
    """A row's place from 0 to 1 in the permutation of a block."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text", seed), 11) / F.lit(float(1 << 53))


def exponent(totals: DataFrame, most_repeats: float, most_entropy: float | None = None) -> float:
    """The smallest exponent that meets the limits; ``totals`` has a row with ``tokens`` for each source.

    Fails if not even the sources as they are have an entropy as low as ``most_entropy``: that would take leaving out
    documents.
    """
    whole, high, low = totals.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    if not whole:
        return 1.0
    share = F.col("tokens") / F.lit(float(whole))
    natural = -totals.agg(F.sum(share * F.log(share))).first()[0]
    if most_entropy is not None and natural > most_entropy + 1e-9:
        raise ValueError(f"the sources' own entropy, {natural:.4f}, is above {most_entropy}")
    if high == low:
        return 1.0
    a, b = 0.0, 1.0
    for _ in range(3):
        grid = [a + (b - a) * k / 16 for k in range(17)]
        powers = [F.pow(F.col("tokens") / F.lit(float(whole)), F.lit(x)) for x in grid]
        sums = totals.agg(*[F.sum(p) for p in powers], *[F.sum(p * F.log(p)) for p in powers]).first()
        fits = []
        for x, z, plogp in zip(grid, sums[:17], sums[17:]):
            entropy = math.log(z) - plogp / z
            repeats = (high / low) ** (1 - x)
            fits.append(repeats <= most_repeats * (1 + 1e-9) and (most_entropy is None or entropy <= most_entropy + 1e-9))
        k = fits.index(True) if True in fits else 16
        a, b = grid[max(0, k - 1)], grid[k]
    return b


def mixture(docs: DataFrame, most_repeats: float = 2.0, most_entropy: float | None = None) -> DataFrame:
    """The rows of ``docs`` as often as the weights ask for, with ``block`` and ``position``.

    Columns of ``docs`` with these two names are replaced.
    """
    spark = prepare(docs.sparkSession)
    path = work_dir(spark, "mixture")
    docs, back = aside(docs.drop("block", "position"), OWN)
    docs.select("source", tokens_of().alias("tokens")).groupBy("source").agg(F.sum("tokens").alias("tokens")).write.parquet(f"{path}/totals")
    totals = spark.read.parquet(f"{path}/totals")
    power = exponent(totals, most_repeats, most_entropy)
    high = totals.agg(F.max("tokens")).first()[0] or 1
    reads = totals.withColumn("reads", F.pow(F.lit(float(high)) / F.col("tokens"), F.lit(1 - power)))
    reads = reads.select(
        F.col("source").alias("_source"), "reads", F.floor("reads").alias("full"),
        ((F.col("reads") - F.floor("reads")) * F.col("tokens")).alias("budget"))
    few = totals.count() <= BROADCAST_SOURCES
    near = lambda df: F.broadcast(df) if few else df
    same = F.col("source").eqNullSafe(F.col("_source"))

    # The last block's end: the chunk of the permutation in which the budget runs out, then the row.
    placed = docs.select("source", tokens_of().alias("tokens"), "doc_id", "text").join(near(reads), same).select(
        "_source", "budget", "tokens", place(F.col("full")).alias("at"))
    chunk = F.floor(F.col("at") * CHUNKS)
    earlier = Window.partitionBy("_source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = placed.groupBy("_source", "budget", chunk.alias("chunk")).agg(F.sum("tokens").alias("tokens"))
    chunks = chunks.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    last = chunks.where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("tokens")))
    last = last.select(F.col("_source").alias("_s"), F.col("chunk").alias("_chunk"), "before")
    inner = Window.partitionBy("_source").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    rows = placed.withColumn("chunk", chunk).join(near(last), F.col("_source").eqNullSafe(F.col("_s")) & (F.col("chunk") == F.col("_chunk")))
    spent = rows.withColumn("spent", F.col("before") + F.sum("tokens").over(inner)).where(F.col("spent") > F.col("budget"))
    spent.groupBy("_source").agg(F.min("at").alias("stop")).write.parquet(f"{path}/stops")
    stops = spark.read.parquet(f"{path}/stops").withColumnRenamed("_source", "_s")
    plan = reads.join(stops, F.col("_source").eqNullSafe(F.col("_s")), "left").select(
        "_source", F.col("reads").alias("_reads"), F.col("full").alias("_full"), F.col("stop").alias("_stop"))

    copies = F.col("_full") + F.when(place(F.col("_full")) < F.col("_stop"), 1).otherwise(0)
    out = docs.join(near(plan), same).withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), copies - 1)))
    return back(out.withColumn("position", (F.col("block") + place(F.col("block"))) / F.col("_reads")), "block", "position")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of all documents: one row for each copy."""
    return mixture(documents(spark, data_dir).select("doc_id", "source", "text")).select("doc_id", "source", "block", "position")
