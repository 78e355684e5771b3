"""Merging and joining streams: union, two-typed co-map and the keyed many-to-many join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import running


def union_all(*frames: DataFrame) -> DataFrame:
    """All rows of all frames, matched by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def co_map(left: DataFrame, left_map: list[Column], right: DataFrame, right_map: list[Column]) -> DataFrame:
    """Map two differently typed frames to one row type and merge them (duplicates kept)."""
    return left.select(*left_map).unionByName(right.select(*right_map))


def once_each(deliveries: DataFrame, identity: list[str], time: str) -> DataFrame:
    """One row per distinct ``identity`` (nulls are equal): ``first_at``, its earliest time, and ``deliveries``, its rows."""
    return deliveries.groupBy(*identity).agg(F.min(time).alias("first_at"), F.count(F.lit(1)).alias("deliveries"))


def latest_before(
    left: DataFrame, left_time: str, right: DataFrame, right_time: str, key: str, tiebreak: str,
    rows_per_chunk: int = running.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Every left row with the latest right row of its key up to its own time, an equal time included.

    Among right rows of one time, the largest ``tiebreak`` wins.  Null keys match nothing, and
    left rows without a match have nulls.  Both sides run in one order of time, where the latest right row so far is a
    running maximum; so the work grows with the rows of a key, not with its pairs, and hot keys are split.
    """
    own = [c for c in right.columns if c != key]
    rest = [c for c in own if c not in (right_time, tiebreak)]
    held = F.struct(*[F.col(c) for c in (right_time, tiebreak, *rest)])
    marks = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        key, F.unix_micros(right_time).alias("__at"), F.lit(0).alias("__side"), held.alias("__held"))
    rows = left.select(key, F.unix_micros(left_time).alias("__at"), F.lit(1).alias("__side"), F.struct(*left.columns).alias("__row"))
    both = marks.unionByName(rows, allowMissingColumns=True)
    out = running.running(both, [key], "__at", [running.run_max("__last", "__held")], ["__side"], rows_per_chunk)
    return out.where("__side = 1").select("__row.*", *[F.col("__last")[c].alias(c) for c in own])


def hot_keys(df: DataFrame, key: str, shares: int) -> DataFrame:
    """Keys holding more than ``1 / shares`` of the rows, and how many such shares each fills.

    There are fewer than ``shares`` of them, so the result is safe to broadcast whatever
    the size of ``df``.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    filled = F.ceil(F.col("__n") * F.lit(shares) / total).cast("bigint")
    return counts.where(F.col("__n") * F.lit(shares) > total).select(
        key, F.lit(True).alias("__hot"), "__n", F.least(filled, F.col("__n")).alias("__filled")
    )


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    shares: int = 0,
    salt_from: list[str] | None = None,
    time_bound: tuple[str, str, str, str] | None = None,
    rows_per_salt: int = 2_000_000,
) -> DataFrame:
    """Inner equi-join on ``key`` (null keys match nothing), every matching pair once.

    With ``shares > 0`` every key that holds more than ``1 / shares`` of the left rows is
    split over salt values, each with about one such share and at most about
    ``rows_per_salt`` rows.  Salts are hashed from the ``salt_from`` columns so that a
    retried task salts identically, and the right side's rows of those keys are copied
    once per salt value: at most ``shares`` copies for each ``count(left)`` joined pairs.
    Other keys join unsalted.  On streams, or with ``shares == 0``, the plain join is used
    and adaptive execution's skew handling applies.

    Between two streams the join keeps all history of both sides, so every pair is
    found whatever the arrival order.  ``time_bound=(left_time, right_time, delay,
    within)`` bounds that state instead: both sides get a watermark of ``delay`` and
    only pairs whose times lie within ``within`` of each other are joined.
    """
    if time_bound is not None:
        lt, rt, delay, within = time_bound
        lw, rw = left.withWatermark(lt, delay).alias("__l"), right.withWatermark(rt, delay).alias("__r")
        cond = (
            (F.col(f"__l.{key}") == F.col(f"__r.{key}"))
            & (F.col(f"__r.{rt}") >= F.col(f"__l.{lt}") - F.expr(f"INTERVAL {within}"))
            & (F.col(f"__r.{rt}") <= F.col(f"__l.{lt}") + F.expr(f"INTERVAL {within}"))
        )
        left_cols = [F.col(f"__l.{c}") for c in left.columns if c != key]
        right_cols = [F.col(f"__r.{c}") for c in right.columns if c != key]
        return lw.join(rw, cond, "inner").select(F.col(f"__l.{key}").alias(key), *left_cols, *right_cols)
    if shares <= 0 or left.isStreaming or right.isStreaming:
        return left.join(right, key, "inner")
    salts = F.greatest(F.col("__filled"), F.ceil(F.col("__n") / F.lit(rows_per_salt)).cast("bigint"))
    hot = F.broadcast(hot_keys(left, key, shares).select(key, "__hot", salts.alias("__salts")))
    cols = [F.col(c) for c in (salt_from or left.columns)]
    lsalted = left.join(hot, key, "left").withColumn(
        "__salt",
        F.when(F.col("__hot"), F.pmod(F.xxhash64(*cols), F.col("__salts"))).otherwise(F.lit(0)).cast("bigint"),
    )
    every = F.sequence(F.lit(0).cast("bigint"), F.col("__salts") - 1)
    rsalted = right.join(hot, key, "left").withColumn(
        "__salt", F.explode(F.when(F.col("__hot"), every).otherwise(F.array(F.lit(0).cast("bigint"))))
    )
    joined = lsalted.drop("__hot", "__salts").join(rsalted.drop("__hot", "__salts"), [key, "__salt"], "inner")
    return joined.drop("__salt")
