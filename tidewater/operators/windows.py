"""Time, session and count windows over keyed readings.

Time windows are ``[start, end)`` and aligned to the epoch; empty windows emit nothing.
Tumbling and sliding windows use Spark's ``window`` grouping, so each window is a hash
aggregate with map-side partial aggregation: a hot key only adds rows to its partial
aggregates and never lands whole on one task.

Session windows and count windows need the order of a key's rows.  They are built on
the chunked prefix scan of :mod:`tidewater.operators.running`, which splits a hot key
over many tasks, followed by ordinary grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import running as run
from tidewater.session import materialize

WINDOW_START = "window_start"
WINDOW_END = "window_end"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_windows(
    df: DataFrame,
    keys: list[str],
    time: Column | str,
    size: str,
    aggs: list[Column],
    slide: str | None = None,
) -> DataFrame:
    """Tumbling (``slide`` None) or sliding windows per key, one row per non-empty window.

    Returns the keys, ``window_start``, ``window_end`` and the given aggregates.
    """
    w = F.window(_col(time), size, slide) if slide else F.window(_col(time), size)
    out = df.groupBy(*[F.col(k) for k in keys], w.alias("__w")).agg(*aggs)
    rest = [c for c in out.columns if c not in keys and c != "__w"]
    return out.select(
        *keys,
        F.col("__w.start").alias(WINDOW_START),
        F.col("__w.end").alias(WINDOW_END),
        *rest,
    )


def last_by(value: Column | str, order: Column | str) -> Column:
    """The value on the row with the largest ``order`` (the last-arrived row's value)."""
    return F.max_by(_col(value), _col(order))


def sum_long(value: Column | str) -> Column:
    """Sum as a 64-bit integer; null when every input is null."""
    return F.sum(_col(value).cast("bigint"))


def window_contents(fields: list[str], order: str) -> Column:
    """Every row of a group as an array of structs, sorted by ``order`` (which must be first)."""
    return F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in [order] + [x for x in fields if x != order]])))


def sessions(
    df: DataFrame,
    keys: list[str],
    time: Column | str,
    gap_seconds: Column | int,
    aggs: list[Column],
    tiebreak: list[str] | None = None,
    rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Session windows: each row opens ``[t, t + gap)``; intervals that overlap or touch merge.

    The gap may be a constant or a per-row expression (seconds).  A session ends at the
    largest interval end, so a later short gap never shortens it.  Rows must have a
    positive gap; use :func:`split_by_gap` first to report the others.

    A row starts a new session when its start lies after the largest end among the
    key's earlier rows; the session number is the running count of such starts.  Both
    are chunked prefix scans (see :mod:`tidewater.operators.running`), so a key that is
    one endless session still spreads over many tasks.  With a constant gap the ends
    rise with the starts, so the largest earlier end is the previous row's and a single
    main scan suffices.  With a per-row gap the first scan's result is checkpointed to
    the shared checkpoint folder before the second scan (on batch input).
    """
    t = _col(time)
    start_us = F.unix_micros(t)
    if isinstance(gap_seconds, int):
        staged = df.withColumn("__s", start_us).withColumn("__e", start_us + F.lit(gap_seconds * 1_000_000))
        staged = _constant_gap_session_ids(staged, keys, gap_seconds * 1_000_000, tiebreak, rows_per_chunk)
    else:
        end_us = start_us + gap_seconds.cast("bigint") * F.lit(1_000_000)
        staged = df.withColumn("__s", start_us).withColumn("__e", end_us)
        staged = run.running(
            staged, keys, "__s", [run.run_max("__prev_end", "__e", inclusive=False)], tiebreak, rows_per_chunk,
            keep_chunks=True,
        )
        # The second scan reads this result twice (its totals and its rows); materialize
        # it once instead of recomputing the first scan.
        staged = materialize(staged)
        new = F.when(F.col("__prev_end").isNull() | (F.col("__s") > F.col("__prev_end")), 1).otherwise(0)
        staged = run.running(staged.withColumn("__new", new), keys, "__s", [run.run_sum("__sid", "__new")],
                             tiebreak, rows_per_chunk)
    out = staged.groupBy(*[F.col(k) for k in keys], "__sid").agg(
        F.timestamp_micros(F.min("__s")).alias("session_start"),
        F.timestamp_micros(F.max("__e")).alias("session_end"),
        *aggs,
    )
    return out.drop("__sid")


def _constant_gap_session_ids(
    df: DataFrame, keys: list[str], gap_us: int, tiebreak: list[str] | None, rows_per_chunk: int
) -> DataFrame:
    """Add ``__sid``, the session number of each row, for a constant gap.

    Within a ``(key, chunk)`` a row starts a session when it is more than the gap after
    the previous row.  A slim first pass (key, chunk and time only) counts these starts
    per chunk; a chunk's first row compares with the last row of the key's previous
    non-empty chunk, and the counts of earlier chunks give each chunk's offset, which
    the main pass adds to its local running count.
    """
    k = F.struct(*[F.col(c) for c in keys])
    base = df.withColumn("__k", k)
    base = base.withColumn("__c", run.chunk_column(base, F.col("__s"), rows_per_chunk, F.col("__k")))
    ties = [F.col(c) for c in (tiebreak or [])]
    w = Window.partitionBy("__k", "__c").orderBy(F.col("__s"), *ties)
    prev = F.lag("__s").over(w)
    flag = F.when(prev.isNotNull() & (F.col("__s") - prev > gap_us), 1).otherwise(0)

    slim = base.select("__k", "__c", "__s", *ties).withColumn("__f", flag)
    totals = slim.groupBy("__k", "__c").agg(
        F.min("__s").alias("__first_s"), F.max("__s").alias("__last_s"), F.sum("__f").alias("__inner")
    )
    by_chunk = Window.partitionBy("__k").orderBy("__c")
    prev_last = F.lag("__last_s").over(by_chunk)
    first_flag = F.when(prev_last.isNull() | (F.col("__first_s") - prev_last > gap_us), 1).otherwise(0)
    chunks = totals.withColumn("__ff", first_flag).withColumn("__n", F.col("__inner") + F.col("__ff"))
    chunks = chunks.withColumn(
        "__before", F.coalesce(F.sum("__n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("__k", "__c", "__ff", "__before")

    local = base.withColumn("__f", flag).withColumn(
        "__l", F.sum("__f").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    out = local.join(chunks, ["__k", "__c"], "inner")
    sid = F.col("__before") + F.col("__ff") + F.col("__l")
    return out.withColumn("__sid", sid).drop("__k", "__c", "__f", "__l", "__ff", "__before")


def split_by_gap(df: DataFrame, gap: Column, on_invalid: str = "report") -> tuple[DataFrame, DataFrame]:
    """Rows with a positive gap, and the others (null, zero or negative gap) as rejects.

    With ``on_invalid="fail"`` a row without a positive gap stops the job instead.
    """
    ok = gap.isNotNull() & (gap > 0)
    if on_invalid == "fail":
        problem = F.concat(F.lit("session gap must be positive, got "), F.coalesce(gap.cast("string"), F.lit("null")))
        return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(problem))), df.where(F.lit(False))
    return df.where(ok), df.where(~ok | gap.isNull())


def count_windows(
    df: DataFrame,
    keys: list[str],
    order: str,
    size: int,
    aggs: list[Column],
    rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Consecutive windows of ``size`` rows per key in ``order``; an unfinished tail emits nothing.

    Returns the keys, ``window_no`` (from 0), ``first_seq``/``last_seq`` (the ``order``
    value of the first and last row) and the given aggregates.
    """
    numbered = run.row_numbers(df, keys, order, "__rn", rows_per_chunk=rows_per_chunk)
    numbered = numbered.withColumn("window_no", F.floor((F.col("__rn") - 1) / size).cast("bigint"))
    out = numbered.groupBy(*[F.col(k) for k in keys], "window_no").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min_by(F.col(order), F.col("__rn")).alias("first_seq"),
        F.max_by(F.col(order), F.col("__rn")).alias("last_seq"),
        *aggs,
    )
    return out.where(F.col("__n") == size).drop("__n")


def sliding_count_windows(
    df: DataFrame,
    keys: list[str],
    order: str,
    size: int,
    slide: int,
    aggs: list[Column],
    rows_per_chunk: int = run.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """A window of the last ``size`` rows that fires on every ``slide``-th row of a key.

    Early windows are short; an odd tail after the last firing fires nothing.  Each row
    is sent to the (at most ``ceil(size / slide)``) firings that hold it, and each firing
    is an ordinary grouped aggregate.  Returns the keys, ``rn`` (the firing row's
    number), ``last_seq`` (its ``order`` value), ``row_count`` and the aggregates.
    """
    return numbered_count_windows(run.row_numbers(df, keys, order, "__rn", rows_per_chunk=rows_per_chunk), keys, order, size, slide, aggs)


def numbered_count_windows(numbered: DataFrame, keys: list[str], order: str, size: int, slide: int, aggs: list[Column]) -> DataFrame:
    """The same windows for rows that have their number per key in ``__rn``."""
    rn = F.col("__rn")
    first_fire = F.ceil(rn / slide) * slide
    fires = F.sequence(first_fire.cast("bigint"), (rn + (size - 1)).cast("bigint"), F.lit(slide).cast("bigint"))
    fires = F.when(first_fire <= rn + (size - 1), fires).otherwise(F.array().cast("array<bigint>"))
    exploded = numbered.withColumn("rn", F.explode(fires))
    out = exploded.groupBy(*[F.col(k) for k in keys], "rn").agg(
        F.max(rn).alias("__top"),
        F.count(F.lit(1)).alias("row_count"),
        F.max_by(F.col(order), rn).alias("last_seq"),
        *aggs,
    )
    return out.where(F.col("__top") == F.col("rn")).drop("__top")


def process_windows(
    df: DataFrame,
    keys: list[str],
    time: Column | str,
    size: str,
    fn,
    schema: str,
    slide: str | None = None,
) -> DataFrame:
    """Run ``fn(pdf)`` on all rows of each key's time window at once (a window process function).

    ``pdf`` is a pandas frame of the window's rows with ``window_start`` and
    ``window_end`` columns added; ``fn`` returns a frame matching ``schema``.  A window's
    rows are handed over together, so they are held by one task: prefer the aggregate
    forms (:func:`time_windows`) when the result is an aggregate.
    """
    from tidewater.session import ship_package

    ship_package(df.sparkSession)
    w = F.window(_col(time), size, slide) if slide else F.window(_col(time), size)
    staged = df.withColumn("__w", w).select(
        "*", F.col("__w.start").alias(WINDOW_START), F.col("__w.end").alias(WINDOW_END)
    ).drop("__w")
    return staged.groupBy(*[F.col(k) for k in keys], F.col(WINDOW_START)).applyInPandas(fn, schema)
