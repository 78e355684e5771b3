"""Per-key running aggregates that stay parallel when one key holds most of the rows.

A plain ``Window.partitionBy(key).orderBy(order)`` frame sends every row of a key to one
task, so a sensor holding a third of all readings would run on one core.  This module
computes the same prefix aggregates in two levels instead:

1. Rows are cut into *chunks*: contiguous ranges of the ordering value whose width is
   chosen from the data (about ``rows_per_chunk`` rows of the largest key per chunk).
   A key's rows are spread over as many chunks as its order values span.
2. Within each ``(key, chunk)`` a window frame computes the local running aggregate.
3. Each ``(key, chunk)`` is also reduced to one total row; a window over these totals
   (one row per non-empty chunk of a key, so tiny) gives the aggregate of all earlier
   chunks, which is joined back on ``(key, chunk)`` and combined with the local value.

Every supported aggregate is associative, so the result equals the single-frame result.
The key is wrapped in a struct, so a null key is a key of its own and the join needs no
null-safe comparison (which would break the co-partitioning of the two join sides).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 10_000_000

_KEY = "__rk"
_CHUNK = "__rc"
_ORDER = "__ro"


@dataclass(frozen=True)
class RunAgg:
    """One running aggregate.

    ``kind`` is ``sum``, ``count``, ``max``, ``min`` (nulls ignored; ``max`` and ``min``
    also work on structs, which gives arg-max semantics), ``first`` (the value on the
    key's first row, constant over the key) or ``next`` (the value on the key's following
    row, null on its last).  ``inclusive=False`` leaves the current row out of its own frame.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


def run_sum(name: str, expr: Column | str, inclusive: bool = True) -> RunAgg:
    return RunAgg(name, "sum", _col(expr), inclusive)


def run_count(name: str, inclusive: bool = True) -> RunAgg:
    return RunAgg(name, "count", F.lit(1), inclusive)


def run_max(name: str, expr: Column | str, inclusive: bool = True) -> RunAgg:
    return RunAgg(name, "max", _col(expr), inclusive)


def run_min(name: str, expr: Column | str, inclusive: bool = True) -> RunAgg:
    return RunAgg(name, "min", _col(expr), inclusive)


def key_first(name: str, expr: Column | str) -> RunAgg:
    return RunAgg(name, "first", _col(expr), True)


def next_row(name: str, expr: Column | str) -> RunAgg:
    return RunAgg(name, "next", _col(expr), False)


def _col(expr: Column | str) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


def chunk_column(df: DataFrame, order: Column, rows_per_chunk: int, key: Column | None = None) -> Column:
    """Chunk number of each row: equal-width ranges of the order value.

    The width is chosen so that the largest key (or the whole input when ``key`` is
    None) has about ``rows_per_chunk`` rows per chunk: a hot key is split into many
    chunks while the per-chunk totals stay few for every key.  The bounds come from one
    scalar subquery (a grouped count, then a single aggregate), so nothing is collected
    to the driver.
    """
    stats = df.select(order.alias("o"), (key if key is not None else F.lit(0)).alias("k"))
    per_key = stats.groupBy("k").agg(F.count("o").alias("n"), F.min("o").alias("lo"), F.max("o").alias("hi"))
    chunks = F.greatest(F.lit(1), F.ceil(F.max("n") / F.lit(rows_per_chunk)))
    span = F.max("hi") - F.min("lo")
    bounds = per_key.agg(
        F.struct(F.min("lo").alias("lo"), (F.call_function("div", span, chunks) + 1).alias("width"))
    ).scalar()
    return F.call_function("div", order - bounds["lo"], bounds["width"])


def running(
    df: DataFrame,
    keys: list[str],
    order: Column | str,
    aggs: list[RunAgg],
    tiebreak: list[str] | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    keep_chunks: bool = False,
) -> DataFrame:
    """Add one column per ``RunAgg``: its value over the key's rows up to this row.

    ``order`` must be a numeric (integral) expression; ``tiebreak`` columns order rows
    with equal ``order``.  Rows whose ``order`` is null are not supported.  With
    ``keep_chunks`` the internal key, order and chunk columns stay on the output, and a
    following call with the same keys and order reuses them instead of recomputing the
    chunking (and the plan below it).

    Plan: a cheap first pass reduces the input to one total row per ``(key, chunk)``
    (hash aggregation with map-side partial aggregates), a window over those totals per
    key gives each chunk's prefix, and the main pass shuffles the rows once by
    ``(key, chunk)`` for the local window and joins the prefixes back.  The first pass
    reads only the key, order and aggregated columns.
    """
    if _CHUNK in df.columns:
        base = df
    else:
        base = df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys])).withColumn(_ORDER, _col(order).cast("bigint"))
        base = base.withColumn(_CHUNK, chunk_column(base, F.col(_ORDER), rows_per_chunk, F.col(_KEY)))
    sort = [F.col(_ORDER)] + [F.col(c) for c in (tiebreak or [])]
    local_w = Window.partitionBy(_KEY, _CHUNK).orderBy(*sort)
    upto = local_w.rowsBetween(Window.unboundedPreceding, 0)
    first_by = F.col(_ORDER) if not tiebreak else F.struct(*sort)

    fns = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
    local_cols, total_cols = [], []
    for i, a in enumerate(aggs):
        if a.kind == "first":
            total_cols.append(F.min_by(a.expr, first_by).alias(f"__t{i}"))
            continue
        if a.kind == "next":
            # Wrapped, so that a following row's null differs from having no following row.
            held = F.struct(a.expr.alias("v"))
            local_cols.append(F.lead(held).over(local_w).alias(f"__l{i}"))
            total_cols.append(F.min_by(held, first_by).alias(f"__t{i}"))
            continue
        frame = upto if a.inclusive else local_w.rowsBetween(Window.unboundedPreceding, -1)
        local_cols.append(fns[a.kind](a.expr).over(frame).alias(f"__l{i}"))
        total_cols.append(fns[a.kind](a.expr).alias(f"__t{i}"))
    local = base.select("*", *local_cols)
    totals = base.groupBy(_KEY, _CHUNK).agg(*total_cols)

    before = Window.partitionBy(_KEY).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(_KEY).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prefix_cols = []
    for i, a in enumerate(aggs):
        t = F.col(f"__t{i}")
        if a.kind == "first":
            prefix_cols.append(F.first(t).over(whole).alias(f"__p{i}"))
        elif a.kind == "next":
            prefix_cols.append(F.lead(t).over(Window.partitionBy(_KEY).orderBy(_CHUNK)).alias(f"__p{i}"))
        elif a.kind in ("sum", "count"):
            prefix_cols.append(F.sum(t).over(before).alias(f"__p{i}"))
        else:
            prefix_cols.append(fns[a.kind](t).over(before).alias(f"__p{i}"))
    prefix = totals.select(_KEY, _CHUNK, *prefix_cols)

    out = local.join(prefix, [_KEY, _CHUNK], "inner")
    result = []
    for i, a in enumerate(aggs):
        lcol, pcol = F.col(f"__l{i}"), F.col(f"__p{i}")
        if a.kind == "next":
            v = F.coalesce(lcol, pcol)["v"]
        else:
            v = pcol if a.kind == "first" else _combine(a.kind, lcol, pcol)
        result.append(v.alias(a.name))
    keep = [F.col(c) for c in df.columns if c not in (_KEY, _ORDER, _CHUNK)]
    internal = [F.col(_KEY), F.col(_ORDER), F.col(_CHUNK)] if keep_chunks else []
    return out.select(*keep, *internal, *result)


def drop_chunks(df: DataFrame) -> DataFrame:
    """Remove the internal columns kept by ``running(..., keep_chunks=True)``."""
    return df.drop(_KEY, _ORDER, _CHUNK)


def _combine(kind: str, a: Column, b: Column) -> Column:
    """Merge two partial aggregates of the same kind (nulls mean "no value")."""
    if kind == "sum":
        return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    if kind == "count":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if kind == "max":
        return F.greatest(a, b)
    return F.least(a, b)


def row_numbers(
    df: DataFrame,
    keys: list[str],
    order: Column | str,
    name: str = "rn",
    tiebreak: list[str] | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Add ``row_number()`` per key in ``order`` (1-based), computed without a per-key task."""
    out = running(df, keys, order, [run_count(name)], tiebreak, rows_per_chunk)
    return out.withColumn(name, F.col(name).cast("bigint"))
