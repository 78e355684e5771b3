"""Folds written by the user: a state carried from row to row of a key, in order.

``step(state, *values)`` takes the state before a row (``None`` on the key's first) and the
row's values, and returns the new state and what the row emits.  The fold may be any function,
so unlike the running aggregates of :mod:`tidewater.operators.running` its parts can't be
combined.

Keys of up to ``rows_per_chunk`` rows are folded in one pass.  Larger ones are cut into chunks
that are all folded at once, each from a guessed state.  Then every chunk whose guess was wrong
is folded again from the state in which the chunk before it ended, until no guess is wrong.
Chunks are right from the first one on, so this always ends, with the same result as one long
fold.  Most folds forget: two runs from different states soon come to the same state, and two
or three rounds do.  A fold that never forgets takes as many rounds as its largest key has
chunks, one chunk of it after another.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tidewater.functions.batches import runs
from tidewater.operators import running
from tidewater.session import ship_package, stored

Step = Callable[..., tuple[Any, Any]]

#: A fold runs row by row in Python, so its chunks are smaller than those of built-in aggregates.
DEFAULT_ROWS_PER_CHUNK = 5_000_000

_CHUNK, _START, _END = "__fc", "__fs", "__fe"


def _fold_sorted(df: DataFrame, keys: list[str], order: str, step: Step, columns: list[str], emits: str) -> DataFrame:
    """Fold each key and chunk from its ``__fs`` state; adds ``emits`` and a row per chunk with its last state."""
    # A chunk's last row fills only a few columns.
    own = [StructField(f.name, f.dataType) for f in df.schema.fields]
    schema = StructType(own + StructType.fromDDL(emits).fields).add(_END, "binary")
    arrow = to_arrow_schema(schema)
    place = [*keys, _CHUNK]

    def last_row(key: tuple, start: bytes | None, state: Any) -> pa.RecordBatch:
        known = dict(zip(place, key)) | {_END: pickle.dumps(state), _START: start}
        return pa.RecordBatch.from_arrays([pa.array([known.get(f.name)], f.type) for f in arrow], schema=arrow)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, start, state = None, None, None
        for batch in batches:
            values = list(zip(*[batch.column(c).to_pylist() for c in columns]))
            emitted = []
            for key, a, b in runs(batch, place):
                if key != now:
                    if now is not None:
                        yield last_row(now, start, state)
                    now, start = key, batch.column(_START)[a].as_py()
                    state = None if start is None else pickle.loads(start)
                for i in range(a, b):
                    state, out = step(state, *values[i])
                    emitted.append(out)
            columns_out = [batch.column(f.name).cast(arrow.field(f.name).type) for f in own]
            columns_out += [pa.array(emitted, arrow[-2].type), pa.nulls(len(batch), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns_out, schema=arrow)
        if now is not None:
            yield last_row(now, start, state)

    return df.repartition(*place).sortWithinPartitions(*place, order).mapInArrow(fold, schema)


def fold(df: DataFrame, keys: list[str], order: str, step: Step, columns: list[str], emits: str,
         rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``df`` with one more column, ``emits`` (such as ``"kept boolean"``): what ``step`` returned for each row.

    ``step`` gets the values of ``columns``.  Rows of a key are taken in ``order``, an integer column without nulls or
    equal values within a key.  A null key is a key of its own.
    """
    ship_package(df.sparkSession)
    name = StructType.fromDDL(emits).fields[0].name
    largest = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    no_state = F.lit(None).cast("binary")
    if largest <= rows_per_chunk:
        rows = df.withColumn(_CHUNK, F.lit(0).cast("bigint")).withColumn(_START, no_state)
        return _fold_sorted(rows, keys, order, step, columns, emits).where(F.col(_END).isNull()).select(*df.columns, name)

    key = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])
    chunk = running.chunk_column(df, F.col(order).cast("bigint"), rows_per_chunk, key)
    rows = stored(df.withColumn(_CHUNK, chunk), "fold")
    at = F.struct(key.alias("k"), F.col(_CHUNK).alias("c"))
    rounds = [stored(_fold_sorted(rows.withColumn(_START, no_state), keys, order, step, columns, emits), "fold")]

    def ends(n: int) -> DataFrame:
        done = rounds[n].where(F.col(_END).isNotNull())
        return done.select(at.alias("at"), F.lit(n).alias("round"), F.col(_START).alias("start"), F.col(_END).alias("end"))

    state = ends(0)
    while True:
        before = F.lag("end").over(Window.partitionBy("at.k").orderBy("at.c"))
        wrong = state.withColumn("due", before).where(~F.col("due").eqNullSafe(F.col("start"))).select("at", "due")
        wrong = stored(wrong, "fold")
        if wrong.isEmpty():
            break
        again = rows.withColumn("__at", at).join(wrong, F.col("__at") == F.col("at")).withColumn(_START, F.col("due"))
        again = again.select(*rows.columns, _START)
        rounds.append(stored(_fold_sorted(again, keys, order, step, columns, emits), "fold"))
        state = stored(state.join(wrong, "at", "left_anti").unionByName(ends(len(rounds) - 1)), "fold")
    folded = [r.where(F.col(_END).isNull()).withColumn("__at", F.struct(at.alias("at"), F.lit(n).alias("round")))
              for n, r in enumerate(rounds)]
    latest = state.select(F.struct("at", "round").alias("__at"))
    return reduce(DataFrame.unionByName, folded).join(latest, "__at", "left_semi").select(*df.columns, name)


def triggered_windows(df: DataFrame, keys: list[str], order: str, trigger: Step, columns: list[str], aggs: list,
                      rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One window after another per key, each ended by the row at which ``trigger`` fires.

    ``trigger(state, *values)`` returns its new state and whether it fires; it starts from ``None`` again in the next
    window.  Returns the keys, ``window_no`` (from 0) and the aggregates of each finished window.
    """
    def step(state: Any, *values: Any) -> tuple[Any, bool]:
        state, fires = trigger(state, *values)
        return (None if fires else state), fires

    fired = stored(fold(df, keys, order, step, columns, "__fires boolean", rows_per_chunk), "triggers")
    earlier = running.run_sum("window_no", F.col("__fires").cast("bigint"), inclusive=False)
    numbered = running.running(fired, keys, order, [earlier]).withColumn("window_no", F.coalesce("window_no", F.lit(0).cast("bigint")))
    return numbered.groupBy(*keys, "window_no").agg(F.max("__fires").alias("__done"), *aggs).where("__done").drop("__done")
