"""The same user-written folds over a stream: each key's state is kept from one micro-batch to the next.

The result equals :func:`tidewater.operators.folds.fold` when each key's rows arrive in order from
one micro-batch to the next.  A key's rows of one micro-batch are folded by one task, in pieces.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tidewater.operators.folds import Step
from tidewater.session import ship_package


def fold_stream(df: DataFrame, keys: list[str], order: str, step: Step, columns: list[str], emits: str) -> DataFrame:
    """The rows of a stream with one more column, ``emits``: what ``step`` returned for each row."""
    ship_package(df.sparkSession)
    name = StructType.fromDDL(emits).fields[0].name

    def advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values("__at", kind="stable")
        held = pickle.loads(state.get[0]) if state.exists else None
        emitted = []
        # Rows travel as one struct column each, which keeps integers whole next to nulls.
        for row in rows["__row"]:
            held, out = step(held, *[row[c] for c in columns])
            emitted.append(out)
        state.update((pickle.dumps(held),))
        yield pd.DataFrame({"__row": rows["__row"], name: emitted})

    packed = df.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.col(order).alias("__at"), F.struct("*").alias("__row"))
    out = packed.groupBy(*[f"__k{i}" for i in range(len(keys))]).applyInPandasWithState(
        advance,
        outputStructType=StructType([packed.schema["__row"]] + StructType.fromDDL(emits).fields),
        stateStructType="held binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return out.select("__row.*", name)
