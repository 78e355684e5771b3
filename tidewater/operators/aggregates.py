"""Grouped aggregates written by the user as ``add``, ``merge`` and ``result``.

Tasks first add their own rows to one state per key, so the shuffle carries states and not
rows, and a key with very many rows is added up by all tasks.  Then the states of each key are
merged one after another, in the order in which the sort hands them over.  Neither step holds
all rows of a key, and the result is the same for any partitioning as long as ``merge`` is
associative and commutative.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.functions.batches import groups, runs
from tidewater.session import ship_package

#: Keys whose states a task holds before it hands them on.
KEYS_HELD = 20_000


class Aggregate(ABC):
    """An aggregate; its states may be any values that can be pickled."""

    @abstractmethod
    def add(self, state: Any, rows: pa.RecordBatch) -> Any:
        """The state (``None`` at first, never afterwards) with some more rows of the key."""

    @abstractmethod
    def merge(self, state: Any, other: Any) -> Any:
        """One state for the rows of two."""

    @abstractmethod
    def result(self, state: Any) -> tuple:
        """The values of the result columns."""


def aggregate(df: DataFrame, keys: list[str], columns: list[str], of: Aggregate, result: str,
              keys_held: int = KEYS_HELD) -> DataFrame:
    """One row per key (a null is a key value of its own) with the ``result`` columns of an aggregate of ``columns``."""
    ship_package(df.sparkSession)
    key_type = StructType([df.schema[k] for k in keys])
    state_type = StructType(key_type.fields[:]).add("__state", "binary")
    out_type = StructType(key_type.fields + StructType.fromDDL(result).fields)

    def table(schema: StructType, rows: list[tuple]) -> pa.RecordBatch:
        arrow = to_arrow_schema(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, Any] = {}
        for batch in batches:
            for key, rows in groups(batch, keys):
                held[key] = of.add(held.get(key), rows)
            if len(held) > keys_held:
                yield table(state_type, [(*k, pickle.dumps(s)) for k, s in held.items()])
                held = {}
        if held:
            yield table(state_type, [(*k, pickle.dumps(s)) for k, s in held.items()])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, done = None, None, []
        for batch in batches:
            states = batch.column("__state")
            for key, a, b in runs(batch, keys):
                if last is not None and key != last:
                    done.append((*last, *of.result(state)))
                    state = None
                for i in range(a, b):
                    other = pickle.loads(states[i].as_py())
                    state = other if state is None else of.merge(state, other)
                last = key
            if done:
                yield table(out_type, done)
                done = []
        if last is not None:
            yield table(out_type, [(*last, *of.result(state))])

    states = df.select(*keys, *[c for c in columns if c not in keys]).mapInArrow(add, state_type)
    return states.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, out_type)


class Levels(Aggregate):
    """How many values a column has, and the smallest one that each percentage of them doesn't exceed.

    Exact: the state counts each distinct value, so it grows with those and not with the rows.
    """

    def __init__(self, column: str, percentages: list[int]):
        self.column, self.percentages = column, percentages

    def add(self, state, rows):
        values = rows.column(self.column).drop_null()
        return self.merge(state, np.unique(values.to_numpy(zero_copy_only=False), return_counts=True))

    def merge(self, state, other):
        if state is None:
            return other
        values, place = np.unique(np.concatenate([state[0], other[0]]), return_inverse=True)
        counts = np.zeros(len(values), np.int64)
        np.add.at(counts, place, np.concatenate([state[1], other[1]]))
        return values, counts

    def result(self, state):
        values, upto = state[0], np.cumsum(state[1])
        if not len(values):
            return 0, *[None] * len(self.percentages)
        total = int(upto[-1])
        # The first value whose share is large enough, in whole numbers.
        return total, *[values[np.searchsorted(upto, -(-p * total // 100))].item() for p in self.percentages]
