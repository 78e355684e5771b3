"""Stateless row transforms: projection, filters, one-to-many maps, routing and splits.

They are plain Column expressions, so the same function serves batch and streaming
input and runs inside whole-stage generated code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import ship_package


def project(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """One row out per row in: the given columns or expressions."""
    return df.select(*exprs)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which the predicate is true (a null predicate drops the row)."""
    return df.where(predicate)


def filter_by_id(df: DataFrame, sensor_id: str, column: str = "id") -> DataFrame:
    """Rows whose id equals ``sensor_id`` exactly; case, spaces and marks all matter."""
    return df.where(F.col(column) == F.lit(sensor_id))


def flat_map(df: DataFrame, keep: list[str], outputs: Column, pos: str = "pos", value: str = "value") -> DataFrame:
    """Zero or more rows per row: ``outputs`` is an array expression, one output per element.

    Each output row carries the ``keep`` columns, the element's position and its value.
    """
    return df.select(*keep, F.posexplode(outputs).alias(pos, value))


def sensor_flat_map_outputs(id_col: str = "id", vc_col: str = "vc") -> Column:
    """Outputs per reading: ``s1`` gives its vc, ``s2`` its vc and 33, other ids nothing."""
    vc = F.col(vc_col)
    return (
        F.when(F.col(id_col) == "s1", F.array(vc))
        .when(F.col(id_col) == "s2", F.array(vc, F.lit(33)))
        .otherwise(F.array().cast("array<int>"))
    )


def route(df: DataFrame, routes: list[tuple[str, Column]], default: str = "main", name: str = "route") -> DataFrame:
    """Tag each row with the first route whose predicate holds, else ``default``.

    One pass over the input; write with ``partitionBy(name)`` to give each route its own
    folder.
    """
    tag = F.lit(default)
    for label, cond in reversed(routes):
        tag = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(tag)
    return df.withColumn(name, tag)


def split_by_predicates(df: DataFrame, branches: list[tuple[str, Column]], name: str = "branch") -> DataFrame:
    """Independent predicates: one output row per (row, branch whose predicate holds).

    A row can reach several branches or none.  The branches are produced in one pass
    (an ``explode`` of the matching labels) instead of one scan per branch.
    """
    labels = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(label)) for label, c in branches])
    return df.withColumn(name, F.explode(F.filter(labels, lambda x: x.isNotNull())))


def parity_branches(vc: Column) -> list[tuple[str, Column]]:
    """Even when ``vc % 2 == 0`` and odd when ``vc % 2 == 1``; the remainder keeps vc's sign,
    so negative odd values reach neither branch."""
    return [("even", vc % 2 == 0), ("odd", vc % 2 == 1)]


class TaskResource:
    """A per-task resource: ``open`` before the first row, ``close`` after the last.

    Subclass and override; ``task`` is the index of the task (its partition).
    """

    def open(self, task: int) -> None:
        self.task = task

    def close(self, failed: bool) -> None:
        pass


def map_with_resource(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, TaskResource], pd.DataFrame],
    schema: str,
    resource_factory: Callable[[], TaskResource] = TaskResource,
) -> DataFrame:
    """Map Arrow batches with a resource opened once per task and closed once, also on failure.

    ``fn`` gets each pandas batch and the open resource; ``resource.task`` is the task
    index.  On a stream the task (and its resource) is per micro-batch.
    """

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        resource = resource_factory()
        resource.open(ctx.partitionId() if ctx else 0)
        failed = True
        try:
            for batch in batches:
                yield fn(batch, resource)
            failed = False
        finally:
            resource.close(failed)

    ship_package(df.sparkSession)
    return df.mapInPandas(per_task, schema)


def plus_one(batch: pd.DataFrame, resource: TaskResource) -> pd.DataFrame:
    """``value = vc + 1`` as a nullable 64-bit integer, with the task index."""
    value = batch["vc"].astype("Int64") + 1
    return pd.DataFrame({"seq": batch["seq"], "value": value, "task": resource.task}).astype({"task": "int32"})
