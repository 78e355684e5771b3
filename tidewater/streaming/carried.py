"""Batch operators over an endless stream: each micro-batch is computed next to a few rows that stand for all before it.

Keyed state holds a key's rows of a micro-batch in one task.  Here a micro-batch is an ordinary frame, so the operators
that split a hot key over many tasks serve streams too.  What is carried on is a small table, written once for each
micro-batch beside its results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidewater.streaming import runner


def run_carried(
    stream: DataFrame, compute: Callable[[DataFrame], DataFrame], carry: Callable[[DataFrame], DataFrame], mark: str, folder: str
) -> DataFrame:
    """Results of ``compute`` for all rows of a stream so far; started again with the same ``folder``, it goes on.

    ``compute`` and ``carry`` get a micro-batch together with the rows carried so far, which have ``mark`` set to true.
    ``compute`` gives results for the others; ``carry`` gives the rows, with the stream's columns, that stand for all.
    Both may run again for the same micro-batch and then replace its results.
    """
    spark, columns = stream.sparkSession, stream.schema
    out, kept = f"{folder}/out", f"{folder}/carried"

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.selectExpr("*", f"false AS {mark}")
        if batch_id:
            before = spark.read.schema(columns).parquet(f"{kept}/batch_id={batch_id - 1}")
            rows = rows.unionByName(before.selectExpr("*", f"true AS {mark}"))
        runner.overwrite_batch(compute(rows), out, batch_id)
        runner.overwrite_batch(carry(rows).select(*columns.names), kept, batch_id)

    runner.each_batch(stream, each, f"{folder}/checkpoint")
    return spark.read.parquet(out).drop("batch_id")
