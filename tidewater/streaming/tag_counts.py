"""Live counts over the values that a table's rows carry, corrected as its changes arrive.

Spark's streaming aggregation keeps in the checkpoint what each row carried last, by the place in the log
of the change that said so; a replayed or older change alters nothing.  What the rows changed by a micro-batch
carry now is stored with it.  What a row begins and ceases to carry are the differences from its last micro-batch,
found when the result is read; the counts are the sums of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.streaming import runner


def log_place() -> Column:
    """The place of a changelog row as text that sorts in log order, snapshot rows first."""
    pad = lambda name: F.lpad(F.col(name).cast("string"), 20, "0")
    return F.when(F.col("file").isNull(), "").otherwise(F.concat_ws("/", "file", pad("pos"), pad("row"), F.col("step").cast("string")))


def carried_changes(log: DataFrame, key: str, values: Column, folder: str) -> DataFrame:
    """``value`` and ``change`` (1 or -1) for each value that a row of a changelog stream begins or ceases to carry.

    ``values`` are the distinct values in a changelog row's image.  Reads all of the stream that has arrived;
    started again with the same ``folder``, it goes on from there.
    """
    none = F.array().cast("array<string>")
    carried = F.coalesce(F.when(F.col("row_kind").isin("+I", "+U"), values), none)
    # Of changes at the same place, the one of the earliest micro-batch holds.
    placed = log.select(key, carried.alias("carried"), log_place().alias("at"), (-F.unix_micros(F.current_timestamp())).alias("age"))
    rows = placed.groupBy(key).agg(F.max_by("carried", F.struct("at", "age")).alias("carried"))
    runner.to_files(rows, f"{folder}/carried", f"{folder}/carried_checkpoint", mode="update")

    stored = log.sparkSession.read.schema(rows.schema.add("batch_id", "long")).parquet(f"{folder}/carried")
    before = F.coalesce(F.lag("carried").over(Window.partitionBy(key).orderBy("batch_id")), none)

    def change(values: Column, by: int) -> Column:
        return F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(by).cast("bigint").alias("change")))

    steps = stored.select("carried", before.alias("before"))
    return steps.select(F.inline(F.concat(
        change(F.array_except("carried", "before"), 1), change(F.array_except("before", "carried"), -1))))
