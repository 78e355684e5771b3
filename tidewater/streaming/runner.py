"""Running a streaming query over everything available, restartably.

Jobs started with ``trigger(availableNow=True)`` process all input present at start in
micro-batches bounded by the source's rate limits, then stop.  Their progress (source
offsets, operator state, sink commits) lives in the checkpoint folder, so running the
same job again with the same checkpoint resumes where it stopped: nothing is lost and,
with an idempotent or transactional sink, nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTED_WITHOUT_TASKS = "spark.sql.sources.parallelPartitionDiscovery.threshold"


@contextmanager
def few_listing_tasks(spark: SparkSession, most: int = 32, without: int = 1000) -> Iterator[None]:
    """Meanwhile, up to ``without`` files given by name are looked up without tasks, more by ``most`` tasks at once.

    A stream of files looks up those of each micro-batch, by default in a task for every file.  What tasks report
    of each file to the driver takes longer to send than the file takes to look up.
    """
    before = {key: spark.conf.get(key, None) for key in (LISTING_TASKS, LISTED_WITHOUT_TASKS)}
    spark.conf.set(LISTING_TASKS, min(most, int(before[LISTING_TASKS] or most)))
    spark.conf.set(LISTED_WITHOUT_TASKS, max(without, int(before[LISTED_WITHOUT_TASKS] or without)))
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Start ``writer`` with the checkpoint, process all available input, wait for the end."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
        if finished is False:
            raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def to_files(
    stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partition_by: list[str] | None = None, mode: str = "append"
) -> None:
    """Append a stream to a file table; Spark's file sink commits each batch exactly once.

    The file sink takes no updates: with ``mode="update"`` each micro-batch is written with its ``batch_id`` instead.
    """
    if mode == "update":
        # An empty part, so that the table can be read before anything has arrived.
        overwrite_batch(stream.sparkSession.createDataFrame([], stream.schema), path, -1, fmt)
        return each_batch(stream, lambda batch, batch_id: overwrite_batch(batch, path, batch_id, fmt), checkpoint, mode)
    writer = stream.writeStream.format(fmt).outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with few_listing_tasks(stream.sparkSession):
        run_available(writer, checkpoint)


def each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Run ``fn(batch, batch_id)`` per micro-batch; ``fn`` must be idempotent per batch id."""
    with few_listing_tasks(stream.sparkSession):
        run_available(stream.writeStream.outputMode(mode).foreachBatch(fn), checkpoint)


def overwrite_batch(batch: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``path/batch_id=N``, replacing an earlier attempt of it.

    Replaying a batch after a failure rewrites the same folder, so the table holds each
    batch once: the idempotent half of exactly-once delivery.
    """
    batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
