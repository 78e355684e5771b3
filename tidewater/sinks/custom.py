"""Delivery to a user-supplied writer with per-task ``open``, per-row ``process`` and ``close``.

The writer follows Spark's ``ForeachWriter`` protocol: ``open(partition_id, epoch_id)``
returns whether to process the task's rows, ``process(row)`` is called per row, and
``close(error)`` once at the end, also after a failure.  On a stream the protocol runs
per micro-batch (``epoch_id`` is the batch id); on a batch frame it runs once per
partition with ``epoch_id`` 0.  Rows reach Python one at a time here by design: the
writer is user code.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row

from tidewater.session import ship_package


class FolderWriter:
    """Example writer: each task writes JSON lines to its own file under a shared folder.

    The folder must be mounted on every worker (a ``file:`` URI or a plain path).  The driver leaves a mark in it, and a
    worker that doesn't find the mark fails instead of writing where nobody reads.
    """

    def __init__(self, folder: str):
        self.folder = re.sub(r"^file:(//)?", "", folder)
        if "://" in self.folder:
            raise ValueError(f"not a mounted folder: {folder}")
        self.mark = os.path.join(self.folder, "_shared")
        self.handle = None

    def share(self) -> FolderWriter:
        """Create the folder and its mark; to be called on the driver."""
        os.makedirs(self.folder, exist_ok=True)
        open(self.mark, "w").close()
        return self

    def open(self, partition_id: int, epoch_id: int) -> bool:
        if not os.path.exists(self.mark):
            raise RuntimeError(f"{self.folder} is not shared with this worker")
        self.task = partition_id
        self.path = os.path.join(self.folder, f"part-{epoch_id:06d}-{partition_id:06d}.jsonl")
        self.handle = open(self.path, "w", encoding="utf-8")
        return True

    def process(self, row: Row) -> None:
        record = row.asDict()
        record["task"] = self.task
        self.handle.write(json.dumps(record, default=str, ensure_ascii=False) + "\n")

    def close(self, error: BaseException | None) -> None:
        if self.handle is not None:
            self.handle.close()


def deliver(df: DataFrame, writer_factory: Callable[[], object]) -> None:
    """Hand every row of a batch frame to a fresh writer per task."""
    ship_package(df.sparkSession)

    def per_task(rows: Iterator[Row]) -> None:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        writer = writer_factory()
        error = None
        try:
            if writer.open(ctx.partitionId() if ctx else 0, 0):
                for row in rows:
                    writer.process(row)
        except BaseException as exc:
            error = exc
            raise
        finally:
            writer.close(error)

    df.foreachPartition(per_task)
