"""Text files landed in a folder, read as lines (batch) or as an unbounded stream.

Layout: ``<landing>/<delivery>/<file path>``.  Each delivery (a gateway upload, a retry)
is a folder of its own, so a file delivered twice appears once per delivery with the
same ``file_name``: the path relative to its delivery folder.  The file's modification
time is when it landed.

Lines end at ``\\n`` and keep every other byte: a byte-order mark at the start of a file,
carriage returns and empty lines.  Small files are read whole and cut by Spark, without a
shuffle.  Larger ones are read in blocks by several tasks; the numbers of a block's lines follow
from how many lines the blocks before it hold.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.streaming import runner

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"

#: Files of more bytes than this are read in blocks.
WHOLE_UP_TO = 64 << 20
BYTE_ORDER_MARK = "\ufeff"


def _located(landing: str) -> list[Column]:
    """``file_name`` and ``landed_at`` of the file that a row comes from."""
    path = F.regexp_replace(F.col("_metadata.file_path"), _SCHEME, "")
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    root_path = re.sub(_SCHEME, "", landing.rstrip("/"))
    if not root_path.startswith("/"):
        root_path = os.path.abspath(root_path)
    relative = F.substring(path, len(root_path) + 2, 1 << 30)
    return [F.regexp_replace(relative, r"^[^/]+/", "").alias("file_name"), F.col("_metadata.file_modification_time").alias("landed_at")]


def landed_files(
    spark: SparkSession, landing: str, stream: bool = False, max_files_per_trigger: int | None = None,
    paths: list[str] | None = None, up_to: int | None = None,
) -> DataFrame:
    """One row per landed file (of at most ``up_to`` bytes): ``file_name``, ``landed_at`` and the whole ``content``."""
    reader = (spark.readStream if stream else spark.read).format("text").schema("value string").option("wholetext", True)
    reader = reader.option("recursiveFileLookup", True)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(paths or f"{landing.rstrip('/')}/*")
    if up_to is not None:
        raw = raw.where(F.col("_metadata.file_size") <= up_to)
    return raw.select(*_located(landing), F.col("value").alias("content"))


def split_lines(files: DataFrame) -> DataFrame:
    """File rows to line rows: ``file_name``, ``line_no`` (from 1), ``landed_at``, ``value``.

    The text after the last ``\\n`` is a line only if not empty.
    """
    parts = F.split(F.col("content"), "\n", -1)
    lines = F.when(F.endswith(F.col("content"), F.lit("\n")), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    lines = F.when(F.col("content") == "", F.array().cast("array<string>")).otherwise(lines)
    return files.select(
        "file_name",
        "landed_at",
        F.posexplode(lines).alias("pos", "value"),
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "landed_at", "value")


def lines_of_large_files(spark: SparkSession, landing: str, above: int, paths: list[str] | None = None) -> DataFrame:
    """The same line rows for files of more than ``above`` bytes, each read by as many tasks as it has blocks."""
    reader = spark.read.format("text").schema("value string").option("lineSep", "\n").option("recursiveFileLookup", True)
    raw = reader.load(paths or f"{landing.rstrip('/')}/*").where(F.col("_metadata.file_size") > above)
    rows = raw.select(
        *_located(landing), F.struct("_metadata.file_path", F.col("_metadata.file_block_start").alias("start")).alias("block"),
        F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("nth"), "value")
    blocks = rows.groupBy("block").agg(
        F.min("nth").alias("first"), F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("value") + 1).alias("bytes"), F.max("size").alias("size"))
    of_file = Window.partitionBy("block.file_path")
    earlier = F.sum("n").over(of_file.orderBy("block.start").rowsBetween(Window.unboundedPreceding, -1))
    # The reader drops a byte-order mark, which takes three bytes; a missing last line end takes one away.
    marked = F.max("size").over(of_file) - F.sum("bytes").over(of_file) >= 2
    blocks = blocks.select("block", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"), marked.alias("marked"))
    number = (F.col("nth") + F.col("shift")).cast("int")
    value = F.when(F.col("marked") & (number == 1), F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value"))
    return rows.join(blocks, "block").select("file_name", number.alias("line_no"), "landed_at", value.alias("value"))


def read_landed_lines(spark: SparkSession, landing: str, whole_up_to: int = WHOLE_UP_TO) -> DataFrame:
    """Landed lines with their file, line number and landing time."""
    small = split_lines(landed_files(spark, landing, up_to=whole_up_to))
    return small.unionByName(lines_of_large_files(spark, landing, whole_up_to))


def stream_landed_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a stream; files are read whole, so each must be well below Spark's limit of 2 GiB for a row."""
    return split_lines(landed_files(spark, landing, True, max_files_per_trigger))


def each_landed(
    spark: SparkSession, landing: str, fn: Callable[[DataFrame, int], None], checkpoint: str, files_per_trigger: int,
    whole_up_to: int = WHOLE_UP_TO,
) -> None:
    """Run ``fn(lines, batch_id)`` on the files that have landed since the last run, some at a time, whatever their size.

    The stream itself only names the files; ``fn`` must be idempotent per batch id.
    """
    names = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary").option("recursiveFileLookup", True).option(
        "maxFilesPerTrigger", files_per_trigger).load(f"{landing.rstrip('/')}/*").select("path", "length")

    def read(batch: DataFrame, batch_id: int) -> None:
        small, large = [], []
        for path, length in batch.collect():  # no more than files per trigger
            # Signs that could stand for several paths are taken as they are.
            (small if length <= whole_up_to else large).append(re.sub(r"([\\*?\[\]{}])", r"\\\1", path))
        parts = [split_lines(landed_files(spark, landing, paths=small))] if small else []
        parts += [lines_of_large_files(spark, landing, whole_up_to, large)] if large else []
        if parts:
            fn(reduce(DataFrame.unionByName, parts), batch_id)

    runner.each_batch(names, read, checkpoint)
