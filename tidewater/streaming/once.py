"""Topic records without those fetched before, over any number of restarts.

A record is known by its topic, partition and offset.  Offsets have no gaps, so what was seen is
kept as one bit per offset, in blocks: a block that is full takes a few bytes of state.  Blocks are
also what the work is split by, so a partition that holds most records is spread over tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.session import ship_package

RECORD = "topic string, partition int, offset bigint, key binary, value binary"
BLOCK = 1 << 16


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    first = key[2] * BLOCK
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)).astype(bool)
    else:
        seen = np.zeros(BLOCK, bool)
    for batch in batches:
        at = batch["offset"].to_numpy(dtype="int64") - first
        fresh = ~seen[at] & ~pd.Series(at).duplicated().to_numpy()
        seen[at] = True
        yield batch.loc[fresh, ["topic", "partition", "offset", "key", "value"]]
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def new_records(records: DataFrame) -> DataFrame:
    """Each record of a stream once: topic, partition, offset, key and value."""
    ship_package(records.sparkSession)
    blocks = records.select("topic", "partition", "offset", "key", "value", F.floor(F.col("offset") / BLOCK).alias("block"))
    return blocks.groupBy("topic", "partition", "block").applyInPandasWithState(
        _advance, outputStructType=RECORD, stateStructType="seen binary", outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout)
