"""Per-sensor running aggregates over a stream, one output row per reading.

Spark's streaming aggregation emits one row per key and micro-batch, but a running
aggregate must emit one row per reading.  A stateful processor per key keeps the
running state (first ts, vc sum, max, min and the held arg-max reading) and, in each
micro-batch, sorts the key's new readings by ``seq`` and computes their running values
with vectorized numpy scans.  The state is checkpointed, so a restarted query resumes
with the totals it had.  Across micro-batches arrival order rules: the stream equals
the batch result when ``seq`` rises per key from one micro-batch to the next.

Within one micro-batch a key's readings are processed by one task, in order, as keyed
state requires; the micro-batch size (files or offsets per trigger) bounds that work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.session import ship_package

OUTPUT = (
    "seq bigint, id string, ts bigint, own_ts bigint, vc bigint, vc_sum bigint, vc_max bigint, vc_min bigint, "
    "held_seq bigint, held_ts bigint, held_vc bigint"
)
STATE = (
    "first_ts bigint, first_seq bigint, first_vc bigint, total bigint, top bigint, bottom bigint, "
    "held_seq bigint, held_ts bigint, held_vc bigint"
)


def _nullable(values: np.ndarray, known: np.ndarray) -> pd.Series:
    return pd.Series(pd.array(np.where(known, values, 0), dtype="Int64")).mask(~known)


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    parts = list(batches)
    if not parts:
        return
    rows = pd.concat([p for p in parts if len(p)]) if any(len(p) for p in parts) else parts[0]
    if rows.empty:
        return
    rows = rows.sort_values("seq", kind="stable").reset_index(drop=True)
    seq, ts, vc = (rows[c].to_numpy(dtype="int64") for c in ("seq", "ts", "vc"))
    has_ts, has = (rows[c].to_numpy(dtype=bool) for c in ("has_ts", "has_vc"))

    if state.exists:
        first_ts, first_seq, first_vc, total, top, bottom, held_seq, held_ts, held_vc = state.get
    else:
        first_ts, first_seq, first_vc = int(ts[0]) if has_ts[0] else None, int(seq[0]), int(vc[0]) if has[0] else None
        total = top = bottom = held_seq = held_ts = held_vc = None

    # Integers throughout: sums and times above 2^53 stay exact.  Where nothing was seen yet, values are masked.
    csum = np.cumsum(np.where(has, vc, 0)) + (total or 0)
    seen = np.concatenate([[total is not None], (np.cumsum(has) > 0) | (total is not None)])
    low, high = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    run_max = np.maximum.accumulate(np.append(low if top is None else top, np.where(has, vc, low)))
    run_min = np.minimum.accumulate(np.append(high if bottom is None else bottom, np.where(has, vc, high)))

    # The held reading changes only where the running maximum strictly rises.
    rises = has & (~seen[:-1] | (vc > run_max[:-1]))
    seen, run_max, run_min = seen[1:], run_max[1:], run_min[1:]
    idx = np.maximum.accumulate(np.where(rises, np.arange(len(vc)), -1))
    from_batch = idx >= 0
    pick = np.clip(idx, 0, None)
    old_seq, old_ts, old_vc = (first_seq, first_ts, first_vc) if held_seq is None else (held_seq, held_ts, held_vc)
    h_seq = np.where(from_batch, seq[pick], old_seq)
    h_ts = _nullable(np.where(from_batch, ts[pick], old_ts or 0), np.where(from_batch, has_ts[pick], old_ts is not None))
    h_vc = _nullable(np.where(from_batch, vc[pick], old_vc or 0), np.where(from_batch, has[pick], old_vc is not None))

    out = pd.DataFrame(
        {
            "seq": seq,
            "id": key[0],
            "ts": pd.array([first_ts] * len(seq), dtype="Int64"),
            "own_ts": _nullable(ts, has_ts),
            "vc": _nullable(vc, has),
            "vc_sum": _nullable(csum, seen),
            "vc_max": _nullable(run_max, seen),
            "vc_min": _nullable(run_min, seen),
            "held_seq": h_seq,
            "held_ts": h_ts,
            "held_vc": h_vc,
        }
    )
    any_held = bool(from_batch[-1]) or held_seq is not None
    latest = [int(v[-1]) if seen[-1] else None for v in (csum, run_max, run_min)]
    held = [None if pd.isna(v) else int(v) for v in (h_seq[-1], h_ts.iloc[-1], h_vc.iloc[-1])] if any_held else [None] * 3
    state.update((first_ts, first_seq, first_vc, *latest, *held))
    yield out


def running_readings(readings: DataFrame, key: str = "id") -> DataFrame:
    """Running values per reading of a streaming readings frame (batch input: use the
    chunked operators of :mod:`tidewater.plans.windows`).

    Output: ``seq``, ``id``, ``ts`` (the key's first ts), ``own_ts``, ``vc``, and the
    running ``vc_sum``, ``vc_max``, ``vc_min`` and held reading ``held_*`` (largest vc so
    far, earliest on ties; the first reading while every vc is null).
    """
    ship_package(readings.sparkSession)
    # pandas turns integers with nulls into floats, so nulls travel as flags.
    known = [c for n in ("ts", "vc") for c in (F.coalesce(F.col(n), F.lit(0)).alias(n), F.col(n).isNotNull().alias(f"has_{n}"))]
    return readings.select("seq", key, *known).groupBy(key).applyInPandasWithState(
        _advance,
        outputStructType=OUTPUT,
        stateStructType=STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
