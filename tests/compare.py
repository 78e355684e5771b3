"""Helpers that compare a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = [
    "sensor_readings",
    "sensor_lines",
    "word_lines",
    "topic_records",
    "cdc_envelopes",
    "tag_snapshot",
    "ws_rows",
    "sensor_marks",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable, hashable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def json_rows(rows: list[tuple], json_cols: list[int]) -> list[tuple]:
    """Rows with the given columns parsed as JSON (key order and spacing ignored)."""

    def canon(x):
        return None if x is None else json.dumps(json.loads(x), sort_keys=True)

    out = [tuple(canon(v) if i in json_cols else v for i, v in enumerate(r)) for r in rows]
    return sorted(out, key=repr)
