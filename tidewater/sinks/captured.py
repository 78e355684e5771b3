"""Tables of a captured database, each written with its own columns, which the rows themselves name."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_types(rows: DataFrame) -> dict[str, str]:
    """For each ``table_name``, the columns and types that hold all its ``row_json``.

    A column takes the narrowest type that fits all its values, and text where none does or where all are null.
    """
    kinds = rows.groupBy("table_name").agg(F.expr("schema_of_variant_agg(parse_json(row_json))").alias("kind"))
    found = {r["table_name"]: r["kind"] for r in kinds.collect()}
    return {name: _declared(kind) for name, kind in found.items()}


_TYPES = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}


def _declared(kind: str) -> str:
    """The type as a table can have it; names in backquotes stay as they are."""
    pieces = re.split(r"(`(?:[^`]|``)*`)", kind)
    pieces[::2] = [re.sub(r"(^|: |ARRAY<)(OBJECT|VARIANT|VOID)\b", lambda m: m[1] + _TYPES[m[2]], p) for p in pieces[::2]]
    return "".join(pieces)


def write_tables(rows: DataFrame, root: str) -> dict[str, str]:
    """Write the rows (table_name, row_json) of each table to a Parquet table of its own under ``root``; give their paths.

    Each table is read from ``rows`` by its name, so these should be stored partitioned by it.
    """
    paths = {}
    for name, kind in row_types(rows).items():
        paths[name] = f"{root}/{quote(name, safe='')}"
        own = rows.where(F.col("table_name") == name).select(F.from_json("row_json", kind).alias("r"))
        own.select("r.*").write.parquet(paths[name])
    return paths
