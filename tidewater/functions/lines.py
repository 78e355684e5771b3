"""Parsing of ``id,ts,vc`` sensor lines into typed readings, as Column expressions.

A line is split on commas with no trimming and no quoting.  It is valid when it has at
least three fields (later fields are ignored), the second field is an optional sign
followed by ASCII digits that fits a signed 64-bit integer (``ts``), and the third is the
same for a signed 32-bit integer (``vc``).  ``' 12'``, ``'+12'`` with a trailing carriage
return, ``'12.0'`` and ``'2147483648'`` (as ``vc``) are therefore invalid.  The id is the
first field exactly as written, so it may be empty or carry a byte-order mark.

Everything stays inside Spark's generated code: no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then ASCII digits to the very end of the field.  ``\z`` is used
# rather than ``$`` because Java's ``$`` also matches before a trailing line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

REASON_FIELDS = "fields"
REASON_TS = "ts"
REASON_VC = "vc"


def line_fields(value: Column) -> Column:
    """All comma-separated fields of a line, trailing empty fields kept."""
    return F.split(value, ",", -1)


def _integer(field: Column, type_name: str) -> Column:
    """The field as an integer of the given type, or null when it is not strict integer text."""
    return F.when(field.rlike(INTEGER_TEXT), field.try_cast(type_name))


def reading_columns(value: Column) -> dict[str, Column]:
    """``id``, ``ts``, ``vc`` and the rejection ``reason`` (null for a valid line)."""
    fields = line_fields(value)
    n = F.size(fields)
    ts_text = F.get(fields, 1)
    vc_text = F.get(fields, 2)
    ts = _integer(ts_text, "bigint")
    vc = _integer(vc_text, "int")
    reason = (
        F.when(n < 3, F.lit(REASON_FIELDS))
        .when(ts.isNull(), F.lit(REASON_TS))
        .when(vc.isNull(), F.lit(REASON_VC))
    )
    return {"id": F.get(fields, 0), "ts": ts, "vc": vc, "reason": reason}
