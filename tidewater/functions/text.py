"""Text expressions: space tokenizing and UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of a line split on the single space character.

    Leading and inner runs of spaces give empty tokens, trailing spaces give none, an
    empty line gives one empty token and a line of spaces only gives none.  There is no
    case folding or Unicode normalization; tabs and punctuation stay inside tokens.
    """
    trimmed = F.rtrim(line)  # Spark's rtrim strips the space character only
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def utf8_text(raw: Column) -> Column:
    """Binary as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    # The cast keeps the raw bytes; make_valid_utf8 replaces each invalid sequence.
    return F.make_valid_utf8(raw.cast("string"))
