"""Secrets in texts: known forms by pattern, unknown ones by tests of randomness.

Every run of at least 16 letters, digits and ``+/_-`` is a candidate, with the ``=`` that pad its end; in
``NAME=value`` the value is one by itself.  Its encoding is inferred as the likeliest one, which is the smallest alphabet
with all of its characters, and three tests ask whether it could be
uniformly random in that alphabet: chi-squared over the symbols, a runs test about the median
and the serial correlation of neighbours.  A candidate that passes them has an e-value: its
likelihood as random symbols over its likelihood as words, numbers and names, which grows with its
length.  The others have none.  Over all candidates of the corpus, those without evidence included, the
e-Benjamini-Hochberg rule then keeps as many as hold the share of false discoveries under ``fdr``.

Null and empty texts have no spans; repeated rows get equal spans.  Positions are code points, ends
exclusive.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.llm.tables import documents, prepare
from tidewater.session import work_dir

_ASSIGN = re.compile(
    r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"
    r"|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:={1,6}(?![A-Za-z0-9+/_=-]))?")
KINDS = ("assign", "access", "hex", "random")

_UPPER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
_LOWER = _UPPER.lower()
#: From the smallest to the largest.
ALPHABETS = {
    "decimal": _DIGITS,
    "hex": _DIGITS + "abcdef",
    "HEX": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "lower case": _LOWER + _DIGITS,
    "upper case": _UPPER + _DIGITS,
    "alphanumeric": _UPPER + _LOWER + _DIGITS,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
#: Per mille of the letters a to z in English prose.
_LETTERS = (82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1)
#: How often one kind of character follows another in written words, numbers, names and paths, generously for rare cases.
_FOLLOWS = {
    "lower": {"lower": 0.85, "upper": 0.05, "digit": 0.04, "other": 0.06},
    "upper": {"lower": 0.45, "upper": 0.45, "digit": 0.05, "other": 0.05},
    "digit": {"lower": 0.1, "upper": 0.05, "digit": 0.7, "other": 0.15},
    "other": {"lower": 0.45, "upper": 0.25, "digit": 0.25, "other": 0.05},
}
SCHEMA = (
    "row bigint, tested int, spans array<struct<start: int, end: int, kind: int>>, "
    "candidates array<struct<start: int, end: int, log_e: double>>"
)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the known forms as (start, end, index of the kind), in order."""
    found = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(symbols: list[int], size: int) -> tuple[float, float, float]:
    """p-values of the chi-squared, runs and serial-correlation tests for symbols below ``size``."""
    n = len(symbols)
    chi = sum(c * c for c in Counter(symbols).values()) * size / n - n
    free = size - 1
    spread = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)) if chi > 0 else -9.0
    uniform = 0.5 * math.erfc(spread / math.sqrt(2))
    high = [2 * s >= size for s in symbols]
    ups = sum(high)
    downs = n - ups
    if not ups or not downs:
        return uniform, 0.0, 0.0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    expected = 1 + 2 * ups * downs / n
    variance = max((expected - 1) * (expected - 2) / (n - 1), 1e-9)
    mean = sum(symbols) / n
    square = sum((s - mean) ** 2 for s in symbols)
    serial = sum((a - mean) * (b - mean) for a, b in zip(symbols, symbols[1:])) / square
    return uniform, _two_sided((runs - expected) / math.sqrt(variance)), _two_sided(serial * math.sqrt(n) + 1 / math.sqrt(n))


def encoding(token: str) -> str | None:
    """The smallest alphabet that has all symbols of a token."""
    used = set(token.rstrip("="))
    return next((name for name, letters in ALPHABETS.items() if used <= set(letters)), None)


def _kind(char: str) -> str:
    return "lower" if char in _LOWER else "upper" if char in _UPPER else "digit" if char in _DIGITS else "other"


def _prose(text: str) -> float:
    """log10 of the probability of a piece of ordinary text."""
    total, before = 0.0, "other"
    for char in text:
        kind = _kind(char)
        share = 0.1 if kind == "digit" else 0.25 if kind == "other" else _LETTERS[ord(char.lower()) - 97] / 1000
        total += math.log10(_FOLLOWS[before][kind] * share)
        before = kind
    return total


def evidence(token: str, least_p: float = 0.001) -> float | None:
    """log10 of the e-value against prose; none if a test rejects randomness."""
    name = encoding(token)
    body = token.rstrip("=")
    if name is None or len(body) < 16:
        return None
    letters = ALPHABETS[name]
    if min(randomness([letters.index(c) for c in body], len(letters))) < least_p:
        return None
    if name not in ("decimal",) and not (re.search("[0-9]", body) and re.search("[A-Za-z]", body)):
        return None
    likelier = -len(body) * math.log10(len(letters)) - _prose(body)
    return likelier if likelier > 0 else None


def scan(df: DataFrame, row: str, text: str = "text") -> DataFrame:
    """For each row: spans of known forms, how many candidates were tested, and the random ones with their evidence."""
    prepare(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = body.as_py() or ""
                spans = known_spans(value)
                found, tested = [], 0
                for m in _CANDIDATE.finditer(value):
                    tested += 1
                    if (e := evidence(m[0])) is not None:
                        found.append({"start": m.start(), "end": m.end(), "log_e": e})
                out.append({"row": key, "tested": tested, "spans": [dict(zip(("start", "end", "kind"), s)) for s in spans], "candidates": found})
            yield pa.RecordBatch.from_pylist(out, schema)

    return df.select(F.col(row).cast("bigint"), text).mapInArrow(run, SCHEMA)


def least_evidence(scanned: DataFrame, fdr: float) -> float:
    """The e-Benjamini-Hochberg limit over all candidates, in steps of a tenth of log10.

    A limit holds if the candidates at or above it are at least (number of all that were tested) /
    (limit * fdr).  Only counts for each step come to the driver, at most 1,000 of them.
    """
    step = F.least(F.floor(F.col("c.log_e") * 10), F.lit(999)).alias("step")
    counts = scanned.select(F.explode("candidates").alias("c")).groupBy(step).count().orderBy(F.desc("step")).collect()
    total, above, limit = scanned.agg(F.sum("tested")).first()[0] or 0, 0, math.inf
    for r in counts:
        above += r["count"]
        if above >= total / (fdr * 10 ** (r["step"] / 10)):
            limit = r["step"] / 10
    return limit


def find_secrets(df: DataFrame, row: str, text: str = "text", fdr: float = 0.01) -> DataFrame:
    """One row for each input row: ``row`` and ``spans`` of all kinds, by start and then kind.

    A random span that overlaps a known one is left out.
    """
    spark = df.sparkSession
    path = work_dir(spark, "secret_scan")
    scan(df, row, text).write.parquet(path)
    scanned = spark.read.parquet(path)
    limit = least_evidence(scanned, fdr)
    apart = lambda c: ~F.exists("spans", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
    random = F.transform(
        F.filter("candidates", lambda c: (c["log_e"] >= limit) & apart(c)),
        lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), F.lit(3).alias("kind")),
    )
    return scanned.select("row", F.concat("spans", random).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the known forms in every document, and all spans as text."""
    found = find_secrets(documents(spark, data_dir), "doc_id")

    def joined(spans):
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("a"), s["kind"].alias("k"), s["end"].alias("b"))))
        kinds = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(kinds, s["k"]), s["a"].cast("string"), s["b"].cast("string"))), ",")

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        F.col("row").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )
