"""Quality rules kept as a ledger: one bit for each rule a text fails, next to the measurements.

Every rule is evaluated once per text.  A policy is a named, versioned set of rules; applying
one is a bitwise test on the ledger, so policies can be changed, compared and ablated without
reading a text again.  Everything here is built from DataFrame expressions.

A null text has no words.  An empty table gives an empty ledger.  Extra columns of the input are
carried through; columns named like a ledger column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import aside, documents

WINDOW = 5

#: Rule name -> condition under which a text fails it.  A rule's position is its bit.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND n_dup_lines >= 3",
    "long_words": "word_chars > 40 * n_words",
    "shouting": "100 * n_exclamations > 30 * n_words AND n_words >= 10",
}

#: Policy version -> the rules it applies.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "2026-10": tuple(RULES),
}
CURRENT_POLICY = "2026-10"

#: Columns that the steps add for a while.
OWN = {"_words", "_lines", "_body", "_hashes", "_windows", "_measured"}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations")
SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\f\r"


def mask_of(policy: str | tuple[str, ...]) -> int:
    """The bits of a policy's rules."""
    names = POLICIES[policy] if isinstance(policy, str) else policy
    return sum(1 << list(RULES).index(name) for name in names)


def _covered_words(hashes: Column) -> Column:
    """How many words lie in windows that occur twice or more, given each window's hash.

    Equal windows stand side by side once (hash, position) pairs are sorted; the positions of
    those that have an equal neighbour, sorted again, cover five words each, less overlaps.
    """
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(at: Column) -> Column:
        def mark(pair: Column, k: Column) -> Column:
            before, after = F.get(at, k - 1)["h"], F.get(at, k + 1)["h"]
            return F.when((pair["h"] == before) | (pair["h"] == after), pair["i"])

        return F.sort_array(F.array_compact(F.transform(at, mark)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    bind = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    return bind(pairs, lambda a: bind(repeated(a), covered))


def _occurrences(text: str, char: str) -> Column:
    """How often an ASCII character occurs: far cheaper than a regular expression."""
    return F.octet_length(text) - F.octet_length(F.replace(F.col(text), F.lit(char), F.lit("")))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules use, from one pass over each whole text."""
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(_BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    kept = [c for c in df.columns if c not in MEASURES]
    step = df.select(*kept, words.alias("_words"), lines.alias("_lines"), body.alias("_body"))
    symbols = sum((_occurrences("_body", c) for c in SYMBOLS[1:]), _occurrences("_body", SYMBOLS[0]))
    step = step.select(
        *kept,
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        symbols.cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        _occurrences("_body", "!").cast("bigint").alias("n_exclamations"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    hashes = F.col("_hashes")
    windows = F.when(
        F.size(hashes) >= WINDOW,
        F.transform(
            F.slice(hashes, F.lit(1), F.size(hashes) - (WINDOW - 1)),
            lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    step = step.select(*[c for c in step.columns if c != "_hashes"], windows.alias("_windows"))
    found = F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), F.lit(0).cast("bigint")).otherwise(
        _covered_words(F.col("_windows"))
    )
    step = step.select(*[c for c in step.columns if c != "_windows"], found.alias("n_repeat_words"))
    # A generated row keeps a filter on the measurements from being moved down, where the
    # optimiser would write every measurement out again for each of its uses.
    measured = F.explode(F.array(F.struct(*MEASURES))).alias("_measured")
    return step.select(*kept, measured).select(*kept, "_measured.*")


def ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failed_rules``, the bits of all rules that the text fails."""
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    df, back = aside(df.drop(*MEASURES, "failed_rules"), OWN)
    return back(measure(df, text).withColumn("failed_rules", total.cast("bigint")), *MEASURES, "failed_rules")


def passes(policy: str | tuple[str, ...] = CURRENT_POLICY) -> Column:
    """Whether a row of a ledger passes a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask_of(policy))) == 0


def ablations(rows: DataFrame, policy: str | tuple[str, ...] = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only this rule rejects.

    The ledger is first reduced to one row for each combination of failed rules, of which there
    are at most 2 to the number of rules.
    """
    mask = mask_of(policy)
    names = [n for i, n in enumerate(RULES) if mask >> i & 1]
    combos = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << list(RULES).index(n)).alias("bit")) for n in names]))
    each = combos.select("bits", "n", rules.alias("r"))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_by_it_alone"),
    )


def document_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents, with the verdicts of the base rules and of the current policy."""
    rows = ledger(documents(spark, data_dir).select("doc_id", "text"))
    return rows.select(
        "doc_id", *MEASURES, (~passes("base")).alias("base_failed"), passes().alias("kept"), "failed_rules"
    )
