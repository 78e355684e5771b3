"""URL filtering by explicit host and path rules, and by rules mined from the URLs they judge.

The explicit rules come first.  For URLs that none of them fits, association rules decide: the
tokens of all URLs are mined with Spark's FP-growth for combinations that mostly go with one
verdict.  A URL without a verdict counts against a combination, so that a rule for some pages of
a host or language doesn't spread to all of them.  Everything here is built from DataFrame operations and Spark's own
``FPGrowth``.

A null URL, or one without ``://``, has an empty host and path and no tokens; it is allowed.
Repeated rows get equal verdicts.  An empty table, or one that no explicit rule judges, gives no
mined rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import aside, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: The default rules.  The longest rule that fits a URL decides.
RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def with_parts(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``."""
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.regexp_extract(text, "(?s)^.*?://([^/?#]*)", 1)
    return df.withColumns({
        "host": F.translate(host, UPPER, LOWER),
        "path": F.regexp_extract(text, "(?s)^.*?://[^/?#]*([^?#]*)", 1),
    })


def explicit_rule(rules: tuple[Rule, ...] = RULES) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits the columns ``host`` and ``path``."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def tokens() -> Column:
    """The distinct tokens of a URL: labels of its host, and path parts with digits as ``0``."""
    hosts = F.transform(F.split("host", "\\."), lambda x: F.concat(F.lit("host:"), x))
    paths = F.transform(
        F.split(F.regexp_replace("path", "[0-9]+", "0"), "[/.]"), lambda x: F.concat(F.lit("path:"), x)
    )
    return F.array_distinct(F.filter(F.concat(hosts, paths), lambda x: ~x.endswith(":")))


def mine(judged: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that go with one verdict: antecedent, verdict, confidence, support, key.

    ``judged`` has ``tokens`` and ``verdict``, which may be null.  A rule is dropped if one on fewer of its tokens gives
    the same verdict with at least the same confidence.  ``key`` is the rule's rarest token.
    """
    said = F.array_compact(F.array(F.concat(F.lit("verdict:"), "verdict")))
    items = judged.select(F.concat("tokens", said).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.element_at("consequent", 1).startswith("verdict:")).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.substring_index(F.element_at("consequent", 1), ":", -1).alias("verdict"),
        "confidence",
        "support",
    )
    single = model.freqItemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("token"), "freq")
    keyed = (
        rules.withColumn("token", F.explode("antecedent"))
        .join(single, "token")
        .groupBy("antecedent", "verdict", "confidence", "support")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    )
    wider = keyed.select("key", "verdict", F.col("antecedent").alias("fewer"), F.col("confidence").alias("as_sure"))
    pruned = (
        keyed.drop("key")
        .withColumn("key", F.explode("antecedent"))
        .join(wider, ["key", "verdict"])
        .where(
            (F.size("fewer") < F.size("antecedent"))
            & (F.col("as_sure") >= F.col("confidence"))
            & (F.size(F.array_except("fewer", "antecedent")) == 0)
        )
    )
    return keyed.join(pruned.select("antecedent", "verdict"), ["antecedent", "verdict"], "left_anti")


def judge_by_mined(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest mined rule that fits each distinct URL: url, mined_verdict, mined_rule.

    Rules are found by their key token, so a URL meets only the rules that might fit it.
    """
    each = urls.select("url", "tokens").distinct().withColumn("key", F.explode("tokens"))
    fits = each.join(rules, "key").where(F.size(F.array_except("antecedent", "tokens")) == 0)
    best = F.max(F.struct("confidence", "support", "verdict", "antecedent"))
    return fits.groupBy("url").agg(best.alias("b")).select(
        "url", F.col("b.verdict").alias("mined_verdict"), F.col("b.antecedent").alias("mined_rule")
    )


def judge(
    pages: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    min_support: float = 0.001,
    min_confidence: float = 0.6,
    default: str = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` to rows with a ``url``."""
    name, verdict = explicit_rule(rules)
    added = ("host", "path", "rule", "verdict", "mined_rule")
    pages, back = aside(pages.drop(*added), {"_said", "tokens", "mined_verdict"})
    parts = with_parts(pages).withColumns({"rule": name, "_said": verdict, "tokens": tokens()})
    judged = parts.select("tokens", F.col("_said").alias("verdict"))
    open_urls = parts.where(F.col("_said").isNull() & (F.size("tokens") > 0))
    found = judge_by_mined(open_urls, mine(judged, min_support, min_confidence))
    judged = parts.join(found, "url", "left").withColumns({
        "verdict": F.coalesce("_said", "mined_verdict", F.lit(default)),
        "mined_rule": F.when(F.col("_said").isNull(), F.col("mined_rule")),
    })
    return back(judged, *added)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge(table(spark, data_dir, "pages").select("page_id", "url"))
