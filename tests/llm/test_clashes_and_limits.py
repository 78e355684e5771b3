"""Columns of the input with the names that steps use, limits that can't be met, mined rules and shuffled token files."""

import math
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import mixing, quality_rules, token_files, url_rules

NAMES = sorted(quality_rules.OWN | {f.lower() for f in mixing.OWN} | {"_said", "mined_verdict", "n_words", "failed_rules"})


def with_clashes(df):
    return df.select("*", *[F.lit(f"own {n}").alias(n) for n in NAMES if n not in df.columns])


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up prose of two sources; one of them is small."""
    text = F.expr("array_join(transform(sequence(1, 40 + id % 7), x -> concat('w', pmod(xxhash64(id, x), 5000))), ' ')")
    return spark.range(60).select(F.col("id").alias("doc_id"), text.alias("text"), F.expr("if(id < 12, 'small', 'large')").alias("source"))


def test_columns_of_the_input_keep_their_values(docs):
    rows = with_clashes(docs)
    for name, stage in corpus_pipeline.STAGES:
        if name in ("quality_rules", "source_mixing"):
            got = stage(docs.sparkSession, rows, "")
            assert got.columns == rows.columns and got.count() >= 60
            assert got.where(" or ".join(f"{n} != 'own {n}'" for n in NAMES)).count() == 0
    ledger = quality_rules.ledger(rows)
    assert ledger.where("_words = 'own _words' and n_words between 40 and 46").count() == 60
    mixed = mixing.mixture(rows)
    assert mixed.where("tokens = 'own tokens' and position between 0 and 1").count() == mixed.count()


def test_verdicts_mined_from_labelled_urls(spark):
    """Made-up URLs: everything under ads is blocked by a rule, which teaches what ads elsewhere are."""
    rules = (url_rules.Rule("block", "bad.org", "/ads/"), url_rules.Rule("allow", "bad.org", "/news/"))
    urls = [f"http://bad.org/{kind}/{i}" for kind in ("ads", "news") for i in range(20)]
    urls += ["http://other.net/ads/1", "http://other.net/news/1", "http://other.net/misc/1", None]
    pages = with_clashes(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string"))
    got = {r.url: r for r in url_rules.judge(pages, rules, min_support=0.05, min_confidence=0.9).collect()}
    assert len(got) == len(urls) and got[None].verdict == "allow"
    assert (got["http://other.net/ads/1"].verdict, got["http://other.net/ads/1"].mined_rule) == ("block", ["path:ads"])
    assert got["http://other.net/news/1"].verdict == "allow" and got["http://other.net/misc/1"].mined_rule is None
    assert {r.tokens for r in got.values()} == {"own tokens"}


def test_an_entropy_below_that_of_the_sources_is_refused(docs):
    shares = [r.n for r in docs.groupBy("source").agg(F.sum(mixing.tokens_of()).alias("n")).collect()]
    natural = -sum(n / sum(shares) * math.log(n / sum(shares)) for n in shares)
    with pytest.raises(ValueError, match="entropy"):
        mixing.mixture(docs, most_entropy=natural - 0.01)
    exact = mixing.mixture(docs, most_repeats=9.0, most_entropy=natural)
    assert exact.count() == 60
    assert mixing.mixture(docs, most_repeats=9.0, most_entropy=0.69).count() > 80


def test_shuffled_token_files_keep_copies_apart(docs, scratch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    twice = docs.union(docs)
    token_files.write_tokens(twice, scratch, tokenizer, shuffled=5)
    got = [r.doc_id for r in token_files.read_tokens(docs.sparkSession, scratch).orderBy("start").collect()]
    assert sorted(got) == sorted([*range(60)] * 2)
    assert sum(a == b for a, b in zip(got, got[1:])) < 10 and got != sorted(got)
