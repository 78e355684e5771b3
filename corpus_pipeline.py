"""From raw documents to token files: rules, near copies, benchmark copies, mixing, tokens.

Each stage takes the documents that the stage before kept.  All but the last return the columns of
documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import decontamination, mixing, quality_rules, similarity_join, token_files
from tidewater.llm.tables import aside, documents, table
from tidewater.session import work_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current policy of quality rules."""
    own, back = aside(docs, {*quality_rules.MEASURES, "failed_rules"})
    return back(quality_rules.ledger(own).where(quality_rules.passes()))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity_join.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return decontamination.clean_documents(docs, table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    own, back = aside(docs, {"block", "position"})
    return back(mixing.mixture(own))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in which the mixture is the same throughout; a row for each document in them."""
    return token_files.tokenise(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), shuffled=0)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", good_quality),
    ("near_copies", without_near_copies),
    ("benchmark_copies", without_benchmark),
    ("source_mixing", mixed),
    ("token_files", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each result written and read again."""
    docs = documents(spark, sf_dir)
    folder = work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
