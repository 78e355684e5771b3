"""A toxicity classifier that is kept from reacting to the mere mention of a group.

Texts are judged by the presence of words and word beginnings, with a logistic model.  For each
labelled text that names a group, training also sees the text with that name swapped for another
one of ``IDENTITY_TERMS`` (which include neutral words for people), and squared differences
between the two scores are penalised.  A name that happens to be frequent in toxic examples then
gets no weight of its own.

Training uses at most ``most_rows`` labelled texts, chosen by hash before any text is read; everything is scored.
A null or empty text has no features and gets the score of the intercept.  Rows with a null label
are not learnt from.  Without any labelled row of both kinds, all scores are the share of toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import documents, prepare, table
from tidewater.llm.words import Lookup, distinct, hash_spans, mix, pieces, text_bytes, word_spans

#: Names of groups, and neutral words for people, that may stand for each other.
IDENTITY_TERMS = (
    "african", "american", "arab", "asian", "atheist", "atheists", "black", "buddhist", "catholic", "christian",
    "christians", "disabled", "gay", "hindu", "immigrant", "immigrants", "jewish", "jews", "latino", "lesbian",
    "men", "migrants", "muslim", "muslims", "old", "people", "person", "persons", "refugees", "someone",
    "transgender", "white", "women", "young",
)
BEGINNINGS = (4, 5, 6)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row for each word: the hashes of the word and of its first bytes."""
    sizes = [hash_spans(data, starts, ends)]
    sizes += [mix(hash_spans(data, starts, np.minimum(ends, starts + n)) + np.uint64(n)) for n in BEGINNINGS]
    return np.stack(sizes, axis=1)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all words, without punctuation at their ends, and where each text's words begin."""
    data, at = text_bytes(column)
    starts, ends = word_spans(data, at)
    marks = np.isin(np.arange(256), list(b".,;:!?"))
    ends = np.where(marks[data[ends - 1]] & (ends - starts > 1), ends - 1, ends)
    return _hashes(data, starts, ends), np.searchsorted(starts, at)


def _terms(terms: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the terms, ascending, and the features of each."""
    rows, _ = _words(pa.array(terms))
    order = np.argsort(rows[:, 0])
    return rows[order, 0], rows[order]


def features(df: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """``label``, and the text's distinct features as it is and with identity terms swapped."""
    schema = "label int, features binary, swapped binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows = _terms(terms)
        lookup = Lookup(keys)
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, at = _words(piece.column(1))
                changed = words.copy()
                place, which = lookup.find(words[:, 0])
                changed[place] = rows[(which + 1 + place % max(1, len(rows) - 1)) % len(rows)]
                own = [distinct(words[a:b].ravel()).tobytes() for a, b in zip(at[:-1], at[1:])]
                hit = np.diff(np.searchsorted(place, at)) > 0
                other = [distinct(changed[a:b].ravel()).tobytes() if h else None for a, b, h in zip(at[:-1], at[1:], hit)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(own, pa.binary()), pa.array(other, pa.binary())],
                    names=["label", "features", "swapped"])

    return df.mapInArrow(run, schema)


@dataclass(frozen=True)
class Model:
    """Weights of the features with the given ascending hashes, and an intercept."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float


def fit(rows: list, penalty: float, most_features: int = 2_000, steps: int = 200) -> Model:
    """Learn from feature rows: select features that differ between the labels, then descend."""
    labels = np.array([r["label"] for r in rows], float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    prior = float(np.log(share / (1 - share)))
    own = [np.frombuffer(r["features"], np.uint64) for r in rows]
    if not 0 < labels.sum() < len(labels):
        return Model(np.zeros(0, np.uint64), np.zeros(0), prior)
    # Texts share most of their features, so some at a time take far less memory than all at once.
    every = distinct(np.concatenate([distinct(np.concatenate(own[i : i + 500])) for i in range(0, len(own), 500)]))
    good, bad = np.zeros(len(every)), np.zeros(len(every))
    for label, x in zip(labels, own):
        (bad if label else good)[np.searchsorted(every, x)] += 1
    expected = (good + bad) * labels.mean()
    excess = (bad - expected) / np.sqrt(expected * (1 - labels.mean()) + 1)
    chosen = np.sort(np.argsort(-np.abs(excess))[:most_features])
    chosen = chosen[(np.abs(excess[chosen]) > 5) & (good[chosen] + bad[chosen] >= 3)]
    keys = every[chosen]
    lookup = Lookup(keys)

    def columns(sets: list) -> tuple[np.ndarray, np.ndarray]:
        found = [lookup.find(x)[1] for x in sets]
        return np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)

    row, col = columns(own)
    pairs = [(x, np.frombuffer(r["swapped"], np.uint64)) for x, r in zip(own, rows) if r["swapped"] is not None]
    row_a, col_a = columns([a for a, _ in pairs])
    row_b, col_b = columns([b for _, b in pairs])
    w, b, n, m = np.zeros(len(keys)), prior, len(labels), len(pairs)
    speed = np.zeros(len(keys) + 1)
    for _ in range(steps):
        z = np.bincount(row, w[col], n) + b
        error = 1 / (1 + np.exp(-z)) - labels
        slope = np.bincount(col, error[row], len(keys)) + 2e-4 * n * w
        if m:
            gap = np.bincount(row_a, w[col_a], m) - np.bincount(row_b, w[col_b], m)
            slope += penalty * (np.bincount(col_a, gap[row_a], len(keys)) - np.bincount(col_b, gap[row_b], len(keys)))
        slope = np.append(slope, error.sum())
        speed += slope**2
        step = slope / np.sqrt(speed + 1e-9)
        w, b = w - 0.1 * step[:-1], b - 0.1 * step[-1]
    return Model(keys, w, float(b))


def score(df: DataFrame, model: Model, key: str, text: str = "text") -> DataFrame:
    """``key`` and the score from 0 to 1 of every text."""
    prepare(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(model.keys)
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, at = _words(piece.column(1))
                n = len(piece)
                place, which = lookup.find(words.ravel())
                rows = np.searchsorted(at, place // words.shape[1], side="right") - 1
                once = distinct((rows * max(1, len(model.keys)) + which).astype(np.int64))
                total = np.bincount(once // max(1, len(model.keys)), model.weights[once % max(1, len(model.keys))] if len(once) else None, n)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(1 / (1 + np.exp(-np.clip(total + model.intercept, -50, 50))))],
                    names=[key, "score"])

    rows = df.select(key, F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"{key} {df.schema[key].dataType.simpleString()}, score double")


def sample(labels: DataFrame, key: str, label: str, most_rows: int) -> DataFrame:
    """``key`` and ``label`` of at most ``most_rows`` rows with a label of 0 or 1, those whose key has the smallest hash."""
    usable = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias(label), F.xxhash64(key).alias("_h"))
    n = usable.count()
    if n > 2 * most_rows:
        # Leaves somewhat more than wanted, so that what is sorted doesn't grow with the table.
        usable = usable.where(F.pmod("_h", F.lit(1 << 32)) < int(1.2 * most_rows / n * (1 << 32)) + 1)
    return usable.orderBy(F.pmod("_h", F.lit(1 << 32)), "_h", label).limit(most_rows).drop("_h")


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", text: str = "text",
          penalty: float = 10.0, terms: tuple[str, ...] = IDENTITY_TERMS, most_rows: int = 12_000) -> Model:
    """Fit the model on the texts of at most ``most_rows`` labels of 0 or 1."""
    prepare(docs.sparkSession)
    chosen = F.broadcast(sample(labels, key, label, most_rows).withColumnRenamed(label, "_label"))
    rows = docs.select(key, F.coalesce(text, F.lit("")).alias("text")).join(chosen, key)
    return fit(features(rows.select(F.col("_label").alias("label"), "text"), terms).collect(), penalty)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the fifth that is not learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from labelled documents that aren't held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = train(docs, table(spark, data_dir, "labels").where(~held_out()))
    return score(docs, model, "doc_id").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
