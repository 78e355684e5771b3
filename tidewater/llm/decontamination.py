"""Training documents that hold copies of benchmark items, edited ones included.

Two words that stand next to each other in an item, or one apart, are a seed, and so they are in a document.
Smith-Waterman alignment on words scores the best local match, so that replaced, dropped and added words cost a little instead
of hiding the copy.  A match gains only where one seed follows another, so one with enough score has a certain number of
seeds close together.  Every place that has them is aligned, however common its words are; no other place can match.

A match counts if it scores ``least`` of what the whole item would, or as much as ``QUOTE`` words quoted
word for word.  So a long quotation is found however long its item is.

Items are taken in blocks of ``BLOCK`` rows, so what each task holds is bounded for any number of
items.  Null texts match nothing, nor do items of fewer than three words.  Repeated documents and
items each give their own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import by_id, documents, prepare, table
from tidewater.llm.words import Lookup, distinct, hash_spans, mix, pieces, text_bytes, word_spans

#: Distances between the two words of a seed.
APART = (1, 2)
#: A local match that scores as much as this many equal words is a copy by itself; unrelated texts reach about 9.
QUOTE = 30
BLOCK = 5_000
LEAST_WORDS = 3
_FIRST = np.uint64(0x9E3779B97F4A7C15)
MATCH, MISMATCH, GAP = 2, -1, -1
MATCHES = "doc_id bigint, item_id bigint, score double, first_word bigint, last_word bigint"


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without punctuation at the end of words, and where each text's words begin."""
    data, at = text_bytes(column)
    starts, ends = word_spans(data, at)
    marks = np.isin(np.arange(256), list(b".,;:!?"))
    stop = np.where(marks[data[ends - 1]] & (ends - starts > 1), ends - 1, ends)
    return hash_spans(data, starts, stop), np.searchsorted(starts, at)


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman: the best local score as a share of a perfect one, and its first and last word.

    A row's dependence on its own earlier cells is a running maximum, so rows are vectorised.
    The first word is carried along with each cell's path.
    """
    n = len(words)
    column = np.arange(n + 1)
    cells, begins = np.zeros(n + 1, np.int64), column.copy()
    best = (0, 0, 0)
    for word in item:
        step = np.where(words == word, MATCH, MISMATCH)
        diagonal, above = cells[:-1] + step, cells[1:] + GAP
        now = np.maximum(np.maximum(diagonal, above), 0)
        first = np.where(now == 0, column[1:], np.where(now == diagonal, begins[:-1], begins[1:]))
        reach = np.append(0, now) - GAP * column
        source = np.maximum.accumulate(np.where(reach == np.maximum.accumulate(reach), column, 0))
        cells = reach[source] + GAP * column
        begins = np.append(0, first)[source]
        dead = cells <= 0
        cells[dead], begins[dead] = 0, column[dead]
        top = int(cells.argmax())
        if cells[top] > best[0]:
            best = (int(cells[top]), int(begins[top]), top - 1)
    return best[0] / (MATCH * max(1, len(item))), best[1], best[2]


def _pairs(words: np.ndarray, apart: int) -> np.ndarray:
    """A hash for each word and the one so many places on."""
    return mix(words[:-apart] * _FIRST + words[apart:])


def most_score(item: np.ndarray, words: np.ndarray) -> float:
    """No alignment scores more: from one equal word to the next, it gains only where the text has the item's seed."""
    seeds = np.concatenate([_pairs(words, d) for d in APART])
    begins = np.zeros(len(item), bool)
    for apart in APART:
        begins[: max(0, len(item) - apart)] |= np.isin(_pairs(item, apart), seeds)
    return (1 + int(begins.sum())) / max(1, len(item))


@dataclass(frozen=True)
class Items:
    """A block of items: ids, word hashes, and their seeds as ascending hashes, each with a stretch of ``owners``."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    first: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Items:
        words, at = plain_words(pa.array([r["text"] or "" for r in rows], pa.string()))
        own = [words[a:b] for a, b in zip(at[:-1], at[1:])]
        seeds = [np.concatenate([_pairs(w, d) for d in APART]) if len(w) >= LEAST_WORDS else w[:0] for w in own]
        every = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        pairs = np.unique(np.stack([every, np.repeat(np.arange(len(own)), [len(s) for s in seeds]).astype(np.uint64)]), axis=1)
        keys, first = np.unique(pairs[0], return_index=True)
        return cls([r["item_id"] for r in rows], own, keys, np.append(first, pairs.shape[1]), pairs[1].astype(np.int64))


def _hits(words: np.ndarray, at: np.ndarray, items: Items, lookup: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, items and word places at which a text has a seed of an item, in this order and each once."""
    codes = []
    for apart in APART:
        if len(words) <= apart:
            continue
        place, which = lookup.find(_pairs(words, apart))
        row = np.searchsorted(at, place, side="right") - 1
        inside = place + apart < at[row + 1]
        place, which, row = place[inside], which[inside], row[inside]
        counts = items.first[which + 1] - items.first[which]
        stops = np.cumsum(counts)
        owner = items.owners[np.repeat(items.first[which] - stops + counts, counts) + np.arange(stops[-1] if len(stops) else 0)]
        codes.append((np.repeat(row, counts) * len(items.ids) + owner) * len(words) + np.repeat(place, counts))
    code = distinct(np.concatenate([*codes, np.zeros(0, np.int64)]))
    pair = code // max(1, len(words))
    return pair // max(1, len(items.ids)), pair % max(1, len(items.ids)), code % max(1, len(words))


def matches(docs: DataFrame, items: Items, least: float) -> DataFrame:
    """Documents and items whose best alignment scores at least ``least``, or as much as ``QUOTE`` words."""
    sizes = np.array([len(w) for w in items.words], np.int64)
    score = np.minimum(MATCH * sizes * least, MATCH * QUOTE)
    # Each equal word gains 2, and loses as much unless it begins or ends a seed with the next one that is equal.
    needed = np.maximum(np.ceil(score / MATCH).astype(np.int64) - 1, 1)
    # Each word that isn't equal costs 1, so a long match has too many of them.
    longest = np.ceil(3 * sizes - score).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(items.seeds)
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, at = plain_words(piece.column(1))
                rows, owners, places = _hits(words, at, items, lookup)
                k = np.arange(len(rows))
                last = np.minimum(k + needed[owners] - 1, len(rows) - 1)
                dense = (k + needed[owners] - 1 < len(rows)) & (rows[last] == rows) & (owners[last] == owners)
                dense &= places[last] - places <= longest[owners]
                near: dict[tuple[int, int], list[int]] = {}
                for r, owner, p in zip(rows[dense].tolist(), owners[dense].tolist(), places[dense].tolist()):
                    near.setdefault((r, owner), []).append(p)
                out = []
                for (r, owner), starts in near.items():
                    item, found = items.words[owner], (0.0, 0, 0)
                    margin, enough = 3 * len(item), min(least, QUOTE / len(item))
                    groups = np.split(np.array(starts), np.flatnonzero(np.diff(starts) > 2 * margin) + 1)
                    for group in groups:
                        a, b = max(at[r], group[0] - margin), min(at[r + 1], group[-1] + margin)
                        if most_score(item, words[a:b]) < enough:
                            continue
                        score, first, last = align(item, words[a:b])
                        found = max(found, (score, int(first + a - at[r]), int(last + a - at[r])))
                    if found[0] >= enough:
                        out.append({"doc_id": piece.column(0)[r].as_py(), "item_id": items.ids[owner], "score": found[0],
                                    "first_word": found[1], "last_word": found[2]})
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                        ("first_word", pa.int64()), ("last_word", pa.int64())])
    return docs.mapInArrow(run, MATCHES)


def find_copies(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """A row for each document (doc_id, text) and item (item_id, text) that it holds a copy of.

    ``score`` is the share of the whole item; for a quotation from a long item it may be below ``least``.
    """
    spark = prepare(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.select(F.col("item_id").cast("bigint"), "text")
    n = max(1, -(-items.count() // BLOCK))
    found = []
    for k in range(n):
        own = items if n == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k)
        found.append(matches(rows, Items.of(own.collect()), least))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], MATCHES)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a copy of a benchmark item, with the item and the score."""
    return find_copies(documents(spark, data_dir), table(spark, data_dir, "benchmark"))


def clean_documents(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that hold no copy of an item; rows without a doc_id stay."""
    return by_id(docs, find_copies(docs, items, least), "left_anti")
