"""Runs: stretches of a text's words that repeat with a period, found through Lyndon words.

A run with period q is a longest stretch in which words q apart are equal.  One of its periods is a
Lyndon word (smaller than its own rotations) under one of two opposite orders of the words, and the
longest one that begins at its place.  So it's enough to know, for both orders, the longest Lyndon
word at each place, and to see how far its period reaches to both sides.

Those lengths come from the first phase of a suffix sorter that groups suffixes by their longest
Lyndon prefix.  Groups are taken from the largest down.  The nearest smaller suffix before a member
has the group's word next to its own prefix, so it takes it over and moves up by a group.

Null texts are empty.  Each row gives a row, whatever its other columns are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import prepare
from tidewater.llm.words import hashed_words, pieces, shingles

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that begins at each place of a sequence of small integers."""
    n = len(ranks)
    order = np.argsort(ranks, kind="stable")
    firsts = np.flatnonzero(np.diff(ranks[order], prepend=-1))
    # Groups lie side by side in `suffixes`; a group goes by the place of its first member.
    suffixes = order.tolist()
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    group = np.repeat(firsts, np.diff(firsts, append=n))[place].tolist()
    place = place.tolist()
    size = dict(zip(firsts.tolist(), np.diff(firsts, append=n).tolist()))
    length, before = [1] * n, [-1] * n
    end = n
    while end:
        first = group[suffixes[end - 1]]
        word = length[suffixes[first]]
        taken: dict[int, int] = {}
        for i in sorted(suffixes[first:end]):
            p = i - 1
            while p >= 0 and group[p] >= first:
                p = before[p]
            before[i] = p
            if p >= 0:
                taken[p] = taken.get(p, 0) + 1
        end = first
        # Those that take over most copies of the word come to stand highest above their old group.
        by_copies: dict[int, dict[int, list[int]]] = {}
        for p, copies in taken.items():
            by_copies.setdefault(copies, {}).setdefault(group[p], []).append(p)
        for copies in sorted(by_copies, reverse=True):
            for old, members in by_copies[copies].items():
                stop = old + size[old]
                new = stop - len(members)
                for p in members:
                    stop -= 1
                    other, free = suffixes[stop], place[p]
                    suffixes[free], place[other] = other, free
                    suffixes[stop], place[p] = p, stop
                    group[p] = new
                    length[p] += copies * word
                if new > old:
                    size[old] = new - old
                size[new] = len(members)
    return np.array(length, np.int64)


def find_runs(words: np.ndarray, least: int = 24, repeats: int = 3) -> np.ndarray:
    """Start, length and period of each run of at least ``least`` words and ``repeats`` (3 or more) periods, ascending.

    ``words`` are any values that are equal where words are.
    """
    ranks = np.unique(words, return_inverse=True)[1]
    n, found = len(ranks), set()
    steps = np.random.default_rng(0).integers(1, 1 << 63, len(ranks) + 1, np.uint64) | np.uint64(1)
    marks = steps[ranks] if n else steps[:0]
    for order in (ranks, ranks.max(initial=0) - ranks):
        lengths = lyndon_lengths(order)
        at = np.flatnonzero(np.arange(n) + 2 * lengths <= n)
        period = lengths[at]
        # With three periods or more, some Lyndon word is followed by itself; sums of marks rule most others out.
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(marks)])
        twice = total[at + period] - total[at] == total[at + 2 * period] - total[at + period]
        at, period = at[twice & (marks[at] == marks[at + period])], period[twice & (marks[at] == marks[at + period])]
        for q in np.unique(period).tolist():
            # The common extension to either side ends at the nearest word that differs from the one a period on.
            breaks = np.concatenate([[-1], np.flatnonzero(ranks[: n - q] != ranks[q:]), [n - q]])
            right = np.searchsorted(breaks, at[period == q])
            starts, ends = breaks[right - 1] + 1, breaks[right] + q
            long = ends - starts >= max(least, repeats * q)
            found |= {(a, b - a, q) for a, b in zip(starts[long].tolist(), ends[long].tolist())}
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def may_repeat(words: np.ndarray, window: int) -> bool:
    """Whether some window of so many words occurs twice, as it does in every run that is long enough."""
    if len(words) <= window:
        return False
    own = np.sort(shingles(words, window))
    return bool((own[1:] == own[:-1]).any())


def periodic_runs(df: DataFrame, key: str, text: str = "text", least: int = 24, repeats: int = 3) -> DataFrame:
    """``key``, ``n_words``, the ``runs`` of every text, and the text with each run ``collapsed`` to its first period.

    Words are told apart as they are written.  A run is described by the number of its first word (from 0), its length and
    its period in words.  The collapsed text has single spaces between words.
    """
    prepare(df.sparkSession)
    window = least - least // repeats
    schema = f"{key} {df.schema[key].dataType.simpleString()}, n_words bigint, runs array<{RUN}>, collapsed string"
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, at = hashed_words(piece.column(1), fold=False)
                counts, sizes, runs, texts = np.diff(at), [0], [], []
                for a, b, whole in zip(at[:-1], at[1:], piece.column(1)):
                    words = whole.as_py().encode().split()
                    own = find_runs(hashes[a:b], least, repeats) if may_repeat(hashes[a:b], window) else np.zeros((0, 3), np.int64)
                    if len(own):
                        keep = np.ones(len(words), bool)
                        for start, length, period in own.tolist():
                            keep[start + period : start + length] = False
                        words = [w for w, k in zip(words, keep.tolist()) if k]
                    runs.append(own)
                    sizes.append(len(own))
                    texts.append(b" ".join(words))
                every = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
                listed = pa.StructArray.from_arrays([pa.array(c) for c in every.T.copy()], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(counts), pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), listed),
                     pa.array(texts, pa.binary()).cast(pa.string())], names=[key, "n_words", "runs", "collapsed"])

    return df.select(key, F.coalesce(text, F.lit("")).alias("text")).mapInArrow(run, schema)


def run_digests(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Per text: how many runs it has, the one with most periods, and checksums of all runs and of the collapsed text."""
    ahead = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    order = lambda a, b: F.when(ahead(a, b) > 0, -1).when(ahead(a, b) < 0, 1).otherwise(0)
    # Runs are listed by start and period, and sorting keeps that order among equals.
    most = F.get(F.array_sort("runs", order), F.lit(0))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return periodic_runs(df, key, text).select(
        key, F.size("runs").cast("bigint").alias("n_runs"), *[most[c].alias(c) for c in ("start", "length", "period")],
        F.call_function("div", most["length"] * 1000, most["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
