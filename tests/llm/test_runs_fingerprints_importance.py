"""Periodic runs, phrase fingerprints and importance draws on small made-up texts, against plain loops."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import importance, periodic_runs, phrase_fingerprints

SCHEMA = "doc_id bigint, text string, runs string, bucket int, score int"
#: Made up for the test: nulls, blanks, repeats, other scripts and a very long word.
TEXTS = [
    None, "", " \n\t ", "one two", "a b c " * 9, "A b c " * 9 + "end", "x " * 24, "x " * 23, "é ü " * 30 + "z " * 30,
    "Zebra, zebra; lion-42 LION " * 12, "w" * 5000 + " tail" * 30, "w" * 5000 + " tail" * 30, "日本 語 " * 8,
    " ".join(str(i * i % 97) for i in range(400)),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "clash", 1, 2) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def longest_lyndon(s, i):
    ends = range(i + 1, len(s) + 1)
    return max(e - i for e in ends if all(s[i:e] < s[k:e] for k in range(i + 1, e)))


def runs_of(s, least, repeats):
    out = set()
    for q in range(1, len(s) // repeats + 1):
        i = 0
        while i + q < len(s):
            j = i
            while j + q < len(s) and s[j] == s[j + q]:
                j += 1
            size = j + q - i
            shorter = any(s[i : i + size - d] == s[i + d : i + size] for d in range(1, q))
            if j > i and size >= max(least, repeats * q) and not shorter:
                out.add((i, size, q))
            i = max(j, i) + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_and_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(400):
        s = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 14))]
        ranks = np.unique(np.array(s, int), return_inverse=True)[1]
        assert periodic_runs.lyndon_lengths(ranks).tolist() == [longest_lyndon(ranks.tolist(), i) for i in range(len(s))]
        s = s[:3] + [s[i % max(1, len(s) // 2)] for i in range(rng.randint(0, 50))] if s else s
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(s, int), 6, 3).tolist()] == runs_of(s, 6, 3)


def test_runs_of_texts_and_collapsed_texts(texts):
    got = periodic_runs.periodic_runs(texts, "doc_id").collect()
    assert len(got) == len(TEXTS)
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[row.doc_id] or "")
        want = runs_of(words, 24, 3)
        dropped = {i for a, size, q in want for i in range(a + q, a + size)}
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), want)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    digests = {r.doc_id: r for r in periodic_runs.run_digests(texts, "doc_id").collect()}
    # Of the runs "é ü ..." and "z z ...", both of 30 periods, the earlier one counts.
    assert tuple(digests[8])[1:6] == (2, 0, 60, 2, 30000)
    assert digests[0].n_runs == 0 and digests[0].period is None
    assert digests[0].runs_sha256 == digests[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.run_digests(texts.limit(0), "doc_id").count() == 0


def test_a_passage_is_cut_alike_wherever_it_stands():
    rng = random.Random(3)
    made = lambda n: "".join(rng.choice("abcde fgh") for _ in range(n))
    passage = made(4000)

    def names(text):
        out, at = phrase_fingerprints.text_bytes(pa.array(["other", text, "more"]))
        out = phrase_fingerprints.mix(out.astype(np.uint64) + np.uint64(1))
        for _ in range(3):
            out, at = phrase_fingerprints.phrases(out, at)
        return out[at[1] : at[2]].tolist()

    inside = names(passage)[5:-5]
    for before in (0, 1, 2, 17, 300):
        own = names(made(before) + passage + made(40))
        start = own.index(inside[0])
        assert own[start : start + len(inside)] == inside and len(inside) > 200


def test_fingerprints_do_not_depend_on_neighbours(texts):
    got = {r.doc_id: r for r in phrase_fingerprints.fingerprints(texts, {"text": "print"}).collect()}
    assert got[10].print == got[11].print and got[0].print == got[1].print and got[4].runs == "clash"
    for i, text in enumerate(TEXTS):
        alone = phrase_fingerprints.fingerprint(pa.array([text or ""]))
        assert alone[0].tobytes().hex() == got[i].print
    assert phrase_fingerprints.fingerprints(texts.limit(0), {"text": "print"}).count() == 0


def test_likeness_estimates_the_share_of_common_text(spark):
    rng = random.Random(9)
    text = "".join(rng.choice("abcdefghij ") for _ in range(9000))
    other = "".join(rng.choice("abcdefghij ") for _ in range(9000))
    df = spark.createDataFrame([(text, text[:6000] + other[:3000], other)], "a string, b string, c string")
    df = phrase_fingerprints.fingerprints(df, {"a": "a1", "b": "b1", "c": "c1"})
    same, half, none = df.select(*[phrase_fingerprints.likeness(df.a1, df[c]) for c in ("a1", "b1", "c1")]).first()
    assert same == 1 and abs(half - 0.5) < 0.15 and none < 0.05


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 100 for r in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_equal_a_sum_over_features(texts, longest):
    target = ["zebra lion", "tail w"]
    corpus = importance.bucket_counts(texts, longest=longest, buckets=100)
    assert corpus.tolist() == np.bincount([b for t in TEXTS for b in buckets(t, longest)[1]], minlength=100).tolist()
    gain = importance.gains(corpus, np.bincount([b for t in target for b in buckets(t, longest)[1]], minlength=100))
    assert gain.min() < 0 < gain.max()
    for row in importance.weights(texts, "doc_id", gain, longest=longest).collect():
        n_words, own = buckets(TEXTS[row.doc_id], longest)
        assert (row.n_words, row.n_features) == (n_words, len(own))
        assert row.weight == (sum(int(gain[b]) for b in own) // len(own) if own else 0)


def test_draw_ranks_the_highest_scores(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(15, 40), 1, rng.randint(-3, 3)) for i in range(900)] + [(None, 30, 1, 0)]
    weighted = spark.createDataFrame(rows, "doc_id bigint, n_words bigint, n_features bigint, weight bigint").repartition(4)
    got = importance.draw(weighted, "doc_id", 10, 20, 7).collect()
    for r in got:
        if r.doc_id is not None:
            h = int(hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()[:8], 16)
            assert r.score == r.weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    able = sorted((r for r in got if r.n_words >= 20), key=lambda r: (-r.score, r.doc_id or -1))
    want = {r.doc_id: i + 1 for i, r in enumerate(able[: 10 * len(able) // 100])}
    assert len(got) == len(rows) and {r.doc_id: r["rank"] for r in got if r["rank"] is not None} == want
    assert collections.Counter(r.doc_id for r in got) == collections.Counter(r[0] for r in rows)
    assert importance.draw(weighted.limit(0), "doc_id", 10, 20, 7).count() == 0
