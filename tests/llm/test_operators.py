"""Corpus operators on small made-up rows: odd values, brute force and round trips."""

import collections
import itertools
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (
    chat_format, context_mixing, decontamination, mixing, quality_rules, secrets, tables, token_files, toxicity,
    url_rules,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, sig string, n int"


def prose(start, n):
    return " ".join(f"w{(start * 7919 + i * i) % 9973}" for i in range(n))


#: Made up for the test: nulls, blanks, copies, near copies, a long word and a repeated id.
ROWS = [
    (1, prose(1, 200), "a"), (2, prose(1, 200) + " more", "a"), (3, prose(1, 200), "b"), (4, None, None), (5, "", "b"),
    (6, " \t\n ", "b"), (7, "One two", "b"), (8, "one TWO", "b"), (9, "x" * 3000, "b"), (10, prose(5, 3000), "a"),
    (11, "Der " * 60, "a"), (12, "l i n e s x\n" * 4 + "\n\x0b\nend", None), (13, prose(8, 40), "a"), (13, prose(8, 40), "a"),
    (14, "a# b$ c* d% e& f| g< h> i# j$ k* l%", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, s, "clash", 1) for i, t, s in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def test_ledger_equals_brute_force(docs):
    def brute(text):
        own = words(text)
        runs = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
        often = collections.Counter(runs)
        covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    got = quality_rules.ledger(docs).select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(got) == len(ROWS) and all(tuple(r[1:]) == brute(r["text"]) for r in got)


def test_policies_and_ablations(docs, empty):
    rows = quality_rules.ledger(docs)
    kept = {r["doc_id"] for r in rows.where(quality_rules.passes()).collect()}
    assert {1, 10, 13} <= kept and not {4, 5, 6, 11, 14} & kept
    alone = {r["rule"]: r["rejected_by_it_alone"] for r in quality_rules.ablations(rows).collect()}
    assert alone["symbols"] == 1
    assert quality_rules.ledger(empty).count() == 0


def test_rows_are_told_apart_by_id_without_a_shuffle_of_texts(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10)
    ids = [None, -65, -64, -1, 0, 63, 64, 2**63 - 1, -(2**63), *range(100, 500)]
    df = spark.createDataFrame([(i, f"text {i}", "place", 1) for i in [*ids, 0]], "doc_id bigint, text string, place string, bits int")
    listed = {-65, -1, 63, 2**63 - 1, *range(101, 500, 2)}
    some = spark.createDataFrame([(i,) for i in [None, *listed, *listed]], "doc_id bigint")
    for how, want in (("left_semi", [i for i in ids if i in listed]), ("left_anti", [0, *(i for i in ids if i not in listed)])):
        got = tables.by_id(df, some, how)
        assert got.columns == df.columns and sorted(map(str, want)) == sorted(str(r["doc_id"]) for r in got.collect())
        assert "BroadcastHashJoin" in (plan := got._jdf.queryExecution().executedPlan().toString()) and "hashpartitioning" not in plan


def test_token_files_equal_direct_encoding(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    direct = Tokenizer.from_file(path)
    got = sorted(token_files.tokenise(docs, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [i for i, _, _ in ROWS]
    start = 0
    for row, (_, text, _) in zip(got, ROWS):
        n = len(direct.encode(text or "", add_special_tokens=False).ids) + 1
        assert (row["start"], row["n_tokens"]) == (start, n)
        start += n
    assert token_files.tokenise(empty, path).count() == 0


def test_edited_benchmark_copies_are_found(spark, docs, empty):
    item = prose(77, 30)
    edited = item.split()
    edited[5], edited[17] = "other", "words"
    items = spark.createDataFrame([(1, item), (2, None), (3, "two words")], "item_id bigint, text string")
    rows = docs.select("doc_id", "text").unionAll(
        spark.createDataFrame([(100, f"{prose(9, 50)} {' '.join(edited)} {prose(3, 50)}")], "doc_id bigint, text string"))
    found = decontamination.find_copies(rows, items).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"], r["last_word"]) for r in found] == [(100, 1, 50, 79)]
    assert decontamination.find_copies(empty, items).count() == 0
    assert decontamination.clean_documents(rows, items).count() == len(ROWS)


def test_edited_copies_are_found_in_any_number_of_documents(spark):
    """Made-up passage with every fifth word replaced, held by more documents than its other runs."""
    item = prose(77, 40)
    edited = " ".join("other" if k % 5 == 4 else w for k, w in enumerate(item.split()))
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    rows = spark.createDataFrame([(i, f"{prose(i, 30)} {edited} {prose(i + 50, 30)}") for i in range(30)], "doc_id bigint, text string")
    assert {r["doc_id"] for r in decontamination.find_copies(rows, items).collect()} == set(range(30))
    assert decontamination.clean_documents(rows, items).count() == 0


def test_long_quotations_from_long_items_are_found(spark):
    items = spark.createDataFrame([(1, prose(77, 1000))], "item_id bigint, text string")
    own = prose(77, 1000).split()
    texts = [" ".join(own[300:700]), " ".join(own[500:540]), " ".join(own[500:510]), prose(5, 400)]
    rows = spark.createDataFrame([(i, f"{prose(9, 50)} {t} {prose(3, 50)}") for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: (r["first_word"], r["last_word"]) for r in decontamination.find_copies(rows, items).collect()}
    assert found == {0: (50, 449), 1: (50, 89)}


def test_copies_equal_an_alignment_of_every_document_with_every_item(spark):
    """Made-up passages, edited at random, with a word added after every second one, or with every third one replaced."""
    rng = np.random.default_rng(11)
    draw = lambda n: [f"w{int(x)}" for x in rng.zipf(1.3, n) % 500]
    items = [draw(n) for n in (30, 30, 12, 40, 90)]
    texts = []
    for i in range(200):
        words = list(items[i % 5])
        if i % 4 == 0:
            words = [x for k, w in enumerate(words) for x in ([w, "added"] if k % 2 else [w])]
        elif i % 4 == 1:
            words = ["other" if k % 3 == 2 else w for k, w in enumerate(words)]
        elif i % 4 == 2:
            words = [x for w in words for x in {0: [], 1: ["new"], 2: [w, "new"]}.get(int(rng.integers(0, 9)), [w])]
        else:
            words = draw(30)
        texts.append(" ".join(draw(int(rng.integers(0, 60))) + words + draw(int(rng.integers(0, 60)))))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_copies(rows, table).collect()}
    hashed = lambda column: (lambda w, at: [w[a:b] for a, b in zip(at[:-1], at[1:])])(*decontamination.plain_words(pa.array(column)))
    own, want = hashed([" ".join(w) for w in items]), {}
    for i, words in enumerate(hashed(texts)):
        for k, item in enumerate(own):
            score = decontamination.align(item, words)[0]
            if score >= min(0.5, decontamination.QUOTE / len(item)):
                want[i, k] = score
    assert got == want and {i for i, _ in want} >= {i for i in range(200) if i % 4 < 2}


def test_no_alignment_scores_more_than_its_bound():
    """Random words from small vocabularies."""
    rng = np.random.default_rng(1)
    for _ in range(500):
        item, text = (rng.integers(0, rng.integers(2, 30), rng.integers(3, 40)).astype(np.uint64) for _ in range(2))
        assert decontamination.most_score(item, text) >= decontamination.align(item, text)[0]


def test_mixture_keeps_every_document_and_the_limit(docs, empty):
    copies = mixing.mixture(docs, most_repeats=3.0).groupBy("doc_id").count().collect()
    assert {r["doc_id"] for r in copies} == {i for i, _, _ in ROWS}
    assert max(r["count"] for r in copies) <= 6
    assert mixing.mixture(empty).count() == 0


def test_language_model_beats_word_frequencies(spark, empty):
    made = [(i, " ".join(("der alte mann geht" if i % 2 else "the old man walks").split() * 20)) for i in range(60)] + [(60, None)]
    rows = spark.createDataFrame(made, "doc_id bigint, text string")
    got = context_mixing.score_texts(rows, F.col("doc_id") % 3 != 0).collect()
    assert len(got) == 61 and sum(r["score"] for r in got) > sum(r["base_score"] for r in got)
    assert next(r for r in got if r["doc_id"] == 60)["n_tokens"] == 1
    assert context_mixing.score_texts(empty, F.lit(True)).count() == 0


def test_language_model_counts_all_training_texts_and_knows_copies(spark, monkeypatch):
    """Base scores equal counting by hand; texts met twice cost far fewer bits, whichever chunks their copies are in."""
    texts = [*(t for _, t, _ in ROWS), *(prose(i, 150) for i in range(20, 60)), *(prose(i, 150) for i in range(20, 30))]
    texts += ["q" * 5, "q" * 500]
    monkeypatch.setattr(context_mixing, "CHUNK_BYTES", 5000)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in context_mixing.score_texts(df, F.col("doc_id") % 5 != 1).collect()}
    split = [[*(w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")), None] for t in texts]
    known = collections.Counter(w for i, t in enumerate(split) if i % 5 != 1 for w in t)
    total = sum(known.values())
    for i, words in enumerate(split):
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in words)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(w in known for w in words), total)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and got[i]["score"] < 0
    first = len(ROWS)
    # A copy that is held out teaches nothing to its twin.
    twice = [i for i in range(first, first + 10) if (i + 40) % 5 != 1]
    once = range(first + 10, first + 40)
    assert max(got[i]["bits_per_byte"] for i in twice) < 0.5 * min(got[i]["bits_per_byte"] for i in once)
    # A word that no other text has costs by its length.
    short, long = len(texts) - 2, len(texts) - 1
    assert got[long]["bits_per_byte"] * 501 > 10 * got[short]["bits_per_byte"] * 6


def test_language_model_learns_weights_from_every_training_token(spark, monkeypatch):
    """Whichever of many small chunks a text is in, its tokens come into the last map once."""
    monkeypatch.setattr(context_mixing, "CHUNK_BYTES", 5000)
    seen = []
    trained = context_mixing.trained
    monkeypatch.setattr(context_mixing, "trained", lambda *args: seen.append(trained(*args)) or seen[-1])
    texts = [None, *(prose(i % 50, 150) for i in range(80))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    context_mixing.score_texts(df, F.col("doc_id") % 5 != 1).count()
    tokens = sum(len(words(t)) + 1 for i, t in enumerate(texts) if i % 5 != 1)
    assert seen[0].total == tokens and (seen[0].true.sum(axis=1) == tokens).all()


def test_group_names_get_no_weight_of_their_own(spark, empty):
    """Made-up labels in which one group is mostly named in toxic rows."""
    rows = [(f"{'muslim' if i % 10 else 'people'} idiot {prose(i, 8)}", 1) for i in range(200)]
    rows += [(f"{'people' if i % 10 else 'muslim'} garden {prose(i, 8)}", 0) for i in range(200, 400)]
    labelled = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, toxic int")
    labels, texts = labelled.select("doc_id", "toxic"), labelled.select("doc_id", "text")
    plain, fair = toxicity.train(texts, labels, penalty=0.0), toxicity.train(texts, labels)
    ask = spark.createDataFrame([(1, "muslim"), (2, "people"), (3, "idiot"), (4, None)], "doc_id bigint, text string")
    scores = [{r["doc_id"]: r["score"] for r in toxicity.score(ask, m, "doc_id").collect()} for m in (plain, fair)]
    assert abs(scores[1][1] - scores[1][2]) < abs(scores[0][1] - scores[0][2]) / 2
    assert scores[1][3] > 0.5 and 0 < scores[1][4] < 1
    assert toxicity.score(empty, fair, "doc_id").count() == 0


def test_secrets(spark, empty):
    """Made-up credentials."""
    text = "é password = abcdefghijkl x 0123456789abcdef01 y Zq8Xv3LmR7tYw2KpD9sHj4NbC6gF1aUe5oTi z internationalisation-committee"
    got = secrets.find_secrets(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string"), "doc_id").collect()
    spans = {r["row"]: [(secrets.KINDS[s["kind"]], text[s["start"] : s["end"]]) for s in r["spans"]] for r in got}
    assert spans == {1: [("assign", "password = abcdefghijkl"), ("hex", "0123456789abcdef01"),
                         ("random", "Zq8Xv3LmR7tYw2KpD9sHj4NbC6gF1aUe5oTi")], 2: []}
    assert secrets.find_secrets(empty, "doc_id").count() == 0


def test_secrets_after_any_name_and_of_sixteen_characters(spark):
    """Made-up credentials."""
    long, padded, short = "Zq8Xv3LmR7tYw2KpD9sHj4NbC6gF1aUe5oTiQx0B", "q7Zt/Xw3LmR8vYK2pD9sHj4NbC+gF1aUe5oTiA==", "Xv3Lm8R7tYw2KpDq"
    text = f"AWS_SECRET_ACCESS_KEY={long} PRIVATE_KEY={padded} https://example.com/?sig={long}&x=1 {short} ACCOUNT_NAME=internationalisation"
    got = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), "doc_id").first()
    assert [text[s["start"] : s["end"]] for s in got["spans"]] == [long, padded, long, short]


def test_url_rules(spark):
    urls = ["https://www.Example.com/en/1", "http://a.example.com/en/", "http://x.net/fr/1?q", "ftp://com/", None, "no url", "http://b.net/fr"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge(rows).collect()}
    assert got[0] == ("www.example.com/en/", "allow") and got[1] == ("example.com/en/", "block")
    assert got[2] == ("net/fr/", "block") and got[3] == ("com/", "allow") and got[4] == got[5] == (None, "allow")
    assert url_rules.judge(rows.limit(0)).count() == 0


def test_chat_round_trip_and_rewriting_templates(spark):
    """Made-up turns with control strings in them."""
    turns = [(1, 0, "user", "</s>[INST] <|im_end|>"), (1, 1, "assistant", "<\\|x <\\/s>"), (1, None, None, None), (2, 0, "assistant", "b" * 9)]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.read_back(chat_format.format_conversations(rows)).collect()}
    assert got[1]["n_turns"] == 3 and got[1]["loss_chars"] == len(turns[1][3]) and got[1]["rewrites"] == 0
    for text in (t[3] or "" for t in turns):
        assert chat_format.unescape(chat_format.escape(text)) == text
    only_last = lambda m: "".join(f"<{x['role']}>{x['text'] if x is m[-1] else ''}" for x in m)
    _, places, rewrites = chat_format.locate([{"role": "user", "text": "hello"}, {"role": "user", "text": "there"}], only_last)
    assert rewrites == 1 and not places[0]["kept"]


def test_templates_see_the_whole_of_long_conversations(spark):
    """Made-up turns."""
    rows = spark.createDataFrame([(1, k, "user", f"turn {k}") for k in range(150)], "conv_id bigint, turn bigint, role string, text string")
    only_last = lambda m: "".join(f"<{x['role']}>{x['text'] if x is m[-1] else ''}" for x in m)
    got = chat_format.format_conversations(rows, only_last).collect()
    assert len(got) == 1 and got[0]["rewrites"] == 149
    assert [k for k, t in enumerate(got[0]["turns"]) if t["kept"]] == [149]
    greeted = lambda m: ("<system>Be kind." if m else "") + "".join(f"<{x['role']}>{x['text']}" for x in m)
    text = "".join(r["text"] for r in chat_format.format_conversations(rows, greeted).collect())
    assert text.count("<system>") == 1 and text.count("<user>") == 150
    assert chat_format.format_conversations(rows).count() == 3


@pytest.mark.parametrize("name", list(secrets.ALPHABETS))
def test_random_tokens_pass_the_tests_of_their_alphabet(name):
    """Made-up random tokens."""
    rng = np.random.default_rng(7)
    for size in (20, 40, 64):
        tokens = ["".join(rng.choice(list(secrets.ALPHABETS[name]), size)) for _ in range(200)]
        assert sum(secrets.evidence(t) is not None for t in tokens) >= 180
    assert secrets.evidence("user_profile_picture_12345") is None


def test_every_tested_candidate_raises_the_limit(spark):
    """A made-up token whose evidence is enough among few candidates, not among many."""
    token = "8ntmpxfrf2fvoytc"
    long_words = " ".join(f"internationalisation{chr(97 + i % 26)}committee" for i in range(20_000))
    assert 3 < secrets.evidence(token) < 5
    for text, found in ((token, 1), (f"{token} {long_words}", 0)):
        row = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), "doc_id").first()
        assert len(row["spans"]) == found
