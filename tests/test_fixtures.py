"""Golden tests on small inputs built here, including odd rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.operators import cdc, combine, ingest, layout, transforms, words
from tidewater.plans import cdc as cdc_plans
from tidewater.plans import windows

UTC = dt.timezone.utc
READING = "seq bigint, id string, ts bigint, vc int, arrived_at timestamp"


def at(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


def readings(spark, rows):
    """Rows of (id, ts, vc) in arrival order; seq is the position, arrived_at is ts seconds."""
    data = [(i + 1, r[0], r[1], r[2], at(r[1] if r[1] is not None else 0)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, READING)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# --- words ---------------------------------------------------------------------------

WORDS = ["hello river", "hello world", "hello spark", "hello pump", "hello gauge"]


def test_word_totals(spark):
    lines = spark.createDataFrame([(w,) for w in WORDS], "value string")
    got = dict(words.word_totals(words.tokenize(lines, [])).collect())
    assert got == {"hello": 5, "river": 1, "world": 1, "spark": 1, "pump": 1, "gauge": 1}


def test_running_word_counts(spark):
    lines = spark.createDataFrame([(w,) for w in WORDS], "value string")
    got = rows(words.running_word_counts(words.tokenize(lines, [])), "word", "cnt")
    assert len(got) == 10
    assert [c for w, c in got if w == "hello"] == [1, 2, 3, 4, 5]


def test_running_word_counts_in_small_pieces(spark):
    lines = spark.createDataFrame([("a a a a a a a b",), ("a",)], "value string")
    got = rows(words.running_word_counts(words.tokenize(lines, []), piece=3), "word", "cnt")
    assert got == [("a", i) for i in range(1, 9)] + [("b", 1)]


def test_tokens_follow_single_space_rules(spark):
    lines = spark.createDataFrame([(1, " a  b  "), (2, ""), (3, "  "), (4, "x\ty,")], "n int, value string")
    got = {}
    for r in words.tokenize(lines, ["n"]).collect():
        got.setdefault(r["n"], []).append((r["pos"], r["word"]))
    assert [w for _, w in sorted(got[1])] == ["", "a", "", "b"]
    assert got[2] == [(0, "")]
    assert 3 not in got
    assert got[4] == [(0, "x\ty,")]


# --- parsing -----------------------------------------------------------------------

def test_parse_lines_accepts_and_rejects(spark):
    values = [
        "s1,1,2,extra", "s1,+1,2", "s1,1", "s1, 1,2", "s1,1,2.0", "s1,1,2147483648",
        "s1,1,2\r", "", "﻿s1,5,6", ",7,8", "s1,99999999999999999999,1", "s1,-3,-4",
    ]
    lines = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    parsed = {r["n"]: r for r in ingest.parse_lines(lines, ["n"]).collect()}
    assert (parsed[0]["id"], parsed[0]["ts"], parsed[0]["vc"]) == ("s1", 1, 2)
    assert (parsed[1]["id"], parsed[1]["ts"], parsed[1]["vc"]) == ("s1", 1, 2)
    assert [parsed[i]["reason"] for i in range(2, 8)] == ["fields", "ts", "vc", "vc", "vc", "fields"]
    assert parsed[8]["id"] == "﻿s1" and parsed[8]["reason"] is None
    assert parsed[9]["id"] == "" and parsed[9]["reason"] is None
    assert parsed[10]["reason"] == "ts"
    assert (parsed[11]["ts"], parsed[11]["vc"]) == (-3, -4)
    rejects = ingest.rejected_lines(lines, ["n"]).collect()
    assert {r["n"] for r in rejects} == {2, 3, 4, 5, 6, 7, 10}
    assert {r["value"] for r in rejects if r["n"] == 6} == {"s1,1,2\r"}


# --- stateless transforms ------------------------------------------------------------

THREE = [("s1", 1, 1), ("s2", 2, 2), ("s3", 3, 3)]


def test_project_filter_flat_map_route(spark):
    df = readings(spark, THREE + [(None, 4, None)])
    assert rows(transforms.project(df, "id").where("id IS NOT NULL"), "id") == [("s1",), ("s2",), ("s3",)]
    assert rows(transforms.filter_rows(df, F.col("vc") != 3), "id") == [("s1",), ("s2",)]
    assert rows(transforms.filter_by_id(df, "s1"), "id", "ts", "vc") == [("s1", 1, 1)]
    flat = transforms.flat_map(df, ["seq"], transforms.sensor_flat_map_outputs())
    assert sorted(r["value"] for r in flat.collect()) == [1, 2, 33]
    routed = transforms.route(df, [("s1", F.col("id") == "s1"), ("s2", F.col("id") == "s2")])
    assert rows(routed, "seq", "route") == [(1, "s1"), (2, "s2"), (3, "main"), (4, "main")]


def test_parity_split_keeps_sign_of_remainder(spark):
    df = spark.createDataFrame([(v,) for v in [-3, -2, 0, 1, None]], "vc int")
    out = transforms.split_by_predicates(df, transforms.parity_branches(F.col("vc")))
    assert rows(out, "branch", "vc") == [("even", -2), ("even", 0), ("odd", 1)]


def test_partition_custom_wraps_negative_shards(spark):
    df = spark.createDataFrame([(v,) for v in [-3, -2, 0, 1, None]], "vc int")
    out = layout.partition_custom(df, F.col("vc"), 2)
    placed = out.select("vc", "shard", F.spark_partition_id().alias("p")).collect()
    assert {r["vc"]: r["shard"] for r in placed} == {-3: 1, -2: 0, 0: 0, 1: 1, None: 0}
    assert all(r["shard"] == r["p"] for r in placed)


# --- combine -------------------------------------------------------------------------

def test_union_and_co_map(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    b = spark.createDataFrame([(11,), (22,), (33,)], "v int")
    assert sorted(r.v for r in combine.union_all(a, b, a).collect()) == [1, 1, 2, 2, 3, 3, 11, 22, 33]
    s = spark.createDataFrame([("a",), ("b",), ("c",)], "s string")
    merged = combine.co_map(a, [F.col("v").cast("string").alias("x")], s, [F.col("s").alias("x")])
    assert sorted(r.x for r in merged.collect()) == ["1", "2", "3", "a", "b", "c"]


@pytest.mark.parametrize("shares,per_salt", [(0, 2_000_000), (4, 2_000_000), (1000, 2_000_000), (3, 1)])
def test_keyed_join_pairs(spark, shares, per_salt):
    left = spark.createDataFrame([(1, "a1"), (1, "a2"), (2, "b"), (3, "c"), (None, "z")], "id int, a string")
    right = spark.createDataFrame(
        [(1, "aa1", 1), (1, "aa2", 2), (2, "bb", 1), (3, "cc", 1), (None, "zz", 0)], "id int, b string, n int"
    )
    out = combine.keyed_join(left, right, "id", shares=shares, salt_from=["a"], rows_per_salt=per_salt)
    assert rows(out, "a", "b") == [("a1", "aa1"), ("a1", "aa2"), ("a2", "aa1"), ("a2", "aa2"), ("b", "bb"), ("c", "cc")]


def test_a_key_with_a_hundredth_of_the_rows_is_split(spark):
    df = spark.range(10_000).select(F.when(F.col("id") < 100, -1).when(F.col("id") < 3_400, -2).otherwise(F.col("id")).alias("k"))
    assert rows(combine.hot_keys(df, "k", 1000), "k", "__filled") == [(-2, 330), (-1, 10)]


# --- running aggregates ----------------------------------------------------------------

FOUR = [("s1", 1, 1), ("s1", 11, 11), ("s2", 2, 2), ("s3", 3, 3)]
TIES = [("k", 10, 5), ("k", 20, 9), ("k", 30, 9), ("k", 5, 2)]


@pytest.mark.parametrize("chunk", [1, 2, 1000])
def test_running_aggregates_four_readings(spark, chunk):
    df = readings(spark, FOUR)

    def second(out, *c):
        return rows(out.where("seq = 2"), *c)[0]

    assert second(windows.running_sum(df, chunk), "id", "ts", "vc_sum") == ("s1", 1, 12)
    assert second(windows.running_extreme(df, "max", chunk), "id", "ts", "vc_max") == ("s1", 1, 11)
    assert second(windows.running_extreme(df, "min", chunk), "id", "ts", "vc_min") == ("s1", 1, 1)
    assert second(windows.running_max_row(df, chunk), "id", "ts", "vc") == ("s1", 11, 11)
    assert second(windows.running_reduce(df, chunk), "id", "ts", "vc_sum") == ("s1", 11, 12)


@pytest.mark.parametrize("chunk", [1, 3, 1000])
def test_running_aggregates_ties_and_falling_ts(spark, chunk):
    df = readings(spark, TIES)
    assert rows(windows.running_sum(df, chunk), "seq", "ts", "vc_sum") == [(1, 10, 5), (2, 10, 14), (3, 10, 23), (4, 10, 25)]
    assert rows(windows.running_extreme(df, "max", chunk), "seq", "ts", "vc_max") == [(1, 10, 5), (2, 10, 9), (3, 10, 9), (4, 10, 9)]
    assert rows(windows.running_extreme(df, "min", chunk), "seq", "ts", "vc_min") == [(1, 10, 5), (2, 10, 5), (3, 10, 5), (4, 10, 2)]
    assert rows(windows.running_max_row(df, chunk), "seq", "ts", "vc") == [(1, 10, 5), (2, 20, 9), (3, 20, 9), (4, 20, 9)]
    assert rows(windows.running_reduce(df, chunk), "seq", "ts", "vc_sum") == [(1, 10, 5), (2, 20, 14), (3, 30, 23), (4, 5, 25)]


def test_running_max_row_holds_first_row_while_all_null(spark):
    df = readings(spark, [("k", 1, None), ("k", 2, None), ("k", 3, 4), (None, 5, None)])
    got = rows(windows.running_max_row(df, 1), "seq", "held_seq", "ts", "vc")
    assert got == [(1, 1, 1, None), (2, 1, 1, None), (3, 3, 3, 4), (4, 4, 5, None)]


# --- windows -------------------------------------------------------------------------

TIMED = [("s1", 0, 10), ("s2", 1, 2), ("s1", 2, 1), ("s1", 7, 1), ("s1", 13, 2), ("s1", 15, 3), ("s1", 21, 4)]


def spans(df, start, end, *extra):
    return sorted(
        (r["id"], int(r[start].timestamp()), int(r[end].timestamp()), *[r[c] for c in extra]) for r in df.collect()
    )


def test_tumbling_window(spark):
    out = windows.window_counts(readings(spark, TIMED), "5 seconds")
    assert spans(out, "window_start", "window_end", "row_count", "vc_sum") == [
        ("s1", 0, 5, 2, 11), ("s1", 5, 10, 1, 1), ("s1", 10, 15, 1, 2), ("s1", 15, 20, 1, 3),
        ("s1", 20, 25, 1, 4), ("s2", 0, 5, 1, 2),
    ]


def test_sliding_window(spark):
    out = windows.window_counts(readings(spark, TIMED), "10 seconds", "5 seconds")
    assert spans(out, "window_start", "window_end", "row_count", "vc_sum") == [
        ("s1", -5, 5, 2, 11), ("s1", 0, 10, 3, 12), ("s1", 5, 15, 2, 3), ("s1", 10, 20, 2, 5),
        ("s1", 15, 25, 2, 7), ("s1", 20, 30, 1, 4), ("s2", -5, 5, 1, 2), ("s2", 0, 10, 1, 2),
    ]


@pytest.mark.parametrize("chunk", [1, 2, 1000])
def test_session_windows(spark, chunk):
    out = windows.gap_sessions(readings(spark, TIMED), 5, chunk)
    assert spans(out, "session_start", "session_end", "row_count", "vc_sum") == [
        ("s1", 0, 12, 3, 12), ("s1", 13, 20, 2, 5), ("s1", 21, 26, 1, 4), ("s2", 1, 6, 1, 2),
    ]


@pytest.mark.parametrize("chunk", [1, 1000])
def test_dynamic_session_windows_and_rejects(spark, chunk):
    df = readings(spark, TIMED + [("s1", 30, 0), ("s1", 31, -1), ("s1", 32, None)])
    out, rejects = windows.vc_gap_sessions(df, chunk)
    assert spans(out, "session_start", "session_end", "row_count", "vc_sum") == [
        ("s1", 0, 10, 3, 12), ("s1", 13, 18, 2, 5), ("s1", 21, 25, 1, 4), ("s2", 1, 3, 1, 2),
    ]
    assert sorted(r["ts"] for r in rejects.collect()) == [30, 31, 32]


@pytest.mark.parametrize("chunk", [1, 1000])
def test_count_windows(spark, chunk):
    df = readings(spark, TIMED)
    out = windows.reading_count_windows(df, 5, chunk)
    assert rows(out, "id", "window_no", "first_seq", "last_seq", "vc_sum") == [("s1", 0, 1, 6, 17)]
    slid = windows.reading_sliding_count_windows(df, 5, 2, chunk)
    assert rows(slid, "id", "rn", "row_count", "vc_sum", "last_seq") == [
        ("s1", 2, 2, 11, 3), ("s1", 4, 4, 14, 5), ("s1", 6, 5, 11, 7),
    ]


def test_window_all(spark):
    out = windows.all_sensor_windows(readings(spark, TIMED + [(None, 3, 5)]), "10 seconds")
    got = sorted((int(r["window_start"].timestamp()), r["row_count"], r["distinct_ids"], r["vc_sum"]) for r in out.collect())
    assert got == [(0, 5, 2, 19), (10, 2, 1, 5), (20, 1, 1, 4)]


def test_triggered_totals(spark):
    out = windows.triggered_totals(readings(spark, TIMED), windows.every_nth(2), 1)
    assert rows(out, "id", "row_count", "vc_sum") == [("s1", 2, 11), ("s1", 4, 14), ("s1", 6, 21)]


# --- change data capture ---------------------------------------------------------------

def envelope(pos, op, before, after):
    return json.dumps({
        "before": before, "after": after, "op": op, "ts_ms": pos,
        "source": {"db": "shop", "table": "tags", "file": "mysql-bin.000001", "pos": pos, "row": 0, "snapshot": "false"},
    })


CHANGES = [
    (1, "r", None, {"id": 1, "tags": "a"}),
    (2, "r", None, {"id": 2, "tags": "b"}),
    (3, "u", {"id": 2, "tags": "b"}, {"id": 2, "tags": "c"}),
    (4, "c", None, {"id": 3, "tags": None}),
    (5, "d", {"id": 1, "tags": "a"}, None),
    (6, "u", {"id": 2, "tags": "c"}, {"id": 4, "tags": "c"}),
]


@pytest.fixture()
def tag_changes(spark):
    env = [("cdc_src.shop.tags", at(p), envelope(p, op, b, a)) for p, op, b, a in CHANGES]
    env += [("cdc_src.shop.tags", at(9), envelope(3, "u", {"id": 2, "tags": "b"}, {"id": 2, "tags": "c"}))]  # a replay
    env += [("cdc_src.shop.tags", at(10), None), ("cdc_src", at(11), json.dumps({"historyRecord": "{}"}))]
    envelopes = spark.createDataFrame(env, "capture_topic string, captured_at timestamp, envelope string")
    empty = spark.createDataFrame([], "id bigint, tags string")
    return envelopes, cdc_plans.capture(empty, envelopes, ["shop"], ["shop.tags"], "id bigint, tags string", ["id", "tags"], "text")


def test_changelog_kinds_and_current_table(spark, tag_changes):
    _, changes = tag_changes
    log = cdc.changelog(changes, ["id", "tags"])
    got = sorted((r["pos"], r["step"], r["row_kind"], r["id"], r["tags"]) for r in log.collect())
    assert got == [
        (1, 0, "+I", 1, "a"), (2, 0, "+I", 2, "b"), (3, 0, "-U", 2, "b"), (3, 1, "+U", 2, "c"),
        (4, 0, "+I", 3, None), (5, 0, "-D", 1, "a"), (6, 0, "-U", 2, "c"), (6, 1, "+U", 4, "c"),
    ]
    assert rows(cdc.current_table(log, "id", ["id", "tags"]), "id", "tags") == [(3, None), (4, "c")]
    flagged = rows(cdc.last_per_key(log, "id", ["id", "tags"]), "id", "tags", "deleted")
    assert flagged == [(1, "a", True), (2, "c", True), (3, None, False), (4, "c", False)]


def test_compact_json_leaves_out_nulls(spark, tag_changes):
    envelopes, _ = tag_changes
    changes = cdc.decode(envelopes)
    out = {r["pos"]: json.loads(r["j"]) for r in changes.select("pos", cdc.compact_json(changes).alias("j")).collect()}
    assert len(out) == 6
    assert out[4] == {"db": "shop", "tableName": "tags", "after": {"id": 3}, "op": "c"}
    assert out[5] == {"db": "shop", "tableName": "tags", "before": {"id": 1, "tags": "a"}, "op": "d"}


def test_compact_json_keeps_columns_of_any_table(spark):
    after = {"a": 1, "b": None, "c": {"d": None, "e": [1.5, None]}, "big": 9007199254740993}
    envelope = {"before": None, "after": after, "op": "c", "source": {"db": "x", "table": "y", "file": "f", "pos": 1, "row": 0}}
    df = spark.createDataFrame([("cap.x.y", json.dumps(envelope))], "capture_topic string, envelope string")
    changes = cdc.decode(df)
    got = json.loads(changes.select(cdc.compact_json(changes)).first()[0])
    del after["b"]
    assert got == {"db": "x", "tableName": "y", "after": after, "op": "c"}


def test_upsert_messages(spark, tag_changes):
    _, changes = tag_changes
    msgs = cdc.upsert_messages(changes, "id", ["id", "tags"]).collect()
    got = sorted(
        (r["pos"], r["step"], json.loads(r["key"].decode()), None if r["value"] is None else json.loads(r["value"].decode()))
        for r in msgs
    )
    assert got == [
        (1, 0, {"id": 1}, {"id": 1, "tags": "a"}),
        (2, 0, {"id": 2}, {"id": 2, "tags": "b"}),
        (3, 1, {"id": 2}, {"id": 2, "tags": "c"}),
        (4, 0, {"id": 3}, {"id": 3, "tags": None}),
        (5, 0, {"id": 1}, None),
        (6, 0, {"id": 2}, None),
        (6, 1, {"id": 4}, {"id": 4, "tags": "c"}),
    ]
    assert sum(1 for g in got if g[3] is not None) == 5


def test_parse_can_fail_on_the_first_bad_line(spark):
    good = spark.createDataFrame([("s1,1,2",)], "value string")
    assert ingest.valid_readings(good, [], on_invalid="fail").count() == 1
    bad = spark.createDataFrame([("s1,1,2",), ("s1, 1,2",)], "value string")
    with pytest.raises(Exception, match="invalid sensor line"):
        ingest.valid_readings(bad, [], on_invalid="fail").collect()


def test_sessions_can_fail_on_a_non_positive_gap(spark):
    from tidewater.operators import windows as win

    df = readings(spark, [("s1", 1, 2), ("s1", 2, 0)])
    ok, _ = win.split_by_gap(df, F.col("vc"), on_invalid="fail")
    with pytest.raises(Exception, match="session gap must be positive"):
        ok.collect()


def test_record_id_header(spark):
    from tidewater.sinks import topics

    lines = spark.createDataFrame([("f", 1, "s1,1,2"), ("f", 2, "")], "file_name string, line_no int, value string")
    msgs = topics.messages(lines, "t", F.col("value"), carry=["file_name", "line_no"])
    out = topics.with_record_id(msgs, ["file_name", "line_no"]).collect()
    ids = [r.headers[0].value for r in out]
    assert len(set(ids)) == 2 and all(r.headers[0].key == "record-id" for r in out)


def test_process_windows_sees_each_window_whole(spark):
    import pandas as pd

    from tidewater.operators import windows as win

    def report(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.sort_values("seq")
        return pd.DataFrame(
            {
                "id": [rows["id"].iloc[0]],
                "start": [int(rows["window_start"].iloc[0].timestamp())],
                "n": [len(rows)],
                "seqs": [",".join(str(s) for s in rows["seq"])],
            }
        )

    out = win.process_windows(readings(spark, TIMED), ["id"], "arrived_at", "10 seconds", report,
                              "id string, start long, n long, seqs string")
    assert rows(out, "id", "start", "n", "seqs") == [
        ("s1", 0, 3, "1,3,4"), ("s1", 10, 2, "5,6"), ("s1", 20, 1, "7"), ("s2", 0, 1, "2"),
    ]
