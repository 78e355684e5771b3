"""Property tests: chunked scans against plain Python models on generated readings.

Generated keys include a hot key and nulls; small ``rows_per_chunk`` values force keys
across many chunks.
"""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.plans import windows

READING = "seq bigint, id string, ts bigint, vc int, arrived_at timestamp"

rows = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
        st.integers(0, 40),
        st.one_of(st.none(), st.integers(-3, 9)),
    ),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, data):
    out = [
        (i + 1, k, t, v, dt.datetime.fromtimestamp(t, dt.timezone.utc)) for i, (k, t, v) in enumerate(data)
    ]
    return spark.createDataFrame(out, READING)


def by_key(data):
    groups = defaultdict(list)
    for i, (k, t, v) in enumerate(data):
        groups[k].append((i + 1, t, v))
    return groups


@SETTINGS
@given(data=rows, chunk=st.sampled_from([1, 2, 5, 1000]))
def test_running_sum_and_max(spark, data, chunk):
    want_sum, want_max = {}, {}
    for k, items in by_key(data).items():
        total, top = None, None
        for seq, _, v in items:
            if v is not None:
                total = (total or 0) + v
                top = v if top is None else max(top, v)
            want_sum[seq], want_max[seq] = total, top
    df = frame(spark, data)
    assert {r.seq: r.vc_sum for r in windows.running_sum(df, chunk).collect()} == want_sum
    assert {r.seq: r.vc_max for r in windows.running_extreme(df, "max", chunk).collect()} == want_max


@SETTINGS
@given(data=rows, chunk=st.sampled_from([1, 3, 1000]), gap=st.integers(1, 6))
def test_constant_gap_sessions(spark, data, chunk, gap):
    want = set()
    for k, items in by_key(data).items():
        items = sorted(items, key=lambda x: (x[1], x[0]))
        sessions = []
        for seq, t, v in items:
            if sessions and t <= sessions[-1][1]:
                s = sessions[-1]
                sessions[-1] = [s[0], max(s[1], t + gap), s[2] + 1, s[3] if v is None else (s[3] or 0) + v]
            else:
                sessions.append([t, t + gap, 1, v])
        want |= {(k, s[0], s[1], s[2], s[3]) for s in sessions}
    out = windows.gap_sessions(frame(spark, data), gap, chunk)
    got = {
        (r.id, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.row_count, r.vc_sum)
        for r in out.collect()
    }
    assert got == want


@SETTINGS
@given(data=rows, chunk=st.sampled_from([1, 4, 1000]))
def test_vc_gap_sessions(spark, data, chunk):
    want = set()
    for k, items in by_key(data).items():
        items = sorted([x for x in items if x[2] is not None and x[2] > 0], key=lambda x: (x[1], x[0]))
        sessions = []
        for seq, t, v in items:
            if sessions and t <= sessions[-1][1]:
                s = sessions[-1]
                sessions[-1] = [s[0], max(s[1], t + v), s[2] + 1, s[3] + v]
            else:
                sessions.append([t, t + v, 1, v])
        want |= {(k, *s) for s in sessions}
    out, rejects = windows.vc_gap_sessions(frame(spark, data), chunk)
    got = {
        (r.id, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.row_count, r.vc_sum)
        for r in out.collect()
    }
    assert got == want
    assert rejects.count() == sum(1 for _, _, v in data if v is None or v <= 0)


@SETTINGS
@given(data=rows, chunk=st.sampled_from([1, 2, 1000]))
def test_count_windows(spark, data, chunk):
    tumbling, sliding = set(), set()
    for k, items in by_key(data).items():
        vals = [v for _, _, v in items]
        seqs = [s for s, _, _ in items]
        for w in range(len(items) // 5):
            part = [x for x in vals[5 * w: 5 * w + 5] if x is not None]
            tumbling.add((k, w, seqs[5 * w], seqs[5 * w + 4], sum(part) if part else None))
        for rn in range(2, len(items) + 1, 2):
            lo = max(0, rn - 5)
            part = [x for x in vals[lo:rn] if x is not None]
            sliding.add((k, rn, rn - lo, sum(part) if part else None, seqs[rn - 1]))
    df = frame(spark, data)
    assert {tuple(r) for r in windows.reading_count_windows(df, 5, chunk).collect()} == tumbling
    assert {tuple(r) for r in windows.reading_sliding_count_windows(df, 5, 2, chunk).collect()} == sliding


text_lines = st.lists(
    st.text(alphabet=st.sampled_from(["a", "b", " ", "\t", "\r", "\u00e9", "e", "\u0301", "\ufeff", ","]), max_size=8),
    min_size=1,
    max_size=12,
)


def python_tokens(line):
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


@SETTINGS
@given(lines=text_lines)
def test_tokens_and_running_counts_match_python(spark, lines):
    from collections import Counter

    from tidewater.operators import words

    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "n int, value string")
    toks = words.tokenize(df, ["n"])
    got = sorted((r.n, r.pos, r.word) for r in toks.collect())
    want = sorted((i, p, w) for i, v in enumerate(lines) for p, w in enumerate(python_tokens(v)))
    assert got == want
    counts = Counter(w for v in lines for w in python_tokens(v))
    running = Counter((r.word, r.cnt) for r in words.running_word_counts(toks, piece=2).collect())
    assert running == Counter((w, i) for w, c in counts.items() for i in range(1, c + 1))


@SETTINGS
@given(lines=text_lines, trailing=st.booleans())
def test_landed_file_lines_match_python(spark, lines, trailing):
    import os
    import tempfile

    from tidewater.sources import landing

    root = tempfile.mkdtemp(prefix="tidewater-test-")
    os.makedirs(f"{root}/d1/x")
    body = "\n".join(lines) + ("\n" if trailing else "")
    with open(f"{root}/d1/x/f.txt", "wb") as fh:
        fh.write(body.encode("utf-8"))
    got = sorted((r.line_no, r.value) for r in landing.read_landed_lines(spark, root).collect())
    want_lines = body.split("\n")
    if body.endswith("\n"):
        want_lines = want_lines[:-1]
    if body == "":
        want_lines = []
    assert got == sorted(enumerate(want_lines, start=1))
    assert {r.file_name for r in landing.read_landed_lines(spark, root).collect()} <= {"x/f.txt"}


change_ops = st.lists(
    st.tuples(st.sampled_from(["c", "u", "d", "k"]), st.integers(1, 4), st.sampled_from(["a", "b", None])),
    min_size=1,
    max_size=15,
)


@SETTINGS
@given(ops=change_ops, replay=st.booleans())
def test_current_table_matches_a_replayed_log(spark, ops, replay):
    """Random inserts, updates, key changes and deletes against a dict model of the table."""
    from test_fixtures import at, envelope

    from tidewater.operators import cdc as cdc_ops
    from tidewater.plans import cdc as cdc_plans

    table, changes, pos = {}, [], 0
    for op, key, tags in ops:
        pos += 1
        if op == "c" and key not in table:
            changes.append((pos, "c", None, {"id": key, "tags": tags}))
            table[key] = tags
        elif op == "u" and key in table:
            changes.append((pos, "u", {"id": key, "tags": table[key]}, {"id": key, "tags": tags}))
            table[key] = tags
        elif op == "k" and key in table and key + 10 not in table:
            changes.append((pos, "u", {"id": key, "tags": table[key]}, {"id": key + 10, "tags": table[key]}))
            table[key + 10] = table.pop(key)
        elif op == "d" and key in table:
            changes.append((pos, "d", {"id": key, "tags": table[key]}, None))
            del table[key]
    if not changes:
        return
    rows = [("cdc_src.shop.tags", at(p), envelope(p, o, b, a)) for p, o, b, a in changes]
    if replay:
        rows += rows[: len(rows) // 2 + 1]
    envelopes = spark.createDataFrame(rows, "capture_topic string, captured_at timestamp, envelope string")
    empty = spark.createDataFrame([], "id bigint, tags string")
    captured = cdc_plans.capture(empty, envelopes, ["shop"], ["shop.tags"], "id bigint, tags string", ["id", "tags"], "text")
    log = cdc_ops.changelog(captured, ["id", "tags"])
    got = {r.id: r.tags for r in cdc_ops.current_table(log, "id", ["id", "tags"]).collect()}
    assert got == table
