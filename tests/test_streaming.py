"""Streaming jobs: stream equals batch, and a stop and restart neither loses nor repeats rows."""

import os
from collections import Counter

from pyspark.sql import functions as F

from tidewater.operators import cdc, ingest, words
from tidewater.plans import cdc as cdc_plans
from tidewater.plans import words as word_jobs
from tidewater.sources import landing
from tidewater.streaming import count_windows, runner
from tidewater.streaming import ingest as ingest_job


def land(root, delivery, name, lines, stamp):
    """Write one landed file (made-up content for the test) with its landing time."""
    path = os.path.join(root, delivery, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write("".join(x + "\n" for x in lines).encode("utf-8"))
    os.utime(path, (stamp, stamp))


FIRST = ["hello a", "hello  b ", "", "   ", "﻿x\ty, hello"]
SECOND = ["hello hello", "b b\r", "Hello"]


def expected_running(lines):
    toks = []
    for line in lines:
        if line == "":
            toks.append("")
        elif line.rstrip(" ") == "":
            continue
        else:
            toks.extend(line.rstrip(" ").split(" "))
    c = Counter(toks)
    return Counter((w, i) for w, n in c.items() for i in range(1, n + 1))


def test_landed_lines_keep_every_byte(spark, scratch):
    land(scratch, "d1", "gw/a.csv", ["﻿s1,1,2\r", "", "s2,3,4"], 1_000_000)
    land(scratch, "d2", "gw/a.csv", ["﻿s1,1,2\r", "", "s2,3,4"], 1_000_001)
    got = sorted((r.file_name, r.line_no, r.value) for r in landing.read_landed_lines(spark, scratch).collect())
    assert got == sorted([("gw/a.csv", 1, "﻿s1,1,2\r"), ("gw/a.csv", 2, ""), ("gw/a.csv", 3, "s2,3,4")] * 2)


def test_large_files_are_read_in_blocks_byte_for_byte(spark, scratch):
    import random

    rng = random.Random(2)
    scratch, out = f"{scratch}/in", f"{scratch}/out"
    lines = ["\ufeffs1,1,2\r", ""] + ["é" * rng.randint(0, 60) + "\r" * (i % 3 == 0) for i in range(3000)]
    land(scratch, "d1", "gw/a b+c.csv", lines, 1_000_000)
    land(scratch, "d1", "gw/plain.csv", lines[1:], 1_000_000)
    with open(f"{scratch}/d1/gw/plain.csv", "ab") as fh:
        fh.write(b"no line end")
    land(scratch, "d2", "gw/small.csv", lines[:3], 1_000_000)
    whole = landing.split_lines(landing.landed_files(spark, scratch))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        mixed = landing.read_landed_lines(spark, scratch, whole_up_to=1000)
        large = landing.lines_of_large_files(spark, scratch, 1000)
        assert large.select(F.spark_partition_id()).distinct().count() > 3
        want = sorted(map(tuple, whole.collect()))
        assert sorted(map(tuple, mixed.collect())) == want
        landing.each_landed(spark, scratch, lambda rows, n: rows.write.parquet(f"{out}/{n}"), f"{out}-c", 10, 1000)
        assert sorted(map(tuple, spark.read.parquet(f"{out}/0").collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_word_count_stream_resumes(spark, scratch):
    landing_dir, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(landing_dir, "d1", "t/one.txt", FIRST, 1_000_000)
    word_jobs.word_count_landing_stream(spark, landing_dir, out, ckpt, files_per_trigger=1)
    land(landing_dir, "d1", "t/two.txt", SECOND, 1_000_100)
    land(landing_dir, "d2", "t/one.txt", FIRST, 1_000_200)
    result = word_jobs.word_count_landing_stream(spark, landing_dir, out, ckpt, files_per_trigger=1)
    got = Counter((r.word, r.cnt) for r in result.collect())
    assert got == expected_running(FIRST + SECOND + FIRST)
    batch = words.running_word_counts(words.tokenize(landing.read_landed_lines(spark, landing_dir), []))
    assert Counter((r.word, r.cnt) for r in batch.collect()) == got


def test_line_stream_resumes(spark, scratch):
    landing_dir, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(landing_dir, "d1", "a.csv", ["s1,1,2", "s1,1,2\r"], 1_000_000)
    word_jobs.line_stream(spark, landing_dir, out, ckpt, files_per_trigger=1)
    land(landing_dir, "d1", "b [1]{2}*é+.csv", ["", "x"], 1_000_100)
    result = word_jobs.line_stream(spark, landing_dir, out, ckpt, files_per_trigger=1)
    assert sorted(r.value for r in result.collect()) == sorted(["s1,1,2", "s1,1,2\r", "", "x"])


def test_ingest_resumes_and_partitions_input(spark, scratch):
    landing_dir, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(landing_dir, "d1", "g/1.csv", ["id,ts,vc", "s1,1,2", "s1,+1,2,extra", "bad"], 1_000_000)
    ingest_job.run_ingest(spark, landing_dir, out, ckpt, files_per_trigger=1)
    land(landing_dir, "d1", "g/2.csv", ["s2,5,2147483648", "s2,5,7", "s3,9,1\r"], 1_000_100)
    r_path, j_path = ingest_job.run_ingest(spark, landing_dir, out, ckpt, files_per_trigger=1)
    good = sorted(tuple(r) for r in ingest_job.read_readings(spark, r_path).collect())
    bad = sorted((r.file_name, r.line_no, r.reason) for r in ingest_job.read_rejects(spark, j_path).collect())
    assert good == [("g/1.csv", 2, "s1", 1, 2), ("g/1.csv", 3, "s1", 1, 2), ("g/2.csv", 2, "s2", 5, 7)]
    assert bad == [("g/1.csv", 1, "ts"), ("g/1.csv", 4, "fields"), ("g/2.csv", 1, "vc"), ("g/2.csv", 3, "vc")]


def test_capture_resumes_without_loss_or_repeats(spark, sf01, scratch):
    envelopes = spark.read.parquet(f"{sf01}/cdc_envelopes.parquet")
    cut = envelopes.agg(F.percentile_approx(F.unix_micros("captured_at"), 0.5)).first()[0]
    data = f"{scratch}/data"
    spark.read.parquet(f"{sf01}/tag_snapshot.parquet").write.parquet(f"{data}/tag_snapshot.parquet")
    envelopes.where(F.unix_micros("captured_at") <= cut).write.parquet(f"{data}/cdc_envelopes.parquet")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    cdc_plans.run_capture(spark, data, out, ckpt)
    first = cdc_plans.read_capture(spark, out).count()
    envelopes.where(F.unix_micros("captured_at") > cut).write.mode("append").parquet(f"{data}/cdc_envelopes.parquet")
    cdc_plans.run_capture(spark, data, out, ckpt)
    cdc_plans.run_capture(spark, data, out, ckpt)
    got = Counter(tuple(r) for r in cdc_plans.read_capture(spark, out).collect())
    want = Counter(tuple(r) for r in cdc_plans.cdc_snapshot_and_changes(spark, sf01).collect())
    assert 0 < first < sum(want.values())
    assert got == want


def test_delivery_and_current_state_resume(spark, sf01, scratch):
    envelopes = spark.read.parquet(f"{sf01}/cdc_envelopes.parquet")
    cut = envelopes.agg(F.percentile_approx(F.unix_micros("captured_at"), 0.5)).first()[0]
    data = f"{scratch}/data"
    spark.read.parquet(f"{sf01}/tag_snapshot.parquet").write.parquet(f"{data}/tag_snapshot.parquet")
    envelopes.where(F.unix_micros("captured_at") <= cut).write.parquet(f"{data}/cdc_envelopes.parquet")
    jobs = [cdc_plans.cdc_relay_to_topic, cdc_plans.cdc_tags_upsert_sync, cdc_plans.cdc_current_tags_stream]
    first = [job(spark, data, folder=f"{scratch}/{job.__name__}").count() for job in jobs]
    envelopes.where(F.unix_micros("captured_at") > cut).write.mode("append").parquet(f"{data}/cdc_envelopes.parquet")
    for job, before in zip(jobs, first):
        got = Counter(tuple(r) for r in job(spark, data, folder=f"{scratch}/{job.__name__}").collect())
        assert got == Counter(tuple(r) for r in job(spark, sf01).collect())
        assert 0 < before < sum(got.values())


def test_ingest_stream_equals_batch(spark, scratch):
    landing_dir = f"{scratch}/landing"
    values = ["s1,1,2", "s1, 1,2", "s2,3,4,5", "", "s1,1,2.0"]
    land(landing_dir, "d1", "x.csv", values, 1_000_000)
    lines = landing.read_landed_lines(spark, landing_dir)
    batch = sorted(tuple(r) for r in ingest.valid_readings(lines, ["file_name", "line_no"]).collect())
    r_path, _ = ingest_job.run_ingest(spark, landing_dir, f"{scratch}/out", f"{scratch}/ckpt")
    assert sorted(tuple(r) for r in ingest_job.read_readings(spark, r_path).collect()) == batch


def test_changelog_stream_state_keeps_deleted_keys(spark, sf01):
    current = {r.id: r.tags for r in cdc_plans.cdc_current_tags(spark, sf01).collect()}
    streamed = cdc_plans.cdc_current_tags_stream(spark, sf01).collect()
    assert {r.id: r.tags for r in streamed if not r.deleted} == current
    assert any(r.deleted for r in streamed)
    log = cdc.changelog(cdc_plans.tags_capture(spark, sf01), ["id", "tags"])
    assert len(streamed) == log.select("id").distinct().count()


def test_running_stream_is_exact_above_double_precision(spark, scratch):
    from tidewater.streaming import runner
    from tidewater.streaming.running import running_readings

    big = 2**53
    schema = "seq bigint, id string, ts bigint, vc bigint"
    spark.createDataFrame([(1, "a", None, None), (2, "a", big + 1, big), (3, "a", big + 3, 1)], schema).coalesce(1).write.parquet(f"{scratch}/in")
    for more in ([], [(4, "a", None, 2), (5, "a", 7, None)]):
        if more:
            spark.createDataFrame(more, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = running_readings(spark.readStream.schema(schema).parquet(f"{scratch}/in"))
        runner.to_files(stream, f"{scratch}/out", f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/out").orderBy("seq").select("own_ts", "vc_sum", "vc_max", "vc_min", "held_seq", "held_ts")
    assert [tuple(r) for r in got.collect()] == [
        (None, None, None, None, 1, None), (big + 1, big, big, big, 2, big + 1), (big + 3, big + 1, big, 1, 2, big + 1),
        (None, big + 3, big, 1, 2, big + 1), (7, big + 3, big, 1, 2, big + 1),
    ]


def test_running_stream_equals_batch_across_micro_batches(spark, sf01, scratch):
    from tidewater.plans import windows
    from tidewater.streaming.running import running_readings

    src = spark.read.parquet(f"{sf01}/sensor_readings.parquet")
    data = f"{scratch}/data"
    cuts = src.approxQuantile("seq", [1 / 3, 2 / 3], 0.0)
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = src
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        part.coalesce(1).write.mode("append").parquet(f"{data}/sensor_readings.parquet")
    streamed = windows.sensor_running_sum_stream(spark, data, files_per_trigger=1)
    assert Counter(tuple(r) for r in streamed.collect()) == Counter(
        tuple(r) for r in windows.sensor_running_sum(spark, sf01).collect()
    )
    from tidewater.sources import tables
    from tidewater.streaming import runner

    stream = running_readings(tables.stream_table(spark, data, "sensor_readings", 1))
    runner.to_files(stream, f"{scratch}/all", f"{scratch}/all-ckpt")
    by_seq = {r.seq: r for r in spark.read.parquet(f"{scratch}/all").collect()}
    for r in windows.running_max_row(src).collect():
        h = by_seq[r.seq]
        assert (h.held_seq, h.held_ts, h.held_vc) == (r.held_seq, r.ts, r.vc)
    for r in windows.running_extreme(src, "min").collect():
        assert by_seq[r.seq].vc_min == r.vc_min


def test_running_sum_stream_splits_a_hot_key_and_goes_on(spark, scratch):
    from tidewater.plans import windows

    rows = [(i, None if i % 11 == 0 else "hot" if i % 3 else "rare", None if i < 5 else 100 + i, None if i % 7 == 0 or i < 9 else i) for i in range(300)]
    table = f"{scratch}/data/sensor_readings.parquet"
    for lo, hi in ((0, 4), (4, 150), (150, 300)):
        df = spark.createDataFrame(rows[lo:hi], "seq bigint, id string, ts bigint, vc int").withColumn("arrived_at", F.lit(None).cast("timestamp"))
        df.coalesce(1).write.mode("append").parquet(table)
        got = windows.sensor_running_sum_stream(spark, f"{scratch}/data", 1, f"{scratch}/job", rows_per_chunk=10)
    first, total, want = {}, {}, []
    for seq, key, ts, vc in rows:
        first.setdefault(key, ts)
        if vc is not None:
            total[key] = total.get(key, 0) + vc
        want.append((seq, key, first[key], total.get(key)))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_thinned_stream_goes_on_from_the_last_reading_kept(spark, scratch):
    from tidewater.plans import windows

    rows = [(i, "a" if i % 3 else None, i, None if i % 7 == 0 else i * 37 % 61) for i in range(90)]
    table = f"{scratch}/data/sensor_readings.parquet"
    for lo, hi in ((0, 1), (1, 50), (50, 90)):
        df = spark.createDataFrame(rows[lo:hi], "seq bigint, id string, ts bigint, vc int").withColumn("arrived_at", F.lit(None).cast("timestamp"))
        df.coalesce(1).write.mode("append").parquet(table)
        got = windows.sensor_readings_thinned_stream(spark, f"{scratch}/data", 1, f"{scratch}/job")
    kept, want = {}, []
    for seq, key, _, vc in rows:
        if vc is not None and (key not in kept or abs(vc - kept[key]) >= 20):
            kept[key] = vc
            want.append(seq)
    assert sorted(r.seq for r in got.collect()) == want
    assert got.columns == windows.sensor_readings_thinned(spark, f"{scratch}/data").columns


def test_count_window_streams_equal_batch_across_micro_batches(spark, sf01, scratch):
    from tidewater.plans import windows

    src = spark.read.parquet(f"{sf01}/sensor_readings.parquet")
    data = f"{scratch}/data"
    cuts = src.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = src
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        part.coalesce(1).write.mode("append").parquet(f"{data}/sensor_readings.parquet")
    tumbling = windows.sensor_count_window_stream(spark, data, files_per_trigger=1)
    assert Counter(tuple(r) for r in tumbling.collect()) == Counter(
        tuple(r) for r in windows.count_window(spark, sf01).collect()
    )
    sliding = windows.sensor_sliding_count_window_stream(spark, data, files_per_trigger=1)
    assert Counter(tuple(r) for r in sliding.collect()) == Counter(
        tuple(r) for r in windows.sensor_sliding_count_windows(spark, sf01).collect()
    )


def test_replay_horizon_removes_replays_on_a_stream(spark, sf01, scratch):
    from tidewater.operators import cdc as cdc_ops
    from tidewater.sources import tables
    from tidewater.streaming import runner

    stream = tables.stream_table(spark, sf01, "cdc_envelopes")
    decoded = cdc_ops.decode(stream, dedupe="position", replay_horizon="1 hour")
    runner.to_files(decoded.select("db", "table_name", "op", "file", "pos", "row"), f"{scratch}/o", f"{scratch}/c")
    got = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/o").collect())
    want = Counter(
        tuple(r) for r in cdc_plans.cdc_envelope_decode(spark, sf01).select("db", "table_name", "op", "file", "pos", "row").collect()
    )
    assert got == want


def test_stream_stream_join_keeps_all_history(spark, sf01, scratch):
    from tidewater.operators import combine
    from tidewater.plans import readings
    from tidewater.sources import tables
    from tidewater.streaming import runner

    left = tables.stream_table(spark, sf01, "sensor_readings").select("seq", "id", "vc")
    right = tables.stream_table(spark, sf01, "sensor_marks").select("mark_id", "id", "label", "n")
    joined = combine.keyed_join(left, right, "id").select("seq", "id", "vc", "mark_id", "label", "n")
    runner.to_files(joined, f"{scratch}/o", f"{scratch}/c")
    got = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/o").collect())
    assert got == Counter(tuple(r) for r in readings.stream_join(spark, sf01).collect())


def test_time_bounded_stream_join(spark, scratch):
    import datetime as dt

    from tidewater.operators import combine

    t0 = dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc)
    left = spark.createDataFrame(
        [("s1", 1, t0), ("s1", 2, t0 + dt.timedelta(hours=3)), (None, 3, t0)], "id string, seq int, t timestamp"
    )
    right = spark.createDataFrame([("s1", 10, t0 + dt.timedelta(minutes=30))], "id string, mark_id int, marked_at timestamp")
    out = combine.keyed_join(left, right, "id", time_bound=("t", "marked_at", "1 hour", "1 hour"))
    assert sorted((r.seq, r.mark_id) for r in out.collect()) == [(1, 10)]


def test_window_stream_equals_batch_across_micro_batches(spark, sf01, scratch):
    from tidewater.plans import windows

    src = spark.read.parquet(f"{sf01}/sensor_readings.parquet")
    data = f"{scratch}/data"
    cuts = src.approxQuantile("seq", [1 / 3, 2 / 3], 0.0)
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = src
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        part.coalesce(1).write.mode("append").parquet(f"{data}/sensor_readings.parquet")
    streamed = windows.sensor_window_reduce_stream(spark, data, files_per_trigger=1)
    assert Counter(tuple(r) for r in streamed.collect()) == Counter(
        tuple(r) for r in windows.sensor_window_reduce(spark, sf01).collect()
    )


def test_continuous_capture_stops_and_resumes(spark, sf01, scratch):
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    query = cdc_plans.start_capture(spark, sf01, out, ckpt, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    query = cdc_plans.start_capture(spark, sf01, out, ckpt, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = Counter(tuple(r) for r in cdc_plans.read_capture(spark, out).collect())
    assert got == Counter(tuple(r) for r in cdc_plans.cdc_snapshot_and_changes(spark, sf01).collect())


def test_count_window_stream_splits_a_hot_sensor_and_goes_on_where_it_stopped(spark, scratch):
    """Made-up readings, mostly of one sensor, some without one; later files hold earlier numbers too."""
    ids = ["hot", "hot", "hot", None, "few"]
    batches = [[(1000 * b + i, ids[i * i % 5], None if i % 7 == 0 else i) for i in range(n)] for b, n in ((3, 41), (1, 3), (2, 57))]
    schema = "seq bigint, id string, vc int"
    want, seen = set(), {}
    for n, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        got = count_windows.count_windows_stream(spark.readStream.schema(schema).parquet(f"{scratch}/in"), 5, 2, f"{scratch}/run", 10)
        for seq, key, vc in batch:
            rows = seen.setdefault(key, [])
            rows.append((seq, vc))
            if len(rows) % 2 == 0:
                known = [v for _, v in rows[-5:] if v is not None]
                want.add((key, len(rows), len(rows[-5:]), sum(known) if known else None, rows[-5:][0][0], seq))
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(want) and set(rows) == want


def test_files_of_a_micro_batch_are_looked_up_by_few_tasks(spark, scratch):
    """Made-up files of one line each."""
    for i in range(40):
        land(f"{scratch}/in", "d1", f"gw/{i}.csv", [f"s1,{i},1"], 1_000_000 + i)
    seen = []

    def each(rows, n):
        seen.append((rows.count(), spark.conf.get(runner.LISTING_TASKS)))

    before = spark.conf.get(runner.LISTING_TASKS, None)
    landing.each_landed(spark, f"{scratch}/in", each, f"{scratch}/checkpoint", 40)
    assert seen == [(40, "32")] and spark.conf.get(runner.LISTING_TASKS, None) == before


def test_looking_up_the_files_of_a_micro_batch_takes_no_tasks(spark, scratch):
    """Made-up files of one line each."""
    for i in range(40):
        land(f"{scratch}/in", "d1", f"gw/{i}.csv", [f"s1,{i},1"], 1_000_000 + i)
    groups = []

    def each(rows, n):
        assert rows.count() == 40
        groups.append(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))

    landing.each_landed(spark, f"{scratch}/in", each, f"{scratch}/checkpoint", 40)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(groups[0]) for s in status.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 32
