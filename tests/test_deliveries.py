"""Readings known again across deliveries, relayed records, sessions and clock windows of streams."""

import collections
import datetime as dt
import json
import os
import re
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import compare
from tidewater.plans import readings, topics, windows
from tidewater.sources import tables
from tidewater.streaming import clock_windows

INTEGER = re.compile(r"[+-]?[0-9]+", re.ASCII)


def parsed(value):
    """The reading of a sensor line, or None."""
    parts = value.split(",")
    if len(parts) < 3 or not INTEGER.fullmatch(parts[1]) or not INTEGER.fullmatch(parts[2]):
        return None
    ts, vc = int(parts[1]), int(parts[2])
    return (parts[0], ts, vc) if -(2**63) <= ts < 2**63 and -(2**31) <= vc < 2**31 else None


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_each_reading_once_equals_a_loop(spark, data_root, dataset):
    data = f"{data_root}/{dataset}"
    deliveries = [((i, ts, vc), at) for _, i, ts, vc, at in rows(tables.readings(spark, data))]
    deliveries += [(parsed(v), at) for _, _, at, v in rows(tables.sensor_lines(spark, data))]
    records = tables.read_table(spark, data, "topic_records").where("topic = 'ws-lines' and value is not null")
    deliveries += [(parsed(bytes(v).decode("utf-8", "replace")), at) for at, v in rows(records.select("timestamp", "value"))]
    times, alone = collections.defaultdict(list), []
    for reading, at in deliveries:
        if reading and None in reading[:2]:
            alone.append((*reading, at, 1))
        elif reading:
            times[reading].append(at)
    want = alone + [(*r, min(t), len(t)) for r, t in times.items()]
    got = readings.sensor_readings_once(spark, data)
    assert compare.spark_rows(got) == sorted((tuple(map(compare.norm, r)) for r in want), key=repr)


def test_delivering_again_adds_no_reading(spark, data_root):
    own = tables.readings(spark, f"{data_root}/odd").where("id is not null and ts is not null")
    lines = tables.sensor_lines(spark, f"{data_root}/odd")
    none = tables.read_table(spark, f"{data_root}/odd", "topic_records").limit(0)
    once, twice = readings.readings_once(own, lines, none), readings.readings_once(own.union(own), lines.union(lines), none)
    assert compare.spark_rows(twice.selectExpr("id", "ts", "vc", "first_at", "deliveries div 2")) == compare.spark_rows(once)


def split_table(source, target, parts, seed=3):
    """The rows of a table shuffled into several files."""
    rows = pq.read_table(source)
    order = np.random.default_rng(seed).permutation(len(rows))
    for n in range(parts):
        pq.write_table(rows.take(pa.array(order[n::parts])), f"{target}/part-{n}.parquet")


def test_relay_delivers_each_record_once_over_restarts(spark, data_root, scratch):
    source = f"{data_root}/odd/topic_records.parquet"
    os.makedirs(f"{scratch}/in/topic_records.parquet")
    split_table(source, f"{scratch}/in/topic_records.parquet", 3)
    topics.topic_readings_relay(spark, f"{scratch}/in", folder=f"{scratch}/out", files_per_trigger=1)
    # The same records are fetched once more, in a file of their own, after a stop.
    pq.write_table(pq.read_table(source), f"{scratch}/in/topic_records.parquet/again.parquet")
    got = rows(topics.topic_readings_relay(spark, f"{scratch}/in", folder=f"{scratch}/out"))

    want = {}
    for r in tables.read_table(spark, f"{data_root}/odd", "topic_records").where("topic = 'ws-lines'").collect():
        reading = None if r.value is None else parsed(bytes(r.value).decode("utf-8", "replace"))
        key = r.key and bytes(r.key)
        sent = ("ws-rejects", key, r.value and bytes(r.value))
        if reading:
            sent = ("ws-readings", reading[0].encode(), dict(zip(("id", "ts", "vc"), reading)))
        want[r.partition, r.offset] = sent
    assert len(got) == len(want)
    for partition, offset, topic, key, value in got:
        value = json.loads(value) if topic == "ws-readings" else value and bytes(value)
        assert (topic, key and bytes(key), value) == want[partition, offset]


def test_relayed_messages_keep_their_order_in_a_file(spark, data_root, scratch):
    topics.topic_readings_relay(spark, f"{data_root}/sf0.01", folder=scratch)
    for path in {r[0] for r in spark.read.parquet(f"{scratch}/topics").selectExpr("_metadata.file_path").distinct().collect()}:
        part = pd.read_parquet(path.removeprefix("file:"))
        assert part.groupby(["source_partition", "topic", "key"], dropna=False)["source_offset"].is_monotonic_increasing.all()


def test_sessions_for_shuffled_files_and_a_restart(spark, data_root, scratch):
    folder = f"{scratch}/in/sensor_readings.parquet"
    os.makedirs(folder)
    source = f"{data_root}/odd/sensor_readings.parquet"
    split_table(source, folder, 4)
    late = f"{scratch}/later.parquet"
    os.rename(f"{folder}/part-3.parquet", late)
    kept = {"folder": f"{scratch}/out", "delay": "3 days"}
    windows.sensor_sessions_stream(spark, f"{scratch}/in", close=False, files_per_trigger=1, **kept)
    os.rename(late, f"{folder}/part-3.parquet")
    got = windows.sensor_sessions_stream(spark, f"{scratch}/in", **kept)
    assert compare.spark_rows(got) == compare.spark_rows(windows.session_window(spark, f"{data_root}/odd"))


def test_sessions_are_given_out_before_the_input_ends(spark, scratch):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    own = [(n, "a", n, 1, at + dt.timedelta(seconds=s)) for n, s in enumerate([0, 5, 11, 3600])]
    for n, row in enumerate(own):
        spark.createDataFrame([row], tables.SCHEMAS["sensor_readings"]).coalesce(1).write.mode("append").parquet(
            f"{scratch}/in/sensor_readings.parquet")
        out = windows.sensor_sessions_stream(spark, f"{scratch}/in", "1 minute", f"{scratch}/out", close=n == 3)
        assert out.count() == (3 if n == 3 else 0)
    assert sorted((r.row_count, (r.session_end - r.session_start).seconds) for r in out.collect()) == [(1, 5), (1, 5), (2, 10)]


def test_clock_windows_lose_nothing_over_a_stop(spark, data_root, scratch):
    source = tables.readings(spark, f"{data_root}/odd")
    stream = tables.stream_table(spark, f"{data_root}/odd", "sensor_readings")
    began = time.time()
    query = clock_windows.start_windows(stream, 4, scratch)
    while not (query.lastProgress and query.lastProgress["stateOperators"] and query.lastProgress["stateOperators"][0]["numRowsTotal"]):
        time.sleep(0.05)
    query.stop()
    got = clock_windows.run_windows(spark, stream, 4, scratch)
    totals = got.groupBy("id").agg({"row_count": "sum", "vc_sum": "sum"})
    want = source.selectExpr("id", "1L as n", "bigint(vc) vc").groupBy("id").agg({"n": "sum", "vc": "sum"})
    assert compare.spark_rows(totals) == compare.spark_rows(want)
    for r in got.select("window_start", "window_end").distinct().collect():
        start, end = (t.timestamp() for t in (r.window_start, r.window_end))
        assert end - start == 4 and start % 4 == 0 and end > began and start < time.time()
    assert got.select("id", "window_start").distinct().count() == got.count()
