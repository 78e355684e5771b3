"""Topic readers, layout invariants and per-task resources, checked against brute force."""

import json
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import utf8_text
from tidewater.operators import transforms
from tidewater.plans import readings, topics
from tidewater.sources import topics as src


@pytest.fixture(scope="module")
def records(sf01):
    path = os.path.join(sf01, "topic_records.parquet")
    return duckdb.sql(f"SELECT topic, \"timestamp\", value FROM read_parquet('{path}')").fetchall()


def test_utf8_text_replaces_invalid_bytes(spark):
    raw = [b"s1,1,2", b"\xff\xfes1,1,2", b"caf\xc3\xa9", None]
    df = spark.createDataFrame([(r,) for r in raw], "v binary")
    got = [r[0] for r in df.select(utf8_text(F.col("v"))).collect()]
    assert got == ["s1,1,2", "��s1,1,2", "café", None]


def test_kafka_topic_values(spark, sf01, records):
    want = Counter(None if v is None else bytes(v).decode("utf-8", "replace") for t, _, v in records if t == "ws-lines")
    got = Counter(r.value for r in topics.kafka_topic_values(spark, sf01).collect())
    assert got == want
    assert topics.kafka_topic_values(spark, sf01, starting="latest").count() == 0


def test_tags_topic_json_table(spark, sf01, records):
    want = Counter()
    for t, _, v in records:
        if t == "tags-upsert" and v is not None:
            obj = json.loads(bytes(v).decode("utf-8"))
            want[(obj.get("id"), obj.get("tags"))] += 1
    got = Counter((r.id, r.tags) for r in topics.tags_topic_json_table(spark, sf01).collect())
    assert got == want


def test_json_table_fails_on_bad_json(spark):
    df = spark.createDataFrame([("t", b"{not json")], "topic string, value binary")
    with pytest.raises(Exception):
        src.json_table(df, "t", "id bigint, tags string").collect()


def test_topic_lines_window_sum(spark, sf01, records):
    import re

    want = Counter()
    counts = Counter()
    for t, ts, v in records:
        if t != "ws-lines" or v is None:
            continue
        p = bytes(v).decode("utf-8", "replace").split(",")
        ok = len(p) >= 3 and all(re.fullmatch(r"[+-]?[0-9]+", x) for x in p[1:3])
        if not ok or not (-(2**63) <= int(p[1]) < 2**63) or not (-(2**31) <= int(p[2]) < 2**31):
            continue
        start = int(ts.timestamp() * 1_000_000) // 5_000_000 * 5
        want[(p[0], start)] += int(p[2])
        counts[(p[0], start)] += 1
    got = {
        (r.id, int(r.window_start.timestamp())): (r.row_count, r.vc_sum)
        for r in topics.topic_lines_window_sum(spark, sf01).collect()
    }
    assert got == {k: (counts[k], want[k]) for k in want}


def test_from_position_offsets(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 5)], "partition int, offset bigint")
    assert src.from_position(df, {0: 1, 1: 5}).count() == 2


# --- layout ------------------------------------------------------------------------------

def placed(df):
    return df.select("*", F.spark_partition_id().alias("part")).collect()


def test_key_by_keeps_keys_together(spark, sf01):
    rows = placed(readings.key_by(spark, sf01, 8))
    shard_of = {}
    for r in rows:
        assert r.shard == r.part and 0 <= r.shard < 8
        assert shard_of.setdefault(r.id, r.shard) == r.shard
    assert len(rows) == spark.read.parquet(f"{sf01}/sensor_readings.parquet").count()


def test_shuffle_is_stable_and_ignores_id(spark, sf01):
    a = {r.seq: r.shard for r in readings.shuffle_rows(spark, sf01, 8, 7).collect()}
    b = {r.seq: r.shard for r in readings.shuffle_rows(spark, sf01, 8, 7).collect()}
    assert a == b and set(a.values()) == set(range(8))
    s1 = [a[r.seq] for r in spark.read.parquet(f"{sf01}/sensor_readings.parquet").where("id = 's1'").collect()]
    assert len(set(s1)) == 8


def test_rebalance_evens_out_skew(spark, sf01):
    base = spark.read.parquet(f"{sf01}/sensor_readings.parquet")
    rows = placed(readings.rebalance(spark, sf01, 8))
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == base.count() and set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= base.rdd.getNumPartitions()
    s1 = {r.seq for r in base.where("id = 's1'").select("seq").collect()}
    assert len({r.shard for r in rows if r.seq in s1}) == 8


def test_replicate_gives_every_shard_every_row(spark, sf01):
    rows = placed(readings.replicate_to_shards(spark, sf01, 4))
    marks = spark.read.parquet(f"{sf01}/sensor_marks.parquet").count()
    assert len(rows) == 4 * marks
    assert all(r.shard == r.part for r in rows)
    assert Counter(r.mark_id for r in rows) == Counter({m: 4 for m in {r.mark_id for r in rows}})


def test_map_with_resource_opens_once_per_task(spark, scratch):
    class Marker(transforms.TaskResource):
        """Leaves one file per open and per close (defined here so it ships by value)."""

        def open(self, task):
            super().open(task)
            open(os.path.join(scratch, f"open-{task}"), "a").write("x")

        def close(self, failed):
            open(os.path.join(scratch, f"close-{self.task}"), "a").write("x")

    df = spark.range(40).select(F.col("id").alias("seq"), F.col("id").cast("int").alias("vc")).repartition(4)
    out = transforms.map_with_resource(df, transforms.plus_one, "seq bigint, value bigint, task int", Marker)
    got = out.collect()
    assert sorted((r.seq, r.value) for r in got) == [(i, i + 1) for i in range(40)]
    for name in os.listdir(scratch):
        assert open(os.path.join(scratch, name)).read() == "x"
    assert len([n for n in os.listdir(scratch) if n.startswith("open-")]) == 4
