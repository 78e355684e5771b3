"""Sinks: JDBC (embedded in-memory Derby, no server), partitioned files, custom writers."""

import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tidewater.operators import transforms
from tidewater.sinks import custom, files, jdbc


def derby(name):
    return f"jdbc:derby:memory:{name}-{uuid.uuid4().hex};create=true"


OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_append_rows_in_batches(spark):
    url = derby("append")
    jdbc.execute(spark, url, "CREATE TABLE ws (id VARCHAR(100), ts BIGINT, vc INT)", OPTIONS)
    df = spark.range(250).select(F.concat(F.lit("s"), F.col("id").cast("string")).alias("id"),
                                 F.col("id").alias("ts"), F.col("id").cast("int").alias("vc"))
    jdbc.append_rows(df.repartition(3), url, "ws", OPTIONS)
    back = jdbc.read_table(spark, url, "ws", OPTIONS)
    assert back.count() == 250
    assert back.agg(F.sum("vc")).first()[0] == sum(range(250))


def test_a_failed_part_is_tried_again_and_inserted_once(spark, monkeypatch):
    url = derby("retry")
    jdbc.execute(spark, url, "CREATE TABLE ws (id VARCHAR(100), ts BIGINT, vc INT)", OPTIONS)
    df = spark.range(300).selectExpr("concat('s', id % 7) as id", "id div 2 as ts", "int(id % 3) as vc").union(
        spark.createDataFrame([("twice", None, None)] * 2, "id string, ts bigint, vc int"))
    real, failures = jdbc.execute, iter(["before", None, "after", None, None, "before", "before"])

    def unreliable(session, to, statement, options):
        """Fails before some transactions, and loses the answer to the commit of another."""
        fails = next(failures, None) if isinstance(statement, list) else None
        if fails != "before":
            real(session, to, statement, options)
        if fails:
            raise ConnectionError("made up for the test")

    monkeypatch.setattr(jdbc, "execute", unreliable)
    for _ in range(2):  # the second call finds everything committed
        jdbc.append_once(df, url, "ws", "monday", OPTIONS, parts=4)
    got = jdbc.read_table(spark, url, "ws", OPTIONS).selectExpr("ID as id", "TS as ts", "VC as vc")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, df.collect()))
    jdbc.append_once(df, url, "ws", "tuesday", OPTIONS, parts=4)
    assert jdbc.read_table(spark, url, "ws", OPTIONS).count() == 2 * df.count()


def test_append_reports_key_violations(spark):
    url = derby("pk")
    jdbc.execute(spark, url, "CREATE TABLE ws (id VARCHAR(100) PRIMARY KEY, ts BIGINT, vc INT)", OPTIONS)
    df = spark.createDataFrame([("s1", 1, 1), ("s1", 2, 2)], "id string, ts bigint, vc int").coalesce(1)
    try:
        jdbc.append_rows(df, url, "ws", OPTIONS)
        raised = False
    except Exception:
        raised = True
    assert raised
    assert jdbc.read_table(spark, url, "ws", OPTIONS).count() == 0


def test_merge_is_idempotent(spark):
    url = derby("merge")
    jdbc.execute(spark, url, "CREATE TABLE ws (id VARCHAR(100) PRIMARY KEY, ts BIGINT, vc INT)", OPTIONS)
    jdbc.execute(spark, url, "INSERT INTO ws VALUES ('s1', 1, 1), ('S1', 2, NULL)", OPTIONS)
    staged = spark.createDataFrame([("s1", 10, 10), ("s9", 9, 9)], "id string, ts bigint, vc int")
    for _ in range(2):
        jdbc.merge_rows(spark, staged, url, "ws", "id", ["ts", "vc"], OPTIONS)
    got = sorted(tuple(r) for r in jdbc.read_table(spark, url, "ws", OPTIONS).collect())
    assert got == [("S1", 2, None), ("s1", 10, 10), ("s9", 9, 9)]


def test_routes_written_to_own_folders(spark, scratch):
    df = spark.createDataFrame([("s1", 1), ("s2", 2), ("x", 3), (None, 4)], "id string, vc int")
    routed = transforms.route(df, [("s1", F.col("id") == "s1"), ("s2", F.col("id") == "s2")])
    files.write_partitioned(routed, f"{scratch}/out", "route")
    assert sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/out/route=*")) == [
        "route=main", "route=s1", "route=s2"
    ]
    back = files.read_partitioned(spark, f"{scratch}/out", "id string, vc int, route string", "route")
    assert sorted(back.collect(), key=lambda r: r.vc)[3].route == "main"


def test_bucketed_text_in_utc_whatever_the_session_zone(spark, scratch):
    import datetime as dt

    t = dt.datetime(2026, 10, 5, 13, 59, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("a", t), ("﻿b\r", t + dt.timedelta(seconds=1))], "value string, t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        bucket = files.hour_bucket(F.col("t"), "America/Los_Angeles")
        files.write_bucketed_text(df, f"{scratch}/text", "value", bucket, max_records_per_file=1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/text/bucket=*")) == [
        "bucket=2026-10-05--13", "bucket=2026-10-05--14"
    ]
    back = sorted(tuple(r) for r in files.read_bucketed_text(spark, f"{scratch}/text").collect())
    assert back == [("2026-10-05--13", "a"), ("2026-10-05--14", "﻿b\r")]


def test_custom_writer_opens_and_closes_once_per_task(spark, scratch):
    class CountingWriter(custom.FolderWriter):
        """Records its open and close calls next to its output (defined here so it ships by value)."""

        def open(self, partition_id, epoch_id):
            ok = super().open(partition_id, epoch_id)
            self.handle.write(json.dumps({"event": "open"}) + "\n")
            return ok

        def close(self, error):
            self.handle.write(json.dumps({"event": "close", "failed": error is not None}) + "\n")
            super().close(error)

    df = spark.range(100).repartition(4)
    writer = CountingWriter(scratch).share()
    custom.deliver(df, lambda: writer)
    parts = glob.glob(f"{scratch}/part-*.jsonl")
    assert len(parts) == 4
    total = 0
    for p in parts:
        events = [json.loads(x) for x in open(p, encoding="utf-8")]
        assert events[0] == {"event": "open"} and events[-1] == {"event": "close", "failed": False}
        total += len(events) - 2
    assert total == 100


def test_a_folder_that_workers_do_not_share_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        custom.FolderWriter("hdfs://namenode/out")
    with pytest.raises(Exception, match="not shared"):
        custom.deliver(spark.range(3), lambda: custom.FolderWriter(f"{scratch}/never-made"))


def test_sequence_source_and_stream(spark, scratch):
    from tidewater.sources import generated

    assert [r.value for r in generated.sequence_source(spark, 10).orderBy("value").collect()] == sorted(
        f"num-{i}" for i in range(10)
    )
    assert generated.sequence_source(spark, 3, start=1).count() == 3
    q = generated.sequence_stream(spark, 5, rows_per_second=50).writeStream.format("memory").queryName(
        "generated_rows"
    ).start()
    try:
        import time

        deadline = time.time() + 60
        while time.time() < deadline and spark.sql("SELECT count(*) FROM generated_rows").first()[0] < 5:
            time.sleep(0.5)
    finally:
        q.stop()
    assert sorted(r.value for r in spark.sql("SELECT value FROM generated_rows").collect()) == [
        f"num-{i}" for i in range(5)
    ]


def test_stream_bucketed_text(spark, scratch):
    import datetime as dt

    src = f"{scratch}/src"
    t = dt.datetime(2026, 10, 5, 13, 0, tzinfo=dt.timezone.utc)
    spark.createDataFrame([("a", t), ("b", t)], "value string, t timestamp").write.parquet(src)
    stream = spark.readStream.schema("value string, t timestamp").parquet(src)
    q = files.stream_bucketed_text(stream, f"{scratch}/out", f"{scratch}/ckpt", "value",
                                   files.hour_bucket(F.col("t"), spark.conf.get("spark.sql.session.timeZone")),
                                   trigger_interval="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    back = sorted(tuple(r) for r in files.read_bucketed_text(spark, f"{scratch}/out").collect())
    assert back == [("2026-10-05--13", "a"), ("2026-10-05--13", "b")]


def test_jobs_write_to_a_configured_jdbc_target(spark, sf01):
    from tidewater.plans import lines

    url = derby("jobs")
    jdbc.execute(spark, url, "CREATE TABLE ws (id VARCHAR(100), ts BIGINT, vc INT)", OPTIONS)
    spark.conf.set("spark.tidewater.jdbc.url", url)
    spark.conf.set("spark.tidewater.jdbc.driver", OPTIONS["driver"])
    try:
        handed = lines.sensor_readings_jdbc_insert(spark, sf01)
        assert jdbc.read_table(spark, url, "ws", OPTIONS).count() == handed.count()
        keyed = derby("merge-job")
        jdbc.execute(spark, keyed, "CREATE TABLE ws (id VARCHAR(100) PRIMARY KEY, ts BIGINT, vc INT)", OPTIONS)
        spark.conf.set("spark.tidewater.jdbc.url", keyed)
        merged = sorted(tuple(r) for r in lines.sensor_ws_merge(spark, sf01).collect())
        again = sorted(tuple(r) for r in lines.sensor_ws_merge(spark, sf01).collect())
        assert merged == again and len(merged) == handed.select("id").distinct().count()
    finally:
        spark.conf.unset("spark.tidewater.jdbc.url")
        spark.conf.unset("spark.tidewater.jdbc.driver")


def test_mysql_merge_statement():
    from tidewater.sinks.jdbc import mysql_upsert_statement

    assert mysql_upsert_statement("ws", "ws_staging", "id", ["ts", "vc"]) == (
        "INSERT INTO ws (id, ts, vc) SELECT s.id, s.ts, s.vc FROM ws_staging s "
        "ON DUPLICATE KEY UPDATE ws.ts = s.ts, ws.vc = s.vc")
