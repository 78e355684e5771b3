"""Order of delivered messages, one file per micro-batch, and the time stamped on lines."""

import datetime
import glob
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.plans import cdc, lines
from tidewater.sources import tables


def in_files(source, folder, parts, order):
    """A table cut into files that were written one after another, in the given order of its rows."""
    rows = pq.read_table(source)
    keys = [order(r) for r in rows.to_pylist()]
    ranked = sorted(range(len(keys)), key=keys.__getitem__)
    os.makedirs(folder)
    step = -(-len(ranked) // parts)
    for n in range(parts):
        path = f"{folder}/part-{n}.parquet"
        pq.write_table(rows.take(pa.array(ranked[n * step : (n + 1) * step])), path)
        os.utime(path, (1_000_000 + n, 1_000_000 + n))


def delivered(folder, phases=("",)):
    """All messages in the order in which they were sent: by phase, micro-batch and place in the file."""
    for phase in phases:
        batches = glob.glob(f"{folder}/topic{phase}/batch_id=*")
        for batch in sorted(batches, key=lambda b: int(b.rpartition("=")[2])):
            for path in sorted(glob.glob(f"{batch}/*.parquet")):
                yield from pq.ParquetFile(path).read(["key", "value"]).to_pylist()


def position(row):
    env = json.loads(row["envelope"] or "{}").get("source") or {}
    return env.get("file") or "", env.get("pos") or 0, env.get("row") or 0


def test_lines_of_a_key_are_sent_in_landing_order(spark, data_root, scratch):
    source = f"{data_root}/odd/sensor_lines.parquet"
    place = lambda r: (r["landed_at"], r["file_name"], r["line_no"])
    in_files(source, f"{scratch}/in/sensor_lines.parquet", 3, place)
    lines.sensor_lines_to_keyed_topic(spark, f"{scratch}/in", f"{scratch}/out", files_per_trigger=1)
    assert len(glob.glob(f"{scratch}/out/topic/batch_id=*")) == 3
    want, got = {}, {}
    for row in sorted(pq.read_table(source).to_pylist(), key=place):
        want.setdefault(row["value"].split(",")[0].encode(), []).append(row["value"].encode())
    for row in delivered(f"{scratch}/out"):
        got.setdefault(row["key"], []).append(row["value"])
    assert got == want


@pytest.fixture(scope="module")
def feed(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    in_files(f"{data_root}/odd/cdc_envelopes.parquet", f"{folder}/cdc_envelopes.parquet", 3, position)
    in_files(f"{data_root}/odd/tag_snapshot.parquet", f"{folder}/tag_snapshot.parquet", 2, lambda r: r["id"])
    return folder


def test_changes_of_a_key_are_relayed_in_log_order(spark, feed, scratch):
    cdc.cdc_relay_to_topic(spark, feed, folder=scratch, files_per_trigger=1)
    last = {}
    for row in delivered(scratch, ["/phase=log"]):
        now = position({"envelope": row["value"]})
        assert last.get(row["key"], ("",)) <= now
        last[row["key"]] = now
    assert len(last) > 10


def test_the_upsert_topic_ends_with_the_current_rows(spark, feed, scratch):
    """The last message of each key decides, so the snapshot has to come first and changes in log order."""
    cdc.cdc_tags_upsert_sync(spark, feed, folder=scratch, files_per_trigger=1)
    last = {}
    for row in delivered(scratch, ["/phase=snapshot", "/phase=log"]):
        last[json.loads(row["key"])["id"]] = row["value"] and json.loads(row["value"])["tags"]
        if row["value"] is None:
            last[json.loads(row["key"])["id"]] = KeyError
    current = {r.id: r.tags for r in cdc.cdc_current_tags(spark, feed).collect()}
    assert {k: v for k, v in last.items() if v is not KeyError} == current


def test_tag_counts_over_small_batches_and_a_restart(spark, feed, scratch):
    first = cdc.cdc_tag_counts_stream(spark, feed, scratch, files_per_trigger=1).collect()
    again = cdc.cdc_tag_counts_stream(spark, feed, scratch, files_per_trigger=1).collect()
    want = {}
    for r in cdc.cdc_current_tags(spark, feed).collect():
        for tag in {t.strip(" ") for t in (r.tags or "").split(",")} - {""}:
            want[tag] = want.get(tag, 0) + 1
    assert {r.tag: r.row_count for r in first} == {r.tag: r.row_count for r in again} == want


def test_tag_counts_of_odd_changes(spark, scratch):
    """The first of two rows with one id or one place in the log holds; a null id is a row; the counts need no Python in tasks."""
    def arrive(name, *rows):
        spark.createDataFrame(rows, tables.SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    def change(op, before, after, pos):  # made up for this test
        source = {"db": "shop", "table": "tags", "file": "bin.1", "pos": pos, "row": 0}
        envelope = json.dumps({"before": before, "after": after, "op": op, "source": source})
        arrive("cdc_envelopes", ("x.shop.tags", datetime.datetime(2026, 1, 1), envelope))

    def counts():
        return {r.tag: r.row_count for r in cdc.cdc_tag_counts_stream(spark, scratch, f"{scratch}/run").collect()}

    arrive("tag_snapshot")
    arrive("cdc_envelopes", ("x.shop.tags", datetime.datetime(2026, 1, 1), None))
    assert counts() == {}
    arrive("tag_snapshot", (1, "a, b,a"), (2, None))
    assert counts() == {"a": 1, "b": 1}
    arrive("tag_snapshot", (1, "c"))
    change("c", None, {"id": None, "tags": "a,n"}, 4)
    change("u", {"id": 2, "tags": None}, {"id": 2, "tags": "b,d"}, 5)
    assert counts() == {"a": 2, "b": 2, "n": 1, "d": 1}
    change("u", {"id": 2, "tags": None}, {"id": 2, "tags": "z"}, 5)
    change("d", {"id": 1, "tags": "a, b,a"}, None, 6)
    assert counts() == {"a": 1, "b": 1, "n": 1, "d": 1}
    state = spark.read.format("state-metadata").load(f"{scratch}/run/carried_checkpoint")
    assert {r.operatorName for r in state.collect()} == {"stateStoreSave"}


def test_each_line_is_stamped_with_a_time_of_the_run(spark, data_root):
    began = time.time()
    got = lines.with_arrival_time(spark, f"{data_root}/odd").collect()
    source = pq.read_table(f"{data_root}/odd/sensor_lines.parquet").to_pylist()
    assert sorted((r.file_name, r.line_no, r.value) for r in got) == sorted((r["file_name"], r["line_no"], r["value"]) for r in source)
    assert all(began - 1 <= r.processed_at.timestamp() <= time.time() for r in got)
