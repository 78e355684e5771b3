"""User-written folds, triggers and aggregates against plain Python loops."""

import itertools
import random

import pytest

import compare
import user_functions
from tidewater.operators import aggregates, folds
from tidewater.plans import windows
from tidewater.sources import tables
from tidewater.streaming import folds as stream_folds
from tidewater.streaming import runner
from user_functions import Spread, never_forgets

SCHEMA = "seq bigint, id string, vc int, note string"


@pytest.fixture(scope="module", autouse=True)
def on_workers(spark):
    """Workers import the user's functions from a file of their own."""
    spark.sparkContext.addPyFile(user_functions.__file__)


def made_up_rows(n=600, seed=1):
    rng = random.Random(seed)
    ids = ["hot"] * 6 + ["a", "b", None]
    return [(i * 3, rng.choice(ids), rng.choice([None, 0, -5, 2_100_000_000, *range(1, 60)]), None) for i in range(n)]


def loop(rows, step, value=2):
    """What a fold emits for each row, by seq."""
    states, out = {}, {}
    for row in sorted(rows, key=lambda r: r[0]):
        states[row[1]], out[row[0]] = step(states.get(row[1]), row[value])
    return out


@pytest.mark.parametrize("step,emits,chunk", [
    (windows.moved_by(20), "out boolean", 10_000), (windows.moved_by(20), "out boolean", 7), (never_forgets, "out bigint", 50)])
def test_fold_equals_a_loop(spark, step, emits, chunk):
    rows = made_up_rows(400)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = folds.fold(df, ["id"], "seq", step, ["vc"], emits, chunk)
    assert got.columns == ["seq", "id", "vc", "note", "out"]
    assert {r.seq: r.out for r in got.collect()} == loop(rows, step)
    assert got.count() == len(rows)


def test_fold_of_no_rows(spark):
    assert folds.fold(spark.createDataFrame([], SCHEMA), ["id"], "seq", never_forgets, ["vc"], "out bigint").count() == 0


def test_fold_over_micro_batches_equals_a_loop(spark, scratch):
    rows = made_up_rows(300)
    for n, part in enumerate(itertools.batched(rows, 100)):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        # The job stops after each delivery and goes on from its checkpoint with the next one.
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")
        out = stream_folds.fold_stream(stream, ["id"], "seq", windows.moved_by(20), ["vc"], "kept boolean")
        runner.to_files(out, f"{scratch}/out", f"{scratch}/checkpoint")
    got = spark.read.parquet(f"{scratch}/out")
    assert {r.seq: r.kept for r in got.collect()} == loop(rows, windows.moved_by(20))
    assert compare.spark_rows(got.drop("kept")) == compare.spark_rows(spark.createDataFrame(rows, SCHEMA))


@pytest.mark.parametrize("chunk", [10_000, 40])
def test_triggered_windows_equal_a_loop(spark, chunk):
    rows = made_up_rows(500, seed=2)
    want, open_windows, number = [], {}, {}
    for seq, key, vc, _ in rows:
        window = open_windows.setdefault(key, [])
        window.append((seq, vc))
        if sum(v or 0 for _, v in window) >= 100:
            known = [v for _, v in window if v is not None]
            want.append((key, number.get(key, 0), window[0][0], seq, len(window), sum(known)))
            number[key] = number.get(key, 0) + 1
            open_windows[key] = []
    got = windows.trigger_windows(spark.createDataFrame(rows, SCHEMA), windows.sum_reaches(100), chunk)
    assert compare.spark_rows(got) == sorted(want, key=repr)


def test_thinning_its_own_result_changes_nothing(spark, sf01):
    once = windows.sensor_readings_thinned(spark, sf01)
    assert compare.spark_rows(windows.thinned(once, 20)) == compare.spark_rows(once)
    readings = [(r.seq, r.id, r.vc) for r in tables.readings(spark, sf01).collect()]
    kept = loop(readings, windows.moved_by(20))
    assert {r.seq for r in once.collect()} == {seq for seq, keep in kept.items() if keep}


@pytest.mark.parametrize("partitions,keys_held", [(1, 1000), (7, 1000), (7, 1)])
def test_user_aggregate_for_any_partitioning(spark, partitions, keys_held):
    rows = made_up_rows(500) + [(9999, "nulls only", None, None)]
    want = []
    for key in {r[1] for r in rows}:
        values = [r[2] for r in rows if r[1] == key and r[2] is not None]
        want.append((key, max(values) - min(values) if values else None))
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    got = aggregates.aggregate(df, ["id"], ["vc"], Spread(), "spread bigint", keys_held)
    assert compare.spark_rows(got) == sorted(want, key=repr)
    assert aggregates.aggregate(df.limit(0), ["id"], ["vc"], Spread(), "spread bigint").count() == 0
