"""Readings that arrive out of order all count; invalid JSON fails the topic table."""

import datetime as dt

import pytest

from tidewater.plans import windows
from tidewater.sources.topics import json_table


def test_files_with_the_newest_readings_first_lose_nothing(spark, scratch):
    schema = "seq bigint, id string, ts bigint, vc int, arrived_at timestamp"
    for k in range(3):
        at = dt.datetime(2026, 10, 6 - k, 12)
        rows = [(k * 100 + i, f"s{i % 4}", i, 1, at + dt.timedelta(seconds=i)) for i in range(100)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/sensor_readings.parquet")
    out = windows.sensor_window_reduce_stream(spark, scratch, files_per_trigger=1)
    assert sum(r["row_count"] for r in out.collect()) == 300


@pytest.mark.parametrize("value", ["", '{"id":1,"tags":"a"} junk', "[1]", "7", '{"id":1},{"id":2}'])
def test_values_that_are_not_one_json_object_fail(spark, value):
    """Deliberately invalid values, made up for the test."""
    rows = spark.createDataFrame([("t", bytearray(value.encode()))], "topic string, value binary")
    with pytest.raises(Exception):
        json_table(rows, "t", "id bigint, tags string").collect()
