"""Plan checks: pruning and pushdown reach the scan, batch paths stay in the JVM, and
every window frame is partitioned (so no job funnels all rows into one task)."""

import contextlib
import io
import re

import pytest

from tidewater.plans import cdc, lines, readings, windows, words


def explain(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


JVM_ONLY = [
    readings.project_sensor_id, readings.filter_rows, readings.filter_by_id, readings.flat_map_readings,
    readings.co_map, readings.stream_join, readings.key_by, readings.shuffle_rows, readings.rebalance,
    readings.replicate_to_shards, readings.partition_custom,
    windows.sensor_daily_reduce, windows.sensor_window_reduce, windows.sensor_window_sum,
    windows.sensor_window_contents, windows.sliding_window, windows.window_all, windows.session_window,
    windows.count_window, windows.sensor_sliding_count_windows, windows.sensor_running_sum,
    windows.sensor_running_reduce, windows.running_max, windows.running_min, windows.running_max_by,
    windows.global_window, lines.sensor_line_rejects, lines.union_all, lines.sensor_window_sum_report,
    lines.sensor_ws_merge, cdc.cdc_envelope_decode, cdc.cdc_compact_json, cdc.cdc_snapshot_and_changes,
    cdc.cdc_changelog_rows, cdc.cdc_current_tags, cdc.cdc_current_ws, words.tokenize_lines,
]
PYTHON_NODES = ["ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_batch_jobs_stay_in_the_jvm_and_partition_every_window(spark, sf01, job):
    plan = explain(job(spark, sf01))
    for node in PYTHON_NODES:
        assert node not in plan
    windows_args = re.findall(r"\(\d+\) Window\s*\nInput \[\d+\]: \[[^\n]*\]\nArguments: ([^\n]*)", plan)
    for args in windows_args:
        # Arguments: [window expressions], [partition spec], [order spec]
        partition_spec = args.split("], [")[-2]
        assert partition_spec.strip() != ""
    if job in (windows.sensor_running_sum, windows.count_window, windows.session_window):
        assert windows_args


def test_projection_reaches_the_scan(spark, sf01):
    plan = explain(readings.project_sensor_id(spark, sf01))
    assert "ReadSchema: struct<id:string>" in plan


def test_sensor_filter_is_pushed_down(spark, sf01):
    plan = explain(readings.filter_by_id(spark, sf01))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(id,s1\)", plan)


def test_running_aggregates_read_only_needed_columns(spark, sf01):
    plan = explain(windows.sensor_running_reduce(spark, sf01))
    for schema in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan):
        assert "arrived_at" not in schema


def test_windows_aggregate_map_side(spark, sf01):
    plan = explain(windows.sensor_window_reduce(spark, sf01), "simple")
    assert plan.count("HashAggregate") >= 2 or plan.count("SortAggregate") >= 2
