"""Each job against its reference SQL, run by DuckDB over the same Parquet tables.

Runs at sf0.01 and on the small table copy with nulls, repeated rows and repeated keys.
"""

import os

import pytest

import compare
from tidewater.plans import cdc, lines, readings, topics, windows, words

CASES = [
    (readings.project_sensor_id, readings.PROJECT_SENSOR_ID_SQL),
    (readings.filter_rows, readings.FILTER_ROWS_SQL),
    (readings.filter_by_id, readings.FILTER_BY_ID_SQL),
    (readings.flat_map_readings, readings.FLAT_MAP_READINGS_SQL),
    (readings.vc_parity_split, readings.VC_PARITY_SPLIT_SQL),
    (readings.co_map, readings.CO_MAP_SQL),
    (readings.stream_join, readings.STREAM_JOIN_SQL),
    (readings.replicate_to_shards, readings.REPLICATE_TO_SHARDS_SQL),
    (readings.partition_custom, readings.PARTITION_CUSTOM_SQL),
    (windows.sensor_daily_reduce, windows.SENSOR_DAILY_REDUCE_SQL),
    (windows.sensor_window_reduce, windows.SENSOR_WINDOW_REDUCE_SQL),
    (windows.sensor_window_reduce_stream, windows.SENSOR_WINDOW_REDUCE_SQL),
    (windows.sensor_window_sum, windows.SENSOR_WINDOW_SUM_SQL),
    (windows.sensor_window_contents, windows.SENSOR_WINDOW_CONTENTS_SQL),
    (windows.sliding_window, windows.SLIDING_WINDOW_SQL),
    (windows.window_all, windows.WINDOW_ALL_SQL),
    (windows.session_window, windows.SESSION_WINDOW_SQL),
    (windows.sensor_dynamic_sessions, windows.SENSOR_DYNAMIC_SESSIONS_SQL),
    (windows.sensor_dynamic_session_rejects, windows.SENSOR_DYNAMIC_SESSION_REJECTS_SQL),
    (windows.count_window, windows.COUNT_WINDOW_SQL),
    (windows.sensor_sliding_count_windows, windows.SENSOR_SLIDING_COUNT_WINDOWS_SQL),
    (windows.sensor_sessions_stream, windows.SESSION_WINDOW_SQL),
    (windows.sensor_daily_levels, windows.SENSOR_DAILY_LEVELS_SQL),
    (windows.sensor_running_sum, windows.SENSOR_RUNNING_SUM_SQL),
    (windows.sensor_running_reduce, windows.SENSOR_RUNNING_REDUCE_SQL),
    (windows.running_max, windows.RUNNING_MAX_SQL),
    (windows.running_min, windows.RUNNING_MIN_SQL),
    (windows.running_max_by, windows.RUNNING_MAX_BY_SQL),
    (lines.sensor_line_rejects, lines.SENSOR_LINE_REJECTS_SQL),
    (lines.sensor_side_output_routing, lines.SENSOR_SIDE_OUTPUT_ROUTING_SQL),
    (lines.union_all, lines.UNION_ALL_SQL),
    (lines.sensor_readings_jdbc_insert, lines.SENSOR_READINGS_JDBC_INSERT_SQL),
    (lines.sensor_window_sum_report, lines.SENSOR_WINDOW_SUM_REPORT_SQL),
    (lines.sensor_ws_merge, lines.SENSOR_WS_MERGE_SQL),
    (lines.sensor_lines_to_topic, lines.SENSOR_LINES_TO_TOPIC_SQL),
    (lines.sensor_lines_bucketed_files, lines.SENSOR_LINES_BUCKETED_FILES_SQL),
    (lines.sensor_lines_to_keyed_topic, lines.SENSOR_LINES_TO_KEYED_TOPIC_SQL),
    (cdc.cdc_envelope_decode, cdc.CDC_ENVELOPE_DECODE_SQL),
    (cdc.cdc_snapshot_and_changes, cdc.CDC_SNAPSHOT_AND_CHANGES_SQL),
    (cdc.cdc_changelog_rows, cdc.CDC_CHANGELOG_ROWS_SQL),
    (cdc.cdc_current_tags, cdc.CDC_CURRENT_TAGS_SQL),
    (cdc.cdc_tags_history, cdc.CDC_TAGS_HISTORY_SQL),
    (cdc.cdc_current_ws, cdc.CDC_CURRENT_WS_SQL),
    (cdc.cdc_database_copy, cdc.CDC_DATABASE_COPY_SQL),
    (cdc.cdc_current_tags_stream, cdc.CDC_CURRENT_TAGS_STREAM_SQL),
    (cdc.cdc_current_ws_stream, cdc.CDC_CURRENT_WS_STREAM_SQL),
    (cdc.cdc_tag_counts_stream, cdc.CDC_TAG_COUNTS_STREAM_SQL),
    (cdc.cdc_resumable_capture, cdc.CDC_RESUMABLE_CAPTURE_SQL),
    (cdc.cdc_ws_reconcile, cdc.CDC_WS_RECONCILE_SQL),
    (topics.tags_topic_current, topics.TAGS_TOPIC_CURRENT_SQL),
    (readings.sensor_readings_last_mark, readings.SENSOR_READINGS_LAST_MARK_SQL),
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
]

JSON_COLUMNS = {cdc.cdc_envelope_decode: [3, 4], cdc.cdc_database_copy: [2]}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, dataset, job, sql):
    data_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {dataset} tables")
    got = compare.spark_rows(job(spark, data_dir))
    want = compare.duck_rows(compare.duck(data_dir), sql)
    cols = JSON_COLUMNS.get(job)
    if cols:
        got, want = compare.json_rows(got, cols), compare.json_rows(want, cols)
    assert len(got) == len(want)
    assert got == want
