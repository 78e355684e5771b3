"""Versions of a keyed table: small cases by hand, and the same result when keys are split."""

import datetime as dt

import compare
from tidewater.operators import cdc
from tidewater.plans import cdc as plans
from tidewater.sources import tables

CHANGES = ("file string, pos bigint, row int, changed_ms bigint, before_id bigint, before_tags string, "
           "after_id bigint, after_tags string")


def at(second):
    return dt.datetime(1970, 1, 1, 0, 0, second, tzinfo=dt.timezone.utc)


def test_versions_of_updated_moved_deleted_and_untouched_rows(spark):
    log = [
        ("bin.000002", 5, 0, 4000, 1, "b", 1, None),  # null tags are a version too
        ("bin.000001", 9, 0, 1000, 1, "a", 1, "b"),
        ("bin.000002", 5, 1, 4000, None, None, 2, "x"),  # a second row of the same event
        ("bin.000010", 1, 0, 6000, 2, "x", 3, "x"),  # the row moves to another key
        ("bin.000011", 1, 0, 7000, 3, "x", None, None),
        ("bin.000011", 2, 0, 8000, None, None, 3, "again"),
    ]
    snapshot = spark.createDataFrame([(1, "old"), (9, "still")], "id bigint, tags string")
    want = [
        (1, 1, "a", None, at(1)), (1, 2, "b", at(1), at(4)), (1, 3, None, at(4), None),
        (2, 1, "x", at(4), at(6)), (3, 1, "x", at(6), at(7)), (3, 2, "again", at(8), None), (9, 1, "still", None, None),
    ]
    changes = spark.createDataFrame(log, CHANGES)
    want = sorted((tuple(map(compare.norm, r)) for r in want), key=repr)
    for rows_per_chunk in (100, 1):
        assert compare.spark_rows(cdc.history(changes, snapshot, "id", ["id", "tags"], rows_per_chunk)) == want
    assert cdc.history(changes.limit(0), snapshot.limit(0), "id", ["id", "tags"]).count() == 0


def test_versions_without_an_end_are_the_current_rows(spark, data_root):
    data = f"{data_root}/odd"
    wanted = cdc.F.expr("db = 'shop' and table_name = 'tags'")
    changes = cdc.decode(tables.read_table(spark, data, "cdc_envelopes"), dedupe="position", wanted=wanted)
    changes = cdc.typed_changes(changes, cdc.TABLE_SCHEMAS["shop.tags"])
    split = cdc.history(changes, tables.read_table(spark, data, "tag_snapshot"), "id", ["id", "tags"], rows_per_chunk=2)
    assert compare.spark_rows(split) == compare.spark_rows(plans.cdc_tags_history(spark, data))
    current = split.where("valid_to is null").select("id", "tags")
    assert compare.spark_rows(current) == compare.spark_rows(plans.cdc_current_tags(spark, data))
