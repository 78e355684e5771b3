"""Change data capture: decoding change envelopes, changelogs and current table state.

A change envelope is JSON ``{"before", "after", "source", "op", "ts_ms", ...}`` with
whole row images.  ``source.file``/``source.pos``/``source.row`` order changes (file
names sort in log order).  Null envelopes (tombstones) and schema-change records (no
``op``) carry no row change.

Change kinds follow the changelog convention: ``r`` (snapshot read) and ``c`` give
``+I`` of the after image; ``u`` gives ``-U`` of the before image (step 0) and ``+U`` of
the after image (step 1); ``d`` gives ``-D`` of the before image.  The current table is
the last changelog row per key, kept when it is ``+I``/``+U``.  Because every change
carries whole rows, replaying changes (a restarted feed, changes already contained in
a snapshot) converges to the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators import running
from tidewater.session import stored

ENVELOPE_SCHEMA = (
    "before string, after string, op string, ts_ms bigint, "
    "source struct<db: string, table: string, file: string, pos: bigint, row: int, snapshot: string, ts_ms: bigint>"
)

# Row images of the captured tables, as declared by their DDL.
TABLE_SCHEMAS = {
    "shop.tags": "id bigint, tags string",
    "shop.ws": "id string, ts bigint, vc int",
    "shop.audit_log": "log_id bigint, actor string, action string, at bigint",
}

ROW_KIND = "row_kind"
ORDER = "__order"


def decode(
    envelopes: DataFrame, dedupe: str = "text", replay_horizon: str | None = None, wanted: Column | None = None
) -> DataFrame:
    """Typed change rows from raw envelopes.

    Tombstones and schema changes are dropped.  Replays (an envelope text seen before)
    yield no further row: ``dedupe="text"`` compares whole texts (batch);
    ``dedupe="position"`` compares the log position plus a 64-bit hash of the text,
    which keeps streaming state small; ``"none"`` keeps replays (for consumers that are
    idempotent anyway).  Images stay JSON text (``before``, ``after``).  ``wanted``, a
    condition on ``db`` and ``table_name``, is applied before replays are removed, so other
    tables' changes are neither shuffled nor remembered.

    On a stream, ``replay_horizon`` (e.g. ``"1 hour"``) bounds the replay-removal state:
    a change is remembered until the capture time passes its own by that much, so a
    replay must arrive within the horizon to be recognised.  Without it every position
    is remembered for the life of the query.
    """
    live = envelopes.where(F.col("envelope").isNotNull())
    parsed = live.select("*", F.from_json("envelope", ENVELOPE_SCHEMA).alias("__e"))
    parsed = parsed.where(F.col("__e.op").isNotNull())
    out = parsed.select(
        *[c for c in envelopes.columns],
        F.col("__e.source.db").alias("db"),
        F.col("__e.source.table").alias("table_name"),
        F.col("__e.op").alias("op"),
        F.col("__e.before").alias("before"),
        F.col("__e.after").alias("after"),
        F.col("__e.source.file").alias("file"),
        F.col("__e.source.pos").alias("pos"),
        F.col("__e.source.row").alias("row"),
        F.col("__e.ts_ms").alias("ts_ms"),
        F.col("__e.source.ts_ms").alias("changed_ms"),
    )
    if wanted is not None:
        out = out.where(wanted)
    if dedupe == "text":
        out = out.dropDuplicates(["envelope"])
    elif dedupe == "position":
        out = out.withColumn("__h", F.xxhash64("envelope"))
        if replay_horizon and out.isStreaming:
            out = out.withWatermark("captured_at", replay_horizon).dropDuplicatesWithinWatermark(
                ["file", "pos", "row", "__h"]
            )
        else:
            out = out.dropDuplicates(["file", "pos", "row", "__h"])
        out = out.drop("__h")
    return out


def image(json_text: Column, schema: str) -> Column:
    """A JSON row image as a typed struct."""
    return F.from_json(json_text, schema)


def compact_json(changes: DataFrame, topic_col: str = "capture_topic") -> Column:
    """``{db, tableName, before, after, op}`` as JSON, leaving out null images and null columns.

    ``db`` and ``tableName`` are the second and third dot-separated parts of the capture
    topic.  Images keep all their columns, whatever the table.
    """
    parts = F.split(F.col(topic_col), r"\.", -1)

    def filled(text: Column) -> Column:
        return F.map_filter(F.from_json(text, "map<string, variant>"), lambda _, v: v.isNotNull() & ~F.is_variant_null(v))

    # to_json leaves out null fields, so a null image disappears from the object.
    return F.to_json(
        F.struct(
            F.get(parts, 1).alias("db"),
            F.get(parts, 2).alias("tableName"),
            filled(F.col("before")).alias("before"),
            filled(F.col("after")).alias("after"),
            F.col("op").alias("op"),
        )
    )


def typed_changes(changes: DataFrame, schema: str, prefix_before: str = "before_", prefix_after: str = "after_") -> DataFrame:
    """Flatten the images of one table into ``before_*`` and ``after_*`` columns."""
    fields = [f.name for f in StructType.fromDDL(schema).fields]
    b, a = image(F.col("before"), schema), image(F.col("after"), schema)
    return changes.select(
        "*",
        *[b[f].alias(prefix_before + f) for f in fields],
        *[a[f].alias(prefix_after + f) for f in fields],
    )


def snapshot_changes(snapshot: DataFrame, fields: list[str]) -> DataFrame:
    """Snapshot rows as ``op='r'`` changes with no position and no before image."""
    return snapshot.select(
        F.lit("r").alias("op"),
        F.lit(None).cast("string").alias("file"),
        F.lit(None).cast("bigint").alias("pos"),
        F.lit(None).cast("int").alias("row"),
        *[F.lit(None).cast(snapshot.schema[f].dataType).alias(f"before_{f}") for f in fields],
        *[F.col(f).alias(f"after_{f}") for f in fields],
    )


def snapshot_images(snapshot: DataFrame, table: str) -> DataFrame:
    """The same with whole rows as JSON images, whatever their columns, for changes of many tables."""
    return snapshot.select(
        F.lit(table).alias("table_name"), F.lit("r").alias("op"), F.lit(None).cast("string").alias("file"),
        F.lit(None).cast("bigint").alias("pos"), F.lit(None).cast("int").alias("row"), F.lit(None).cast("string").alias("before"),
        F.to_json(F.struct(*snapshot.columns), {"ignoreNullFields": "false"}).alias("after"))


def change_order(is_snapshot: Column | None = None) -> Column:
    """Sort key of a change: snapshot rows first, then ``(file, pos, row)``."""
    snap = is_snapshot if is_snapshot is not None else F.col("file").isNull()
    return F.struct(F.when(snap, 0).otherwise(1).alias("phase"), F.col("file"), F.col("pos"), F.col("row"))


def changelog(changes: DataFrame, fields: list[str]) -> DataFrame:
    """One or two changelog rows per change: ``row_kind``, position, ``step``, then the image."""

    def entry(kind: str, step: int, side: str) -> Column:
        return F.struct(
            F.lit(kind).alias(ROW_KIND),
            F.lit(step).alias("step"),
            *[F.col(f"{side}_{f}").alias(f) for f in fields],
        )

    op = F.col("op")
    entries = (
        F.when(op.isin("r", "c"), F.array(entry("+I", 0, "after")))
        .when(op == "u", F.array(entry("-U", 0, "before"), entry("+U", 1, "after")))
        .when(op == "d", F.array(entry("-D", 0, "before")))
    )
    exploded = changes.select("file", "pos", "row", F.explode(entries).alias("__c"))
    return exploded.select(
        F.col(f"__c.{ROW_KIND}"), "file", "pos", "row", F.col("__c.step").cast("int").alias("step"),
        *[F.col(f"__c.{f}") for f in fields],
    )


def changelog_order() -> Column:
    """Sort key of a changelog row: snapshot rows first, then ``(file, pos, row, step)``."""
    return F.struct(
        F.when(F.col("file").isNull(), 0).otherwise(1).alias("phase"),
        F.col("file"), F.col("pos"), F.col("row"), F.col("step"),
    )


def last_per_key(log: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Each key's deciding (last) changelog row: key, its fields, and ``deleted``.

    A grouped arg-max, so a hot key is reduced map-side before the shuffle.
    """
    last = F.max_by(F.struct(F.col(ROW_KIND), *[F.col(f) for f in fields if f != key]), changelog_order())
    out = log.groupBy(key).agg(last.alias("__l"))
    return out.select(
        key,
        *[F.col(f"__l.{f}").alias(f) for f in fields if f != key],
        F.col(f"__l.{ROW_KIND}").isin("-U", "-D").alias("deleted"),
    )


def current_table(log: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The table defined by a changelog: keys whose last row is an insert or update."""
    last = last_per_key(log, key, fields)
    return last.where(~F.col("deleted")).drop("deleted")


def log_position(file: Column, pos: Column) -> Column:
    """A change's place in the log as one integer: the file's number, then the offset in it."""
    number = F.regexp_extract(file, r"(\d+)$", 1).cast("bigint")
    return F.shiftleft(number, 36) + pos


def history(
    changes: DataFrame, snapshot: DataFrame, key: str, fields: list[str], rows_per_chunk: int = running.DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Every version of each row with the time in which it held: key, ``version``, fields, ``valid_from``, ``valid_to``.

    ``changes`` are typed changes without replays (``before_*``, ``after_*``, ``changed_ms``).  An after image starts
    a version, and the next change of its key ends it, be it an update, a delete or a change to another key.  The before
    image of a key's first change is a version with no known start.  Rows of ``snapshot`` without any change are one
    version with neither bound; the others are told by their changes.  A null key names no row.

    The end of a version is found by a chunked scan that looks ahead, so a key with very many changes is split over
    tasks.
    """
    rest = [f for f in fields if f != key]
    old, new = F.col(f"before_{key}"), F.col(f"after_{key}")

    def image_of(side: str, when: Column) -> Column:
        return F.when(when, F.struct(*[F.col(f"{side}_{f}").alias(f) for f in rest]))

    same = F.coalesce(old == new, F.lit(False))
    concerned = F.array(
        F.when(new.isNotNull(), F.struct(new.alias("k"), image_of("after", F.lit(True)).alias("new"), image_of("before", same).alias("old"))),
        F.when(old.isNotNull() & ~same, F.struct(
            old.alias("k"), image_of("after", F.lit(False)).alias("new"), image_of("before", F.lit(True)).alias("old"))),
    )
    events = changes.select(
        log_position(F.col("file"), F.col("pos")).alias("at"), F.col("row").alias("nth"),
        F.timestamp_millis("changed_ms").alias("time"), F.explode(F.array_compact(concerned)).alias("e"),
    ).select(F.col("e.k").alias(key), "at", "nth", "time", "e.new", "e.old")
    events = stored(events, "history")

    first = events.groupBy(key).agg(F.min_by(F.struct("old", "time"), F.struct("at", "nth")).alias("f")).where("f.old is not null")
    before = first.select(
        key, F.lit(1).cast("bigint").alias("version"), *[F.col(f"f.old.{f}").alias(f) for f in rest],
        F.lit(None).cast("timestamp").alias("valid_from"), F.col("f.time").alias("valid_to"))

    starts = F.when(F.col("new").isNotNull(), 1).otherwise(0)
    known = F.when(F.col("old").isNotNull(), 1).otherwise(0)
    scanned = running.running(
        events.withColumn("known", known).drop("old"), [key], "at",
        [running.run_sum("nth_start", starts), running.key_first("earlier", "known"), running.next_row("valid_to", "time")],
        ["nth"], rows_per_chunk)
    after = scanned.where("new is not null").select(
        key, (F.col("nth_start") + F.col("earlier")).cast("bigint").alias("version"), *[F.col(f"new.{f}").alias(f) for f in rest],
        F.col("time").alias("valid_from"), "valid_to")

    untouched = snapshot.join(events.select(key).distinct(), key, "left_anti").select(
        key, F.lit(1).cast("bigint").alias("version"), *rest,
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    return before.unionByName(after).unionByName(untouched)


def current_rows(changes: DataFrame, keys: dict[str, str], default_key: str = "id") -> DataFrame:
    """The rows that any number of tables hold after their changes: table_name, row_key, row_json.

    ``changes`` have ``table_name``, ``op``, ``file``, ``pos``, ``row`` and the images as JSON, so tables and columns
    need no declaration; those without a position are rows of a snapshot and come first.  ``keys`` names the key column
    of tables whose key isn't ``default_key``.  A change concerns the keys of both its images, and the last one that
    concerns a key decides: its after image is the row if it has that key, otherwise the row is gone.  A null key names
    no row.  Changes that arrive again change nothing.
    """
    named = F.create_map(*[F.lit(x) for pair in keys.items() for x in pair])[F.col("table_name")] if keys else F.lit(None)
    keyed = changes.where("table_name is not null").withColumn("__k", F.concat(F.lit("$['"), F.coalesce(named, F.lit(default_key)), F.lit("']")))
    keyed = keyed.withColumn("__old", F.expr("get_json_object(before, __k)")).withColumn("__new", F.expr("get_json_object(after, __k)"))
    events = keyed.select(
        "table_name", "after", "__new", F.explode(F.array_distinct(F.array_compact(F.array("__old", "__new")))).alias("row_key"),
        F.struct(change_order().alias("at"), (F.col("op") != "r").alias("later")).alias("__at"))
    row = F.struct(F.when(F.col("__new") == F.col("row_key"), F.col("after")).alias("json"))
    last = events.groupBy("table_name", "row_key").agg(F.max_by(row, "__at").alias("__l"))
    return last.where("__l.json is not null").select("table_name", "row_key", F.col("__l.json").alias("row_json"))


def differences(source: DataFrame, replica: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Keys whose rows differ, with a ``finding`` and both sides' values.

    ``missing`` rows are only in the source, ``extra`` ones only in the replica, ``different`` ones in both.
    Two nulls are equal.  Each side has one row for each key.
    """
    s = source.select(F.col(key).alias("__s"), *[F.col(f).alias(f"source_{f}") for f in fields], F.lit(True).alias("__in_s"))
    r = replica.select(F.col(key).alias("__r"), *[F.col(f).alias(f"replica_{f}") for f in fields], F.lit(True).alias("__in_r"))
    equal = F.lit(True)
    for f in fields:
        equal = equal & F.col(f"source_{f}").eqNullSafe(F.col(f"replica_{f}"))
    finding = F.when(F.col("__in_r").isNull(), "missing").when(F.col("__in_s").isNull(), "extra").when(~equal, "different")
    joined = s.join(r, F.col("__s") == F.col("__r"), "full").withColumn("finding", finding).where("finding is not null")
    return joined.select(F.coalesce("__s", "__r").alias(key), "finding", *[f"source_{f}" for f in fields], *[f"replica_{f}" for f in fields])


def upsert_messages(changes: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Upsert-topic records per change: JSON key ``{key: ...}``, JSON row value or null.

    Inserts and updates give the new row; deletes give a null value; an update that
    changes the key also gives a null value for the old key (before the new row).  Null
    columns are written as ``null``.  Carries the order columns ``file``, ``pos``,
    ``row``, ``step`` for per-key ordering.
    """
    def record(side: str, step: int, with_value: bool) -> Column:
        k = F.to_json(F.struct(F.col(f"{side}_{key}").alias(key)))
        v = F.to_json(F.struct(*[F.col(f"{side}_{f}").alias(f) for f in fields]), {"ignoreNullFields": "false"})
        return F.struct(k.alias("k"), (v if with_value else F.lit(None).cast("string")).alias("v"), F.lit(step).alias("step"))

    op = F.col("op")
    key_changed = F.col(f"before_{key}") != F.col(f"after_{key}")
    recs = (
        F.when(op.isin("r", "c"), F.array(record("after", 0, True)))
        .when((op == "u") & key_changed, F.array(record("before", 0, False), record("after", 1, True)))
        .when(op == "u", F.array(record("after", 1, True)))
        .when(op == "d", F.array(record("before", 0, False)))
    )
    out = changes.select("file", "pos", "row", F.explode(recs).alias("__m"))
    return out.select(
        F.encode(F.col("__m.k"), "UTF-8").alias("key"),
        F.encode(F.col("__m.v"), "UTF-8").alias("value"),
        "file", "pos", "row", F.col("__m.step").cast("int").alias("step"),
    )
