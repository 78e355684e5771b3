"""CDC jobs without reference SQL, checked against plain Python over the same envelopes."""

import json
import os
from collections import Counter

import duckdb
import pytest

from tidewater.plans import cdc


def envelopes(data_dir):
    path = os.path.join(data_dir, "cdc_envelopes.parquet")
    return duckdb.sql(f"SELECT capture_topic, envelope FROM read_parquet('{path}')").fetchall()


def changes(data_dir):
    """Unique envelopes with an op, in file order of first appearance."""
    seen, out = set(), []
    for topic, text in envelopes(data_dir):
        if text is None or text in seen:
            continue
        seen.add(text)
        env = json.loads(text)
        if env.get("op") is None:
            continue
        out.append((topic, text, env))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_compact_json(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    want = Counter()
    for topic, _, env in changes(data_dir):
        parts = topic.split(".")
        obj = {"db": parts[1], "tableName": parts[2], "op": env["op"]}
        for side in ("before", "after"):
            if env.get(side) is not None:
                obj[side] = {k: v for k, v in env[side].items() if v is not None}
        src = env["source"]
        want[(src["file"], src["pos"], src["row"], json.dumps(obj, sort_keys=True))] += 1
    got = Counter(
        (r.file, r.pos, r.row, json.dumps(json.loads(r.change_json), sort_keys=True))
        for r in cdc.cdc_compact_json(spark, data_dir).collect()
    )
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_relay_and_upsert_messages(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    tag_changes = [(t, e) for _, t, e in changes(data_dir) if e["source"]["db"] == "shop" and e["source"]["table"] == "tags"]
    relayed = Counter(r.value.decode("utf-8") for r in cdc.cdc_relay_to_topic(spark, data_dir).collect())
    assert relayed == Counter(t for t, _ in tag_changes)

    path = os.path.join(data_dir, "tag_snapshot.parquet")
    want = Counter()
    for i, tags in duckdb.sql(f"SELECT id, tags FROM read_parquet('{path}')").fetchall():
        want[(json.dumps({"id": i}), json.dumps({"id": i, "tags": tags}, sort_keys=True))] += 1
    for _, env in tag_changes:
        b, a, op = env.get("before"), env.get("after"), env["op"]
        if op in ("r", "c"):
            want[(json.dumps({"id": a["id"]}), json.dumps({"id": a["id"], "tags": a.get("tags")}, sort_keys=True))] += 1
        elif op == "u":
            if b["id"] != a["id"]:
                want[(json.dumps({"id": b["id"]}), None)] += 1
            want[(json.dumps({"id": a["id"]}), json.dumps({"id": a["id"], "tags": a.get("tags")}, sort_keys=True))] += 1
        elif op == "d":
            want[(json.dumps({"id": b["id"]}), None)] += 1
    got = Counter(
        (
            json.dumps(json.loads(r.key.decode("utf-8"))),
            None if r.value is None else json.dumps(json.loads(r.value.decode("utf-8")), sort_keys=True),
        )
        for r in cdc.cdc_tags_upsert_sync(spark, data_dir).collect()
    )
    assert got == want
