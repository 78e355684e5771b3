"""The latest earlier row of another table, against brute force, with a hot key cut into small chunks."""

import datetime as dt
import random

from tidewater.operators import combine


def test_latest_before_equals_brute_force(spark):
    rng = random.Random(5)
    at = lambda: dt.datetime(2026, 10, 5, 0, 0, rng.randrange(40))
    key = lambda: rng.choice(["hot", "hot", "hot", "a", "b", None])
    left = [(i, key(), at()) for i in range(200)]
    right = [(i, key(), at(), rng.choice([None, "x", "y"])) for i in range(60)]
    got = combine.latest_before(
        spark.createDataFrame(left, "seq int, id string, seen timestamp"), "seen",
        spark.createDataFrame(right, "mark int, id string, put timestamp, label string"), "put", "id", "mark", rows_per_chunk=7)
    want = set()
    for seq, k, seen in left:
        fits = [r for r in right if r[1] == k and k is not None and r[2] <= seen]
        mark, _, put, label = max(fits, key=lambda r: (r[2], r[0])) if fits else (None,) * 4
        want.add((seq, k, seen, mark, put, label))
    assert {tuple(r) for r in got.collect()} == want
