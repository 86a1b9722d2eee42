import random

from pyspark.sql import functions as F

from tidemark.operators.asof import as_of_join


def test_equals_a_search_per_row(spark):
    """A key with most rows of both tables, equal times, and rows without key or time."""
    rng = random.Random(8)
    key = lambda: rng.choice([1] * 8 + [2, 3, None])
    time = lambda: rng.choice([None, *range(0, 40_000, 400)])
    left = [(i, key(), time()) for i in range(800)]
    right = [(key(), time(), f"v{i}") for i in range(300)]
    stamp = F.timestamp_seconds("t")
    got = as_of_join(spark.createDataFrame(left, "id int, k int, t int"), spark.createDataFrame(right, "k int, t int, v string"),
                     key=(F.col("k"), F.col("k")), time=(stamp, stamp), tie=F.col("v"), found="newest")
    assert got.columns == ["id", "k", "t", "newest"]
    rows = sorted((r.id, r.k, r.t, r.newest and tuple(r.newest)) for r in got.collect())
    want = []
    for i, k, t in left:
        known = [r for r in right if None not in (k, t, *r[:2]) and r[0] == k and r[1] <= t]
        want.append((i, k, t, max(known, key=lambda r: r[1:]) if known else None))
    assert rows == sorted(want)
