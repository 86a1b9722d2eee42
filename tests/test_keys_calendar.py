"""Surrogate keys and the calendar."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F
from tidemark.operators.keys import dense_keys


def test_dense_keys_equal_global_row_number(spark):
    # Many ties in the first column (as with versions opened by one load) and NULLs.
    rows = [(None if i % 97 == 0 else (i % 3), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    got = {(r.a, r.b): r.k for r in dense_keys(df, ["a", "b"], "k", start=1001).collect()}
    w = Window.orderBy(F.col("a").asc_nulls_first(), "b")
    want = {(r.a, r.b): r.k for r in df.select("a", "b", (F.row_number().over(w) + 1000)
                                                .alias("k")).collect()}
    assert got == want


def test_dense_keys_same_on_every_layout(spark):
    df = spark.range(3000).select((F.col("id") * 37 % 3000).alias("x"))
    a = {r.x: r.k for r in dense_keys(df.repartition(3), ["x"], "k").collect()}
    b = {r.x: r.k for r in dense_keys(df.repartition(11), ["x"], "k", buckets=5).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 3001))


def test_dense_keys_with_over_a_thousand_partitions(spark):
    df = spark.range(9000).select((F.col("id") * 7919 % 9000).alias("x"))
    got = dense_keys(df, ["x"], "k", start=0, buckets=1200)
    assert got.count() == 9000 and got.where("k <> x").count() == 0
