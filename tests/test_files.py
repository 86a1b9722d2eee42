"""File exports, re-layouts and partitioned reads."""

from pyspark.sql import functions as F

from tidemark.operators.layout import interleave_bits
from tidemark.plans.ingest import ingest_pos_transactions


def test_interleave_bits(spark):
    row = spark.range(1).select(interleave_bits(F.lit(3), F.lit(0)).alias("a"),
                                interleave_bits(F.lit(0), F.lit(1)).alias("b"),
                                interleave_bits(F.lit(5), F.lit(2)).alias("c")).first()
    assert (row.a, row.b, row.c) == (0b101, 0b10, 0b011001)
