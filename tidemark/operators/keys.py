"""Surrogate keys: dense, gap-free and reproducible, without a single-task window.

A global ``row_number()`` sorts everything in one task.  Here the rows are
range-partitioned and sorted by their ordering key and written once, each with
its partition and its place in it.  The number of rows in earlier partitions,
one small row per partition, turns the place into the global position.  The
result equals ``row_number() OVER (ORDER BY cols)`` offset by ``start``, on any
number of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.scratch import store

#: ``monotonically_increasing_id`` keeps the row's place in its partition in the lower 33 bits.
PLACE_BITS = 33


def dense_keys(df: DataFrame, order_cols: list[str], key_col: str, start: int = 1,
               buckets: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending order of ``order_cols``.

    ``order_cols`` must identify a row (no ties); NULLs sort first.  ``buckets``
    sets the number of range partitions, which the session decides by default.
    """
    ranged = (df.repartitionByRange(buckets, *order_cols) if buckets
              else df.repartitionByRange(*order_cols))
    rows = store(ranged.sortWithinPartitions(*order_cols)
                 .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", PLACE_BITS)
    counts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    # One row per partition, whatever the data: always small enough to broadcast.
    return (rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(key_col, (F.lit(start) + F.col("_off") + place).cast("bigint"))
            .drop("_part", "_at", "_off"))
