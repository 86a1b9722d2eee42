"""As-of joins: each row with the newest row of another table at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.cdc import chunked_scan


def as_of_join(left: DataFrame, right: DataFrame, key: tuple[Column, Column], time: tuple[Column, Column],
               tie: Column | None = None, found: str = "found", chunk: str = "hour") -> DataFrame:
    """``left`` with a struct ``found``: the ``right`` row of its key with the greatest time up to its own, or NULL.

    ``key`` and ``time`` give the expressions of both sides; among right rows
    of equal time the one with the greatest ``tie`` counts.  Both tables are
    merged in the order of time, so a row never meets more than one partner.
    Keys are scanned in chunks of one ``chunk`` of time each, so that a key with
    very many rows is many tasks.  Rows without key or time find nothing.
    """
    tie = F.lit(0) if tie is None else tie
    order = F.struct(F.col("_time"), F.col("_side"), F.col("_tie"))
    both = (right.select(key[1].alias("_key"), time[1].alias("_time"), F.lit(0).alias("_side"), tie.alias("_tie"),
                         F.struct(*right.columns).alias("_right")).where("_key is not null and _time is not null")
            .unionByName(left.select(key[0].alias("_key"), time[0].alias("_time"), F.lit(1).alias("_side"),
                                     F.struct(*left.columns).alias("_left")), allowMissingColumns=True))
    known = F.col("_key").isNotNull() & F.col("_time").isNotNull()
    placed = both.where(known).withColumn("_ord", order).withColumn("_chunk", F.date_trunc(chunk, "_time"))
    newest = F.when(F.col("_side") == 0, F.struct("_ord", "_right"))
    joined = chunked_scan(placed, "_key", {"_newest": ("max", newest, False)}).where("_side = 1")
    lost = both.where(~known).withColumn("_newest", F.lit(None).cast(joined.schema["_newest"].dataType))
    return joined.select("_left", "_newest").unionByName(lost.select("_left", "_newest")).select(
        "_left.*", F.col("_newest._right").alias(found))
