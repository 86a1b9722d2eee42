"""Shards that all hold the corpus's mixture of sources.

Rows are shuffled within each source by a seeded hash and ranked.  The rank as
a fraction of the source's size spreads every source evenly over 0 to 1; sorting
all rows by it interleaves the sources in proportion, and equal cuts of that
order are the shards.  Each row is first written with a number of its own, so
that rows that repeat an id, however many, are ranked and placed like any others.
Only these numbers take part in the two global sorts; texts are moved once, to
meet their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keys import dense_keys
from tidemark.sources.scratch import store


def interleaved_shards(docs: DataFrame, shards: int = 24, seed: int = 29, source: str = "source",
                       doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in the shard from 0.

    Row counts differ by at most one between shards, and so do, up to rounding,
    those of each source.  Rows that repeat an id are spread like any others.  A
    NULL source is a source of its own.  Columns already called ``shard`` or
    ``slot`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = store(docs.select(F.struct(*kept).alias("doc"), F.monotonically_increasing_id().alias("_row")),
                 "numbered_documents")
    # The row number in the hash keeps copies of a document apart.
    key = F.xxhash64(F.lit(seed), F.col(f"doc.{source}"), F.col(f"doc.{doc_id}"), F.col("_row"))
    ranked = dense_keys(rows.select(F.col(f"doc.{source}").alias("_source"), key.alias("_key"), "_row"),
                        ["_source", "_key", "_row"], "_rank", start=0)
    sizes = store(ranked.groupBy(F.col("_source").alias("_of")).agg(
        F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_size")), "source_rows")
    spread = ranked.join(sizes, F.col("_source").eqNullSafe(F.col("_of"))).select(
        ((F.col("_rank") - F.col("_first") + 0.5) / F.col("_size")).alias("_fraction"), "_source", "_row")
    placed = dense_keys(spread, ["_fraction", "_source", "_row"], "_place", start=0)
    total = F.lit(sizes.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0])
    shard = F.floor(((F.col("_place") + 1) * shards - 1) / total)
    begin = F.floor(F.col("shard") * total / shards)
    seats = placed.withColumn("shard", shard.cast("int")).select(
        "_row", "shard", (F.col("_place") - begin).cast("bigint").alias("slot"))
    return rows.join(seats, "_row").select("doc.*", "shard", "slot")
