"""Physical layout rewrites: compaction, clustering and Z-order.

Parquet keeps min/max statistics per row group, so rows clustered by the
filter columns let a point filter skip most row groups.  Range partitioning
puts neighbouring keys in one file; sorting within the file orders the row
groups.  A Z-order key interleaves the bits of two columns so that filters on
either column prune.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZORDER_BITS = 31


def interleave_bits(a: Column, b: Column, bits: int = ZORDER_BITS) -> Column:
    """Morton code of two non-negative integers (their low ``bits`` bits)."""
    a, b = a.cast("long"), b.cast("long")
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1), 2 * i))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1), 2 * i + 1))
    return z


def dense_rank_of(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Replace a column's values by their rank among the distinct values.

    The distinct values are few compared with the rows; ranking them keeps the
    Z-order bits spread even when the raw values are sparse.
    """
    from tidemark.operators.keys import dense_keys
    values = df.select(column).distinct()
    ranked = dense_keys(values, [column], alias, start=0)
    return df.join(ranked, column, "left")


def cluster_rewrite(df: DataFrame, target: str, columns: list[str], method: str = "linear",
                    files: int | None = None) -> None:
    """Rewrite ``df`` to ``target`` clustered by ``columns`` (``linear`` or ``zorder``)."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if method == "zorder":
        if len(columns) != 2:
            raise ValueError("Z-order takes exactly two columns")
        ranked = dense_rank_of(dense_rank_of(df, columns[0], "_r0"), columns[1], "_r1")
        keyed = ranked.withColumn("_z", interleave_bits(F.col("_r0"), F.col("_r1")))
        out = (keyed.repartitionByRange(n, "_z").sortWithinPartitions("_z")
               .drop("_z", "_r0", "_r1"))
    else:
        out = df.repartitionByRange(n, *columns).sortWithinPartitions(*columns)
    out.write.mode("overwrite").parquet(target)
