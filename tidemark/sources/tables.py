"""Access to the landing tables a deployment provides as Parquet.

Each table lives at ``<root>/<name>.parquet``.  Reading through this module
keeps every scan a plain Parquet scan, so Catalyst pushes filters and column
pruning into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_TABLES = ("src_departments", "src_categories", "src_products",
                 "src_customers", "src_orders", "src_order_items")
FEED_TABLES = ("entity_changes", "pos_lines", "store_lines", "schema_descriptor")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan of a single input split over all cores.

    One task would otherwise do all the per-line JSON work of a small table.
    What is shuffled is one split at most, whatever the size of the cluster;
    every larger table is scanned as it lies.
    """
    if df.rdd.getNumPartitions() == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table (spread over the cores when it is a single split)."""
    return spread(spark.read.parquet(table_path(root, name)))


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Lines of one entity change feed (``feed`` column pushed to the scan)."""
    scan = spark.read.parquet(table_path(root, "entity_changes")).where(F.col("feed") == F.lit(feed))
    return spread(scan)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """A table as a file stream: its folder, or its single file within ``root``.

    All files that have arrived since the last micro-batch form the next one, so
    the number of batches follows the arrivals and not how many files the table has.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
