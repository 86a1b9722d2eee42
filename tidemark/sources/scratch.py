"""Intermediate tables that several later steps read.

A stored table cuts the lineage, survives lost executors, and tells Catalyst
its exact size, so that later joins broadcast it only when it really is small.
The folders are removed when the Python process ends, because DataFrames handed
to the caller may read them until then.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_run_dir


def _remove(spark: SparkSession, path: str) -> None:
    try:
        sc = spark.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
    except Exception:  # the JVM may have ended first; there is nobody left to tell
        return


def store(df: DataFrame, name: str, partition: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and return the table read back.

    With ``partition``, filters on that column read only its folders.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    atexit.register(_remove, spark, path)
    # Hashes written as digits take half the space that the default codec needs.
    df.write.option("compression", "zstd").parquet(path, partitionBy=partition)
    return spark.read.schema(df.schema).parquet(path)
