"""Load landing files into a table exactly once.

A file stream remembers in its checkpoint which files it has taken, so a rerun
or a restart after a stop adds nothing.  Rows are stored unparsed.  Each
micro-batch writes its own folder in overwrite mode, so a replayed batch
replaces its own rows instead of duplicating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.landing import read_landing_lines


def load_new_files(spark: SparkSession, landing: str, target: str, checkpoint: str,
                   run_id: str, anchor: str | None = None,
                   max_files_per_trigger: int = 100) -> None:
    """Drain the files not loaded before into ``target`` and stop."""
    lines = read_landing_lines(spark, landing, anchor=anchor, streaming=True,
                               max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("file_path", "file_ts", "line_no", "line",
                           F.lit(run_id).alias("run_id"),
                           F.lit(batch_id).cast("bigint").alias("batch_id"))
        out.write.mode("overwrite").parquet(f"{target}/rows/batch_id={batch_id}")

    q = (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def loaded_rows(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/rows")


def load_report(source_lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per landing file: its lines, how many runs loaded it and the rows loaded."""
    expected = source_lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    got = loaded.groupBy("file_path").agg(
        F.count_distinct("run_id").cast("int").alias("loads"),
        F.count(F.lit(1)).alias("loaded_rows"))
    j = expected.join(got, "file_path", "full_outer")
    return j.select("file_path", F.coalesce("lines", F.lit(0)).alias("lines"),
                    F.coalesce("loads", F.lit(0)).alias("loads"),
                    F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"))
