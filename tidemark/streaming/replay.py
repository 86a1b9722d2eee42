"""Landed lines played back as a stream, in the order in which their files arrived.

A table of landing lines holds many files at once.  A stream over it would see
them all in its first micro-batch, so its watermark could never move between
them.  Played back, each landing file is a micro-batch of its own, or each run
of consecutive files when a long backlog has to be worked off.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.keys import dense_keys
from tidemark.sources.landing import LINE_SCHEMA

FIELDS = ["file_path", "file_ts", "line_no", "line"]


def replay_files(lines: DataFrame, folder: str, start: Callable[[DataFrame], StreamingQuery],
                 most_batches: int | None = None) -> int:
    """Stream ``lines`` file by file through the query that ``start`` makes of them; return the number of new files.

    ``start`` gets the stream and must return a running query that waits for
    more data.  The next file is handed over once the query has worked off the
    last, and the query is stopped after the last one.  With ``most_batches``,
    more files than that are handed over in as many runs of consecutive files,
    so that the cost of a micro-batch is not paid for every file.

    Files already handed over stay in ``folder``.  Called again with the same
    folder, and files that arrived later, only the new ones are streamed; the
    query's own checkpoint tells it where it was.
    """
    spark: SparkSession = lines.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(folder))
    handed = max((int(entry.getPath().getName()) for entry in fs.listStatus(path(folder))), default=0)
    if handed:
        known = spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/*").select("file_path").distinct()
        lines = lines.join(known, "file_path", "left_anti")

    files = dense_keys(lines.groupBy("file_path").agg(F.min("file_ts").alias("_ts")), ["_ts", "file_path"], "_arrival")
    count = files.count()
    run = -(-count // most_batches) if most_batches and count else 1
    numbers = files.select("file_path", F.ceil(F.col("_arrival") / run).cast("int").alias("batch"))
    # A landing file stays whole; the files of a large run are spread over the cores.
    core = F.pmod(F.hash("file_path"), F.lit(spark.sparkContext.defaultParallelism))
    staged = f"{folder}-{uuid.uuid4().hex[:12]}"
    (lines.join(numbers, "file_path").select(*FIELDS, "batch").repartition("batch", core)
     .write.partitionBy("batch").parquet(staged))
    query = start(spark.readStream.schema(LINE_SCHEMA).parquet(f"{folder}/*"))
    try:
        query.processAllAvailable()
        for batch in range(1, -(-count // run) + 1):
            # A folder appears at once with all its files, so they are one micro-batch.
            if not fs.rename(path(f"{staged}/batch={batch}"), path(f"{folder}/{handed + batch:09d}")):
                raise OSError(f"cannot hand over {staged}/batch={batch}")
            query.processAllAvailable()
    finally:
        query.stop()
        fs.delete(path(staged), True)
    return count
