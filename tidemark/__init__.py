"""tidemark: a retail lakehouse pipeline on stock Apache Spark.

Landing files (entity change feeds, point-of-sale files, store files) flow
through a bronze layer that keeps every line, a validated change log with a
quarantine, keyed current-state tables maintained by hash-guarded upserts,
type-2 dimensions and order facts.  Every step is a DataFrame -> DataFrame
function, shared by batch jobs and Structured Streaming ``foreachBatch``
callbacks.
"""

__version__ = "0.1.0"
