"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, root)``, with the folder of tables as ``root``,
and returns the documents that go on.  ``run`` writes what a stage returns and
reads it back for the next one, so that no stage is computed twice and a lost
executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, mixing, sharding, simhash, toxicity
from tidemark.llm.columns import unused
from tidemark.sources.scratch import store
from tidemark.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a tagger of toxic spans, learnt from the labelled ones, scores 0.7 or more."""
    labels = spark.read.parquet(table_path(root, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in four bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(root, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, and shuffle them."""
    copy = unused(docs, "copy")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs), copy=copy).drop(copy)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its shard and slot; all shards hold the same mixture."""
    return sharding.interleaved_shards(docs, shards=24)


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_texts),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents of ``root`` after all stages, with ``shard`` and ``slot``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
