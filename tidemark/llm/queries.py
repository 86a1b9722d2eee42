"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, root)``, reads the whole tables it needs from
``<root>/<name>.parquet`` and returns one row per document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (decontamination, html_text, language, mixing, quality, ranked_search, sanitisation, sharding,
                          simhash, toxicity, vectors, warc)
from tidemark.session import new_run_dir
from tidemark.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated so that small sources gain weight, in random order, each copy numbered."""
    docs = _read(spark, root, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back: what the archives say of each."""
    pages = _read(spark, root, "pages")
    path = new_run_dir(spark, "archives")
    warc.write_warc(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"),
                                 F.col("html").alias("payload")), path)
    records = warc.read_warc(spark, path, payloads=False).where("problem is null")
    return records.select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("bigint").alias("refers_to"), "target_uri")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontamination.find_passages(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity score, learnt without the labels of the held-out third."""
    docs, held = _read(spark, root, "documents"), _fold(3) == 1
    model = toxicity.fit_toxicity(docs, _read(spark, root, "labels").where(~held))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document and the words that disclose it."""
    found = sanitisation.find_disclosures(_read(spark, root, "documents"))
    order = F.create_map(*[F.lit(x) for pair in zip((*sanitisation.KINDS, "clue", "telltale"), range(6)) for x in pair])

    def joined(spans: Column) -> Column:
        ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"], order[s["kind"]].alias("rank"), s["end"], s["kind"])))
        return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in sanitisation.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(F.concat("base", "clues")).alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score, learnt without the labels of the held-out fifth."""
    docs, held = _read(spark, root, "documents"), _fold(5) == 0
    model = quality.fit_quality(docs, _read(spark, root, "labels").where(~held))
    return quality.score_quality(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's number of close vectors and the smallest id of its group."""
    found = vectors.near_duplicate_vectors(_read(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    pages = _read(spark, root, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in 24 shards of equal row counts that all hold the mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.interleaved_shards(docs, shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learnt without the held-out fifth."""
    docs, held = _read(spark, root, "documents").select("doc_id", "text", "lang"), _fold(5) == 0
    model = language.fit_languages(docs.where(~held))
    return language.identify_languages(docs.drop("lang"), model).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score", "ambiguous")


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that resemble each benchmark item most."""
    return ranked_search.best_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"), k=50)
