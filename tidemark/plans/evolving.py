"""Evolving and strict ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.entities import ENTITIES
from tidemark.operators import evolving as ev
from tidemark.sources.tables import read_feed

ORDER_FIELDS = ["order_id", "order_date", "order_customer_id", "order_status", "op"]


def evolving_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with every field seen as its own text column."""
    lines = read_feed(spark, root, "orders")
    fields = ORDER_FIELDS + ev.discover_fields(lines, ORDER_FIELDS)
    return ev.project_all_text(lines, fields)


def ingest_orders_evolving(spark: SparkSession, root: str) -> DataFrame:
    """Order lines where newly seen fields become columns instead of rescued data."""
    return evolving_orders(spark, root).drop("file_ts")


def ingest_categories_strict(spark: SparkSession, root: str) -> DataFrame:
    """Per category file: loaded, or the first file failing on unknown fields."""
    spec = ENTITIES["categories"]
    return ev.strict_load_plan(read_feed(spark, root, "categories"), spec.column_names + ["op"])
