"""Bronze jobs over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.entities import ENTITIES, EntitySpec
from tidemark.functions import json_fields as jf
from tidemark.operators.bronze import (STORE_FIELDS, parse_entity_lines, parse_pos_lines,
                                       parse_store_lines)
from tidemark.operators.inferred import RememberedColumns, ingest_inferred, json_records
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_feed, read_table


def entity_bronze(spark: SparkSession, root: str, spec: EntitySpec) -> DataFrame:
    """Bronze rows of one entity feed (typed where possible, rescued, corrupt)."""
    return parse_entity_lines(read_feed(spark, root, spec.name), spec)


def ingest_entity(spark: SparkSession, root: str, entity: str) -> DataFrame:
    spec = ENTITIES[entity]
    b = entity_bronze(spark, root, spec)
    return b.select("file_path", "line_no", *spec.column_names, "op", "_rescued_data",
                    "_corrupt_record", "source_file_name")


def ingest_departments(spark: SparkSession, root: str) -> DataFrame:
    """Departments change lines landed in bronze."""
    return ingest_entity(spark, root, "departments")


def ingest_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories change lines landed in bronze (both ids typed BIGINT)."""
    return ingest_entity(spark, root, "categories")


def ingest_products(spark: SparkSession, root: str) -> DataFrame:
    """Products change lines landed in bronze (price typed DOUBLE)."""
    return ingest_entity(spark, root, "products")


def ingest_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers change lines landed in bronze (id and zip code typed BIGINT)."""
    return ingest_entity(spark, root, "customers")


def ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders change lines landed in bronze."""
    return ingest_entity(spark, root, "orders")


def ingest_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order-item change lines landed in bronze."""
    return ingest_entity(spark, root, "order_items")


def pos_bronze(spark: SparkSession, root: str) -> DataFrame:
    return parse_pos_lines(read_table(spark, root, "pos_lines"))


def ingest_pos_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Point-of-sale lines as all-text bronze rows with folder partitions."""
    return pos_bronze(spark, root).drop("file_ts")


def store_field_names(lines: DataFrame, first: tuple[str, ...] = ("store_id", "city", "state")) -> list[str]:
    """Union of field names over well-formed lines (schema inference).

    Only the distinct names reach the driver: as many as the table gets columns.
    """
    parsed = jf.with_parsed_line(lines, kinds=False).where(F.col(jf.OK))
    names = (parsed.select(F.explode(F.map_keys(F.col(jf.TXT))).alias("k")).distinct()
             .orderBy("k").collect())
    found = [r.k for r in names]
    return [f for f in first if f in found or f in first] + sorted(f for f in found if f not in first)


def ingest_stores(spark: SparkSession, root: str) -> DataFrame:
    """Store master lines as text columns; the columns are all field names seen."""
    lines = read_table(spark, root, "store_lines")
    fields = tuple(store_field_names(lines)) or STORE_FIELDS
    return parse_store_lines(lines, fields).drop("file_ts")


def ingest_stores_typed(spark: SparkSession, root: str, run_dir: str | None = None, load: int = 0) -> DataFrame:
    """Store master lines with inferred columns, the opening day as a date.

    With the same ``run_dir`` and the next ``load`` number, the columns are those of the earlier loads and any new ones.
    """
    columns = RememberedColumns(spark, f"{run_dir or new_run_dir(spark, 'stores')}/columns",
                                {"store_id": "string", "opened": "date"})
    return ingest_inferred(json_records(read_table(spark, root, "store_lines")), columns, load)
