"""Tables declared before they are filled, and widened later."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.entities import ENTITIES
from tidemark.operators.bronze import parse_entity_lines
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_feed, read_table

COLUMNS = "customer_id BIGINT, customer_fname STRING, customer_lname STRING, customer_email STRING"
ADDED = "loyalty_tier STRING, source_file_name STRING"


def widen_customers_table(spark: SparkSession, root: str, table: str | None = None,
                          location: str | None = None) -> DataFrame:
    """Declare a customers table, fill it from the extract, add columns, insert the change lines.

    Rows from before the change have NULL in the added columns.  ``table`` must
    not exist yet; by default each run declares its own.
    """
    name = table or f"customers_{uuid.uuid4().hex[:12]}"
    path = location or new_run_dir(spark, "customers")
    spark.sql(f"CREATE TABLE {name} ({COLUMNS}) USING parquet LOCATION '{path}'")
    declared = spark.table(name).columns
    read_table(spark, root, "src_customers").select(*declared).write.insertInto(name)
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({ADDED})")
    lines = parse_entity_lines(read_feed(spark, root, "customers"), ENTITIES["customers"], extra=("loyalty_tier",))
    (lines.where(F.col("_corrupt_record").isNull()).select(*spark.table(name).columns)
     .write.insertInto(name))
    return spark.table(name)
