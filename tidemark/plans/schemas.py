"""The schemas of all landing feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_dir
from tidemark.sources.tables import stream_table
from tidemark.streaming.schemas import start_schema_ingest, stored_schema

#: Types of change-file fields; all other fields are text.
CHANGE_HINTS = {
    "department_id": "BIGINT", "customer_id": "BIGINT", "customer_zipcode": "BIGINT", "order_id": "BIGINT",
    "order_customer_id": "BIGINT", "order_item_id": "BIGINT", "order_item_order_id": "BIGINT",
    "order_item_product_id": "BIGINT", "order_item_quantity": "BIGINT",
    "order_item_subtotal": "DOUBLE", "order_item_product_price": "DOUBLE",
}
LINES = "file_path string, file_ts timestamp, line_no int, line string"


def landing_schemas(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Every feed's columns: type, the file that introduced it, its values and how many of them contradict the type.

    The lines themselves are loaded under these schemas into ``run_dir``.
    Calling it again with the same folder takes only what has arrived since.
    """
    d = run_dir or new_run_dir(spark, "landing_schemas")
    sources = {
        "changes": (stream_table(spark, root, "entity_changes", f"feed string, {LINES}"), CHANGE_HINTS),
        "pos": (stream_table(spark, root, "pos_lines", LINES).withColumn("feed", F.lit("pos")), {}),
        "stores": (stream_table(spark, root, "store_lines", LINES).withColumn("feed", F.lit("stores")), {}),
    }
    started = [start_schema_ingest(lines, f"{d}/{name}", f"{d}/{name}/_checkpoint", hints)
               for name, (lines, hints) in sources.items()]
    for query in started:
        query.awaitTermination()
    return reduce(DataFrame.unionByName, [stored_schema(spark, f"{d}/{name}") for name in sources])


# DuckDB statement of the same columns.
LANDING_SCHEMAS_SQL = f"""
WITH landed AS (
  SELECT feed, file_ts, file_path, line FROM entity_changes
  UNION ALL SELECT 'pos', file_ts, file_path, line FROM pos_lines
  UNION ALL SELECT 'stores', file_ts, file_path, line FROM store_lines
), objects AS (
  SELECT feed, file_ts, file_path, TRY_CAST(line AS JSON) AS j FROM landed
), fields AS (
  SELECT feed, file_ts, file_path, unnest(json_keys(j)) AS name, unnest(json_extract(j, '$.*')) AS value
  FROM objects WHERE json_type(j) = 'OBJECT' AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
), typed AS (
  SELECT *, json_type(value) AS kind, CASE
    WHEN feed IN ('pos', 'stores') THEN 'STRING'
    WHEN name IN ({", ".join(f"'{c}'" for c, t in CHANGE_HINTS.items() if t == "BIGINT")}) THEN 'BIGINT'
    WHEN name IN ({", ".join(f"'{c}'" for c, t in CHANGE_HINTS.items() if t == "DOUBLE")}) THEN 'DOUBLE'
    ELSE 'STRING' END AS data_type FROM fields
)
SELECT feed, name AS column_name, data_type, arg_min(file_path, (file_ts, file_path)) AS first_file,
       count(*) FILTER (WHERE kind <> 'NULL') AS filled,
       count(*) FILTER (WHERE kind <> 'NULL' AND (
         data_type = 'BIGINT' AND kind NOT IN ('BIGINT', 'UBIGINT')
         OR data_type = 'DOUBLE' AND kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) AS rescued
FROM typed GROUP BY feed, name, data_type
"""
