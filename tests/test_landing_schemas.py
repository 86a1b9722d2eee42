"""Remembered landing schemas.  All lines written here are made up."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_rows, rows_multiset
from tidemark.functions.json_fields import with_parsed_line
from tidemark.plans.schemas import LANDING_SCHEMAS_SQL, LINES, landing_schemas
from tidemark.streaming.schemas import field_counts, start_schema_ingest, stored_schema


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schemas_match_sql(spark, sf001, odd, tmp_path, scale):
    root = sf001 if scale == "sf0.01" else odd
    got = landing_schemas(spark, root, str(tmp_path))
    want = rows_multiset(duck_rows(root, LANDING_SCHEMAS_SQL))
    assert rows_multiset(got.collect()) == want
    loaded = spark.read.parquet(f"{tmp_path}/pos/rows/batch_id=0")
    assert loaded.count() == spark.read.parquet(f"{root}/pos_lines.parquet").count()


def test_schema_grows_over_restarts(spark, tmp_path):
    def land(day, *lines):
        rows = [(f"f{day}", datetime(2024, 1, day), n, x) for n, x in enumerate(lines)]
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(LINES).parquet(f"{tmp_path}/in").withColumn("feed", F.lit("x"))
        start_schema_ingest(stream, f"{tmp_path}/t", f"{tmp_path}/c", {"id": "BIGINT", "price": "DOUBLE"}).awaitTermination()
        return {r.column_name: tuple(r)[2:] for r in stored_schema(spark, f"{tmp_path}/t").collect()}

    first = land(2, '{"id": 1, "it\'s": true}', '{"id": "2", "price": 3}', "{broken", None, '{"id": 1.5, "none": null}')
    assert first == {"id": ("BIGINT", "f2", 3, 2), "it's": ("STRING", "f2", 1, 0), "price": ("DOUBLE", "f2", 1, 0),
                     "none": ("STRING", "f2", 0, 0)}
    second = land(1, '{"id": 3, "ID": 4, "new": [1]}')
    assert second == {**first, "id": ("BIGINT", "f1", 4, 2), "ID": ("STRING", "f1", 1, 0), "new": ("STRING", "f1", 1, 0)}
    rows = spark.read.parquet(f"{tmp_path}/t/rows/batch_id=0").orderBy("line_no").collect()
    assert [r.id for r in rows] == [1, None, None, None, None] and rows[0]["it's"] == "true" and rows[1].price == 3.0
    assert [r._rescued_data and r._rescued_data.replace(" ", "") for r in rows] == [
        None, '{"id":"2"}', "{broken", None, '{"id":1.5}']
    later = spark.read.parquet(f"{tmp_path}/t/rows/batch_id=1").first()
    assert later.new == "[1]" and len(json.loads(later._rescued_data)) == 1       # id and ID cannot both be columns


def test_fields_are_counted_without_sorting_them(spark):
    lines = spark.createDataFrame([("f", datetime(2024, 1, 1), 1, '{"id": 1}', "x")], f"{LINES}, feed string")
    plan = field_counts(with_parsed_line(lines), {})._jdf.queryExecution().executedPlan().toString()
    first_step = [step for step in plan.splitlines() if "Aggregate" in step][-1]
    assert "HashAggregate" in first_step
