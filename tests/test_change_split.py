"""Keys that never change are kept out of the ordered fold.  All rows written here are made up."""

import json
from datetime import datetime

from pyspark.sql import functions as F
from tidemark.entities import ENTITIES
from tidemark.operators import cdc
from tidemark.operators.bronze import parse_entity_lines
from tidemark.plans import gold, silver
from tidemark.sources.scratch import store


def test_only_disputed_keys_can_have_rejected_events(spark):
    log = spark.createDataFrame([(1, "INSERT"), (2, "INSERT"), (2, "INSERT"), (3, "DELETE"), (4, None)],
                                "category_id long, op string")
    kept = cdc.disputed_events(log, ENTITIES["categories"]).collect()
    assert sorted(r.category_id for r in kept) == [2, 2, 3, 4]


def test_a_state_shuffles_its_initial_rows_once(spark, sf001):
    spec = ENTITIES["order_items"]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        state = silver.current_state(spark, sf001, spec)
        state.collect()
        plan = state._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("src_order_items") == 1


def test_facts_take_only_business_columns(spark, sf0001):
    star = gold.Star(spark, sf0001)
    for entity in ("orders", "order_items"):
        assert star.live(entity).columns == ENTITIES[entity].column_names


def test_orphans_are_counted_over_stored_ids(spark, sf0001):
    plan = silver.orphan_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "src_order" not in plan and "order_item_quantity" not in plan


def test_stored_hashes_take_little_space(spark):
    files = store(spark.range(10).select(F.sha2(F.col("id").cast("string"), 256).alias("h")), "hashes").inputFiles()
    assert all(f.endswith(".zstd.parquet") for f in files)
