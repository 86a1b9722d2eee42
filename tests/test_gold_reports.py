"""Reports planned from their filter, and keys, against the complete tables."""

from pyspark.sql import functions as F

from tests.compare import rows_multiset
from tidemark.operators import evolving
from tidemark.plans import gold


def test_order_report_equals_the_star(spark, sf0001, odd):
    for root in (sf0001, odd):
        star = gold.Star(spark, root)
        named = star.customers.where(F.col("customer_fname").like("Mar%"))
        want = (star.order_facts.join(named, "customer_key").orderBy("order_id").limit(10)
                .select("order_id", F.concat_ws(" ", "customer_fname", "customer_lname").alias("name"), "order_status",
                        "total_items", "total_order_amount"))
        got = gold.order_report(spark, root).select(
            "order_id", F.col("customer_name").alias("name"), "order_status", "total_items", "total_order_amount")
        assert rows_multiset(got.collect()) == rows_multiset(want.collect())


def test_product_keys_continue_without_gaps(spark, sf0001):
    rows = gold.dim_products_history_keys(spark, sf0001).orderBy("product_key").collect()
    assert [r.product_key for r in rows] == list(range(1001, 1001 + len(rows)))
    assert [(r.effective_from, r.product_id) for r in rows] == sorted((r.effective_from, r.product_id) for r in rows)


def test_hundreds_of_new_fields_become_columns(spark):
    line = "{" + ",".join(f'"field_{i:03d}":"{i}"' for i in range(300)) + "}"
    lines = spark.createDataFrame([("f", None, 1, line)], "file_path string, file_ts timestamp, line_no int, line string")
    assert len(evolving.discover_fields(lines, ["order_id"])) == 300
