"""Customer and basket analyses straight from the source extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.casts import date_prefix
from tidemark.operators.identities import linked_groups
from tidemark.sources.tables import read_table


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-order month who order again in later months.

    Orders without a customer or a valid date are left out.
    """
    month = F.trunc(date_prefix(F.col("order_date")), "month")
    active = (read_table(spark, root, "src_orders")
              .select(F.col("order_customer_id").alias("customer"), month.alias("month"))
              .where("customer is not null and month is not null").distinct())
    first = active.groupBy("customer").agg(F.min("month").alias("cohort_month"))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    counts = (active.join(first, "customer").groupBy("cohort_month", since.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of products in one order: how many orders hold both, and the lift over chance."""
    baskets = (read_table(spark, root, "src_order_items")
               .select(F.col("order_item_order_id").alias("basket"), F.col("order_item_product_id").alias("product"))
               .where("basket is not null and product is not null").distinct())
    pairs = (baskets.withColumnRenamed("product", "product_a")
             .join(baskets.withColumnRenamed("product", "product_b"), "basket").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    single = baskets.groupBy("product").agg(F.count(F.lit(1)).cast("double").alias("n"))
    # One row: the number of baskets.
    total = baskets.agg(F.count_distinct("basket").cast("double").alias("baskets"))
    return (pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("b")), "product_b")
            .join(F.broadcast(total))
            .select("product_a", "product_b", "orders",
                    (F.col("orders") * F.col("baskets") / (F.col("a") * F.col("b"))).alias("lift")))


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """One ``person_id`` for all customer ids that seem to be the same person.

    Two ids match by e-mail address, or by full name, street and zip code, in
    any of their rows.  Case and surrounding white space do not matter; missing
    and empty values match nothing.  Matches carry over from one id to the next.
    """
    def clue(*columns):
        parts = [F.nullif(F.regexp_replace(F.lower(F.col(c).cast("string")), r"^\s+|\s+$", ""), F.lit("")) for c in columns]
        whole = parts[0].isNotNull()
        for part in parts[1:]:
            whole = whole & part.isNotNull()
        return F.when(whole, F.array(*parts))

    clues = read_table(spark, root, "src_customers").select(F.col("customer_id").alias("id"), F.explode(F.array(
        clue("customer_email"),
        clue("customer_fname", "customer_lname", "customer_street", "customer_zipcode"))).alias("clue"))
    return linked_groups(clues).select(F.col("id").alias("customer_id"), F.col("group").alias("person_id"),
                                       F.col("size").alias("ids"))


# DuckDB statements of the jobs.
COHORT_RETENTION_SQL = r"""
WITH active AS (
  SELECT DISTINCT order_customer_id AS customer, CAST(date_trunc('month', d) AS DATE) AS month
  FROM (SELECT order_customer_id, TRY_CAST(substr(order_date, 1, 10) AS DATE) AS d FROM src_orders
        WHERE regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}')) WHERE order_customer_id IS NOT NULL AND d IS NOT NULL
), firsts AS (SELECT customer, min(month) AS cohort_month FROM active GROUP BY customer),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS customers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN firsts USING (customer) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""

BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM src_order_items
  WHERE order_item_order_id IS NOT NULL AND order_item_product_id IS NOT NULL
), single AS (SELECT p, count(*) AS n FROM baskets GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT o) FROM baskets)
         / (CAST(any_value(a.n) AS DOUBLE) * any_value(b.n)) AS lift
FROM baskets x JOIN baskets y ON x.o = y.o AND x.p < y.p JOIN single a ON a.p = x.p JOIN single b ON b.p = y.p
GROUP BY x.p, y.p
"""

CUSTOMER_IDENTITIES_SQL = r"""
WITH RECURSIVE plain AS (
  SELECT customer_id AS id, nullif(regexp_replace(lower(customer_email), '^\s+|\s+$', '', 'g'), '') AS email,
         nullif(regexp_replace(lower(customer_fname), '^\s+|\s+$', '', 'g'), '') AS fname,
         nullif(regexp_replace(lower(customer_lname), '^\s+|\s+$', '', 'g'), '') AS lname,
         nullif(regexp_replace(lower(customer_street), '^\s+|\s+$', '', 'g'), '') AS street, customer_zipcode AS zip
  FROM src_customers WHERE customer_id IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.id, b.id AS other FROM plain a JOIN plain b ON a.email = b.email
  UNION SELECT a.id, b.id FROM plain a JOIN plain b
    ON a.fname = b.fname AND a.lname = b.lname AND a.street = b.street AND a.zip = b.zip
  UNION SELECT id, id FROM plain
), reach AS (
  SELECT id, other FROM pairs UNION SELECT r.id, p.other FROM reach r JOIN pairs p ON r.other = p.id
)
SELECT id AS customer_id, min(other) AS person_id, count(*) AS ids FROM reach GROUP BY id
"""
