"""Gold jobs: calendar, type-2 dimensions, surrogate keys, facts and reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.entities import ENTITIES, EntitySpec
from tidemark.functions.casts import date_prefix
from tidemark.operators import facts, scd2
from tidemark.operators.calendar import date_dimension as calendar_dimension
from tidemark.operators.keys import dense_keys
from tidemark.plans.silver import change_log, live_state, split_log
from tidemark.session import new_run_dir
from tidemark.sources.scratch import store
from tidemark.sources.tables import read_table

EXISTING_CUSTOMER_KEY = 1000
EXISTING_PRODUCT_KEY = 1000


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Calendar 2012-01-01..2027-12-31, widened to every valid source order date."""
    orders = read_table(spark, root, "src_orders").select(date_prefix(F.col("order_date")).alias("d"))
    return calendar_dimension(spark, cover=orders)


def entity_versions(spark: SparkSession, root: str, spec: EntitySpec, count_events: bool = False) -> DataFrame:
    """The type-2 versions of an entity, not numbered yet."""
    return scd2.split_versions(split_log(spark, root, spec, count_events=count_events), spec)


def dimension_history(spark: SparkSession, root: str, entity: str, count_events: bool = False) -> DataFrame:
    """Type-2 history of an entity with a surrogate key per version."""
    spec: EntitySpec = ENTITIES[entity]
    key_col = spec.surrogate_key
    keyed = dense_keys(entity_versions(spark, root, spec, count_events), [spec.key, "effective_from"], key_col)
    return keyed.select(key_col, *spec.dimension_columns, "is_active", "is_current",
                        "effective_from", "effective_to")


def dim_departments_history(spark, root, count_events=False):
    """Type-2 history of departments."""
    return dimension_history(spark, root, "departments", count_events)


def dim_categories_history(spark, root, count_events=False):
    """Type-2 history of categories."""
    return dimension_history(spark, root, "categories", count_events)


def dim_products_history(spark, root, count_events=False):
    """Type-2 history of products."""
    return dimension_history(spark, root, "products", count_events)


def dim_customers_history(spark, root, count_events=False):
    """Type-2 history of customers (the password is left out)."""
    return dimension_history(spark, root, "customers", count_events)


def dim_products_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Product history straight from the change log, one version per insert/update."""
    spec = ENTITIES["products"]
    versions = scd2.history_from_log(change_log(spark, root, spec), spec)
    keyed = dense_keys(versions.withColumn("_fp", F.coalesce("file_path", F.lit("")))
                       .withColumn("_ln", F.coalesce("line_no", F.lit(0))),
                       ["product_id", "effective_from", "_fp", "_ln"], "product_key")
    return keyed.select("product_key", "file_path", "line_no", *spec.dimension_columns,
                        "is_active", "is_current", "effective_from", "effective_to")


def number_customer_versions(spark: SparkSession, root: str,
                             existing_max: int = EXISTING_CUSTOMER_KEY) -> DataFrame:
    """Surrogate keys for customer versions, continuing after ``existing_max``."""
    versions = entity_versions(spark, root, ENTITIES["customers"]).select("customer_id", "effective_from")
    keyed = dense_keys(versions, ["effective_from", "customer_id"], "customer_key",
                       start=existing_max + 1)
    return keyed.select("customer_id", "effective_from", "customer_key")


def dim_products_history_keys(spark: SparkSession, root: str,
                              existing_max: int = EXISTING_PRODUCT_KEY) -> DataFrame:
    """Surrogate keys for product versions, continuing after ``existing_max``."""
    versions = entity_versions(spark, root, ENTITIES["products"]).select("product_id", "effective_from")
    keyed = dense_keys(versions, ["effective_from", "product_id"], "product_key", start=existing_max + 1)
    return keyed.select("product_key", "product_id", "effective_from")


def live_values(spark: SparkSession, root: str, entity: str, count_events: bool = False) -> DataFrame:
    """The business columns of live rows, all that facts take from a state."""
    return live_state(spark, root, entity, count_events).select(*ENTITIES[entity].column_names)


class Star:
    """The star schema of one landing root, shared by the facts and reports.

    The independent components - live order and item states, the four type-2
    dimensions and the calendar - are built concurrently (one Spark job each,
    submitted from a thread pool) and each is written once as Parquet to a
    fresh folder under the session's shared checkpoint folder, then read back.
    Later plans start from those files: they are small, a lost executor
    cannot force a recomputation from the landing tables, and Catalyst sees
    the real size of every dimension when it decides on broadcast joins.

    With ``count_events`` the change lines of each key are counted before they
    are folded, which saves most of the fold's shuffles unless a key is very busy.
    """

    COMPONENTS = ("live_orders", "live_order_items", "customers", "products", "categories",
                  "departments", "calendar")

    def __init__(self, spark: SparkSession, root: str, materialize: bool = True,
                 workers: int = len(COMPONENTS), count_events: bool = False):
        self.spark, self.root, self.materialize, self.workers = spark, root, materialize, workers
        self.count_events = count_events
        self._cache: dict[str, DataFrame] = {}
        self._dir: str | None = None

    def _builder(self, name: str):
        builders = {
            "live_orders": lambda: live_values(self.spark, self.root, "orders", self.count_events),
            "live_order_items": lambda: live_values(self.spark, self.root, "order_items", self.count_events),
            "customers": lambda: dim_customers_history(self.spark, self.root, self.count_events),
            "products": lambda: dim_products_history(self.spark, self.root, self.count_events),
            "categories": lambda: dim_categories_history(self.spark, self.root, self.count_events),
            "departments": lambda: dim_departments_history(self.spark, self.root, self.count_events),
            "calendar": lambda: date_dimension(self.spark, self.root),
        }
        return builders[name]

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        if self._dir is None:
            self._dir = new_run_dir(self.spark, "star")
        path = f"{self._dir}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def build(self) -> "Star":
        """Build every missing component, concurrently."""
        todo = [n for n in self.COMPONENTS if n not in self._cache]
        if self.materialize and self._dir is None:
            self._dir = new_run_dir(self.spark, "star")
        with ThreadPoolExecutor(max_workers=max(1, min(self.workers, len(todo) or 1))) as pool:
            done = dict(zip(todo, pool.map(lambda n: self._store(n, self._builder(n)()), todo)))
        self._cache.update(done)
        return self

    def _get(self, name: str, build=None) -> DataFrame:
        if name not in self._cache:
            if name in self.COMPONENTS:
                self.build()
            else:
                self._cache[name] = self._store(name, build())
        return self._cache[name]

    def live(self, entity: str) -> DataFrame:
        return self._get(f"live_{entity}")

    @property
    def calendar(self) -> DataFrame:
        return self._get("calendar")

    @property
    def customers(self) -> DataFrame:
        return self._get("customers")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def categories(self) -> DataFrame:
        return self._get("categories")

    @property
    def departments(self) -> DataFrame:
        return self._get("departments")

    @property
    def item_facts(self) -> DataFrame:
        return self._get("item_facts", lambda: facts.fact_order_items(
            self.live("order_items"), self.live("orders"), self.customers, self.products,
            self.categories, self.departments, self.calendar))

    @property
    def order_facts(self) -> DataFrame:
        return self._get("order_facts", lambda: facts.fact_orders(
            self.live("orders"), self.customers, self.calendar, self.item_facts))


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order-item fact: one row per live item with all dimension keys."""
    f = Star(spark, root).item_facts
    keyed = dense_keys(f, ["order_item_id"], "order_item_fact_key")
    return keyed.select("order_item_fact_key", "order_item_id", "order_id", "customer_key",
                        "product_key", "category_key", "department_key", "order_date_key",
                        "quantity", "product_price", "subtotal")


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact: one row per live order with item totals."""
    f = Star(spark, root).order_facts
    keyed = dense_keys(f, ["order_id"], "order_fact_key")
    return keyed.select("order_fact_key", "order_id", "customer_key", "order_date_key",
                        "order_status", "total_order_amount", "total_items")


def order_report(spark: SparkSession, root: str, name_like: str = "Mar%",
                 limit: int = 10) -> DataFrame:
    """Ten orders (smallest ids) of customers whose first name matches ``name_like``."""
    # The keys are not reported, so versions stay unnumbered and their natural ids link them.
    def newest(entity: str) -> DataFrame:
        spec = ENTITIES[entity]
        return scd2.latest_versions(entity_versions(spark, root, spec), spec.key).withColumn(
            spec.surrogate_key, F.col(spec.key))

    named = newest("customers").where(F.col("customer_fname").like(name_like))
    chain = facts.order_chain(live_state(spark, root, "orders"), named, date_dimension(spark, root))
    first = store(chain.join(named.select("customer_key", "customer_fname", "customer_lname"), "customer_key")
                  .orderBy("order_id").limit(limit), "reported_orders")
    # Only the items of the reported orders, at most ``limit`` ids, go through the fact's joins.
    items = live_state(spark, root, "order_items").join(
        F.broadcast(first.select(F.col("order_id").alias("order_item_order_id"))), "order_item_order_id", "left_semi")
    products = facts.product_chain(newest("products"), newest("categories"), newest("departments"))
    totals = (items.join(products, items.order_item_product_id == products.product_id)
              .groupBy(F.col("order_item_order_id").alias("order_id")).agg(
                  F.sum(F.col("order_item_quantity").try_cast("int")).alias("items"),
                  F.sum("order_item_subtotal").alias("amount")))
    return (first.join(totals, "order_id", "left")
            .select("order_id", F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd").alias("full_date"),
                    F.concat("customer_fname", F.lit(" "), "customer_lname").alias("customer_name"), "order_status",
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("total_items"),
                    F.coalesce("amount", F.lit(0)).try_cast("decimal(10,2)").alias("total_order_amount"))
            .orderBy("order_id"))


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top products by fact revenue; ties by product id."""
    s = Star(spark, root)
    per_key = s.item_facts.groupBy("product_key").agg(
        F.sum("_subtotal_dec").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"))
    dim = s.products.select("product_key", "product_id", "product_name")
    ranked = (per_key.join(dim, "product_key")
              .orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k))
    # The window runs over the k rows left after the distributed top-k.
    w = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    # Decimal sums are exact, so equal revenues tie whatever the order of the tasks.
    return ranked.select(w.cast("int").alias("rank"), "product_id", "product_name",
                         F.col("revenue").cast("double").alias("revenue"), "units", "orders")


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: live orders, spend, items, first and last order dates."""
    s = Star(spark, root)
    per_key = s.order_facts.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_order_amount").alias("total_amount"),
        F.sum("total_items").alias("total_items"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    dim = s.customers.select("customer_key", "customer_id")
    j = per_key.join(dim, "customer_key")
    return j.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"),
        F.sum("total_items").cast("bigint").alias("total_items"),
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"))


def daily_department_sales(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue and units per order day and department."""
    s = Star(spark, root)
    per_key = s.item_facts.groupBy("order_date_key", "department_key").agg(
        F.count(F.lit(1)).alias("items"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum("subtotal").alias("revenue"))
    cal = s.calendar.select("date_key", "full_date")
    dim = s.departments.select("department_key", "department_id", "department_name")
    j = (per_key.join(cal, F.col("order_date_key") == F.col("date_key"))
         .join(dim, "department_key"))
    return j.groupBy("full_date", "department_id", "department_name").agg(
        F.sum("items").alias("items"), F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"))


def monthly_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Order revenue per calendar month and customer state."""
    s = Star(spark, root, count_events=True)
    per_key = s.order_facts.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"),
        "customer_key").agg(F.count(F.lit(1)).alias("orders"),
                            F.sum("total_order_amount").alias("revenue"))
    dim = s.customers.select("customer_key", "customer_state")
    j = per_key.join(dim, "customer_key")
    agg = j.groupBy("year", "month", "customer_state").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    return agg.withColumn("avg_order", (F.col("revenue") / F.col("orders")).cast("double"))


# DuckDB statement of the calendar (DuckDB numbers Sunday 0, so one is added).
CALENDAR_SQL = r"""
WITH dates AS (
  SELECT TRY_CAST(substr(order_date, 1, 10) AS DATE) AS d FROM src_orders
  WHERE regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}')
), bounds AS (
  SELECT least(DATE '2012-01-01', coalesce(min(d), DATE '2012-01-01')) AS lo,
         greatest(DATE '2027-12-31', coalesce(max(d), DATE '2027-12-31')) AS hi FROM dates
)
SELECT CAST(strftime(g.d, '%Y%m%d') AS INTEGER) AS date_key, CAST(g.d AS DATE) AS full_date,
       year(g.d) AS year, quarter(g.d) AS quarter, month(g.d) AS month,
       monthname(g.d) AS month_name, weekofyear(g.d) AS week_of_year,
       day(g.d) AS day_of_month, dayofweek(g.d) + 1 AS day_of_week, dayname(g.d) AS day_name,
       dayofweek(g.d) IN (0, 6) AS is_weekend
FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
"""


# The reports stated as DuckDB SQL over the star tables (fact_orders,
# fact_order_items, dim_customers, dim_products, dim_departments,
# date_dimension), used to check the report logic given a built star.
ORDER_REPORT_OVER_STAR_SQL = """
SELECT f.order_id, d.full_date, c.customer_fname || ' ' || c.customer_lname AS customer_name,
       f.order_status, f.total_items, f.total_order_amount
FROM fact_orders f
JOIN date_dimension d ON f.order_date_key = d.date_key
JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE c.customer_fname LIKE 'Mar%'
ORDER BY f.order_id LIMIT 10
"""

TOP_PRODUCTS_OVER_STAR_SQL = """
WITH per_product AS (
  SELECT p.product_id, p.product_name, sum(f.subtotal) AS revenue,
         CAST(sum(f.quantity) AS BIGINT) AS units, count(DISTINCT f.order_id) AS orders
  FROM fact_order_items f JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.product_id, p.product_name
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, revenue, units, orders
FROM per_product ORDER BY revenue DESC, product_id LIMIT 10
"""

CUSTOMER_SUMMARY_OVER_STAR_SQL = """
SELECT c.customer_id, count(*) AS orders,
       CAST(sum(f.total_order_amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(sum(f.total_items) AS BIGINT) AS total_items,
       min(d.full_date) AS first_order, max(d.full_date) AS last_order
FROM fact_orders f
JOIN date_dimension d ON f.order_date_key = d.date_key
JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_id
"""

DAILY_DEPARTMENT_SALES_OVER_STAR_SQL = """
SELECT d.full_date, p.department_id, p.department_name, count(*) AS items,
       CAST(sum(f.quantity) AS BIGINT) AS units, sum(f.subtotal) AS revenue
FROM fact_order_items f
JOIN date_dimension d ON f.order_date_key = d.date_key
JOIN dim_departments p ON f.department_key = p.department_key
GROUP BY d.full_date, p.department_id, p.department_name
"""

MONTHLY_REVENUE_OVER_STAR_SQL = """
SELECT d.year, d.month, c.customer_state, count(*) AS orders,
       CAST(sum(f.total_order_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(f.total_order_amount) AS DOUBLE) / count(*) AS avg_order
FROM fact_orders f
JOIN date_dimension d ON f.order_date_key = d.date_key
JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY d.year, d.month, c.customer_state
"""
