"""Silver jobs: change logs, quarantine accounting and current state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.entities import ENTITIES, EntitySpec
from tidemark.operators import cdc
from tidemark.operators.change_log import build_change_log, classify_events, disputed_log, split_by_change
from tidemark.plans.ingest import entity_bronze
from tidemark.sources.scratch import store
from tidemark.sources.tables import read_table

AS_OF = "2026-04-01 00:00:00"


def change_log_and_quarantine(spark: SparkSession, root: str, spec: EntitySpec, bronze: DataFrame | None = None
                              ) -> tuple[DataFrame, DataFrame]:
    """Log and rejected events of an entity; ``bronze`` holds its change lines where they are parsed already."""
    src = read_table(spark, root, spec.source_table)
    return build_change_log(src, entity_bronze(spark, root, spec) if bronze is None else bronze, spec)


def change_log(spark: SparkSession, root: str, spec: EntitySpec) -> DataFrame:
    return change_log_and_quarantine(spark, root, spec)[0]


def split_log(spark: SparkSession, root: str, spec: EntitySpec, bronze: DataFrame | None = None,
              count_events: bool = False) -> tuple[DataFrame, DataFrame]:
    """Initial rows of the keys that never change, and all events of the others."""
    return split_by_change(read_table(spark, root, spec.source_table),
                           entity_bronze(spark, root, spec) if bronze is None else bronze, spec, count_events)


def change_log_result(spark: SparkSession, root: str, entity: str) -> DataFrame:
    spec = ENTITIES[entity]
    log = change_log(spark, root, spec)
    return log.select(*spec.column_names, "op", "is_deleted", "record_hash", "file_path", "line_no")


def build_departments_change_log(spark, root):
    """Validated, typed, hashed and deduplicated departments events."""
    return change_log_result(spark, root, "departments")


def build_categories_change_log(spark, root):
    """Validated, typed, hashed and deduplicated categories events."""
    return change_log_result(spark, root, "categories")


def build_products_change_log(spark, root):
    """Validated, typed, hashed and deduplicated products events."""
    return change_log_result(spark, root, "products")


def build_customers_change_log(spark, root):
    """Validated, typed, hashed and deduplicated customers events."""
    return change_log_result(spark, root, "customers")


def build_orders_change_log(spark, root):
    """Validated, typed, hashed and deduplicated orders events."""
    return change_log_result(spark, root, "orders")


def build_order_items_change_log(spark, root):
    """Validated, typed, hashed and deduplicated order-item events."""
    return change_log_result(spark, root, "order_items")


def current_state(spark: SparkSession, root: str, spec: EntitySpec, bronze: DataFrame | None = None,
                  count_events: bool = False) -> DataFrame:
    """Current-state table of an entity (deleted keys included, flagged)."""
    return cdc.split_state(split_log(spark, root, spec, bronze, count_events), spec)


def state_result(spark: SparkSession, root: str, entity: str) -> DataFrame:
    spec = ENTITIES[entity]
    return current_state(spark, root, spec).select(*cdc.state_columns(spec))


def apply_departments_changes(spark, root):
    """Departments current state after all changes."""
    return state_result(spark, root, "departments")


def apply_categories_changes(spark, root):
    """Categories current state after all changes."""
    return state_result(spark, root, "categories")


def apply_products_changes(spark, root):
    """Products current state after all changes."""
    return state_result(spark, root, "products")


def apply_customers_changes(spark, root):
    """Customers current state after all changes."""
    return state_result(spark, root, "customers")


def apply_orders_changes(spark, root):
    """Orders current state after all changes."""
    return state_result(spark, root, "orders")


def apply_order_items_changes(spark, root):
    """Order items current state after all changes."""
    return state_result(spark, root, "order_items")


def live_state(spark: SparkSession, root: str, entity: str, count_events: bool = False) -> DataFrame:
    """Current rows that are not soft-deleted."""
    return current_state(spark, root, ENTITIES[entity], count_events=count_events).where(~F.col("is_deleted"))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per entity and error category, repeats included."""
    parts = []
    for spec in ENTITIES.values():
        _, q = change_log_and_quarantine(spark, root, spec)
        parts.append(q.groupBy("error_category").count()
                     .select(F.lit(spec.name).alias("entity"), "error_category",
                             F.col("count").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Input rows per entity split into logged, quarantined and repeat-dropped.

    One pass over the classified events per entity: quarantine and valid rows
    are counted together, and the change log's ``_dropped`` column carries the
    repeats folded into each kept event.
    """
    parts = []
    for spec in ENTITIES.values():
        src = read_table(spark, root, spec.source_table)
        events = classify_events(src, entity_bronze(spark, root, spec), spec)
        counts = events.agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(F.col("error_category").isNotNull()).alias("quarantined"),
            F.count_distinct(F.when(F.col("error_category").isNull(),
                                    F.struct("record_hash", "op"))).alias("logged"))
        parts.append(counts.select(
            F.lit(spec.name).alias("entity"), "input_rows", "logged", "quarantined",
            (F.col("input_rows") - F.col("logged") - F.col("quarantined")).alias("duplicates")))
    return reduce(DataFrame.unionByName, parts)


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Change-log events per entity, landing file and op (NULL file = initial load)."""
    parts = []
    for spec in ENTITIES.values():
        log = change_log(spark, root, spec)
        parts.append(log.groupBy("file_path", "op").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("is_deleted")).alias("deletes"))
            .select(F.lit(spec.name).alias("entity"), "file_path", "op", "events", "deletes"))
    return reduce(DataFrame.unionByName, parts)


def rejected_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change event the current-state upsert ignores, with the reason."""
    parts = []
    for spec in ENTITIES.values():
        src = read_table(spark, root, spec.source_table)
        log = store(disputed_log(src, entity_bronze(spark, root, spec), spec), "change_log")
        annotated = cdc.annotate_actions(cdc.disputed_events(log, spec), spec)
        parts.append(cdc.rejected_events(annotated, spec))
    return reduce(DataFrame.unionByName, parts).drop("payload")


def state_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every current-state row with the landing lines that created and last changed it."""
    parts = []
    for spec in ENTITIES.values():
        unchanged, events = split_log(spark, root, spec)
        parts += [cdc.initial_lineage(unchanged, spec), cdc.row_lineage(events, spec)]
    return reduce(DataFrame.unionByName, parts)


def customer_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Customer state changes between the initial load and the end of all changes."""
    spec = ENTITIES["customers"]
    log = change_log(spark, root, spec)
    before = cdc.apply_changes(log.where(F.col("_phase") == 0), spec)
    after = cdc.apply_changes(log, spec)
    feed = cdc.change_feed(before, after, spec)
    return feed.drop("customer_password")


def state_as_of(log: DataFrame, spec: EntitySpec, as_of: str) -> DataFrame:
    """State recovered from the change log: initial load plus files before ``as_of``."""
    kept = log.where((F.col("_phase") == 0) | (F.col("file_ts") < F.lit(as_of).cast("timestamp")))
    return cdc.apply_changes(kept, spec)


def orders_state_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Order state as it stood at ``as_of``, rebuilt from the change log."""
    spec = ENTITIES["orders"]
    return state_as_of(change_log(spark, root, spec), spec, as_of).select(*cdc.state_columns(spec))


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live orders per status, most frequent first."""
    return (live_state(spark, root, "orders").groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("orders").desc(), F.col("order_status").asc_nulls_first()))


def distinct_order_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order dates and date-status pairs, with and without NULL."""
    state = current_state(spark, root, ENTITIES["orders"])
    return state.agg(
        F.count_distinct("order_date").alias("dates"),
        F.count_distinct(F.struct("order_date")).alias("dates_with_null"),
        F.count_distinct(F.struct("order_date", "order_status")).alias("pairs"))


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Live child rows whose reference has no live parent, per relation."""
    relations = [
        ("item→order", "order_items", "order_item_order_id", "orders", "order_id"),
        ("item→product", "order_items", "order_item_product_id", "products", "product_id"),
        ("order→customer", "orders", "order_customer_id", "customers", "customer_id"),
        ("product→category", "products", "product_category_id", "categories", "category_id"),
        ("category→department", "categories", "category_department_id", "departments",
         "department_id"),
    ]
    # Several relations read the same states, of which they need only the ids.
    ids = {e: {c for _, child, ref, parent, key in relations for t, c in ((child, ref), (parent, key)) if t == e}
           for e in ENTITIES}
    live = {e: store(live_state(spark, root, e).select(*sorted(ids[e])), f"{e}_ids") for e in ENTITIES}
    parts = []
    for name, child, ref, parent, pkey in relations:
        parents = live[parent].select(F.col(pkey).alias("_ref")).distinct()
        children = live[child].select(F.col(ref).alias("_ref"))
        # Count children per reference first, so a hot reference is one row
        # before the join.
        per_ref = children.groupBy("_ref").agg(F.count(F.lit(1)).alias("n"))
        joined = per_ref.join(parents.withColumn("_hit", F.lit(True)), "_ref", "left")
        parts.append(joined.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("children"),
            F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("n"))), F.lit(0)).alias("orphans"))
            .select(F.lit(name).alias("relation"), "children", "orphans"))
    return reduce(DataFrame.unionByName, parts)


def products_in_department(spark: SparkSession, root: str,
                           department: str = "Home & Kitchen") -> DataFrame:
    """Live products of a caller-chosen department (value bound as a literal)."""
    p = live_state(spark, root, "products")
    c = live_state(spark, root, "categories")
    d = live_state(spark, root, "departments").where(F.col("department_name") == F.lit(department))
    return (p.join(c, p.product_category_id == c.category_id)
             .join(d, c.category_department_id == d.department_id)
             .select("product_id", "product_name", "product_category_id", "department_id"))
