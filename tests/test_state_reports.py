"""Reports over the current states against the sequential model."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import pyoracle as po
from tidemark.entities import ENTITIES
from tidemark.plans import silver


@pytest.fixture(scope="module")
def states(spark, sf001):
    out = {}
    for name, spec in ENTITIES.items():
        src = [r.asDict() for r in spark.read.parquet(f"{sf001}/{spec.source_table}.parquet").collect()]
        lines = [r.asDict() for r in spark.read.parquet(f"{sf001}/entity_changes.parquet")
                 .where(F.col("feed") == name).collect()]
        log, _, _ = po.change_log(src, lines, spec)
        out[name] = po.fold(log, spec)
    return out


def _live(states, e):
    return {k: v for k, v in states[e].items() if not v["is_deleted"]}


def test_orphan_report(spark, sf001, states):
    rel = {"item→order": ("order_items", "order_item_order_id", "orders"),
           "item→product": ("order_items", "order_item_product_id", "products"),
           "order→customer": ("orders", "order_customer_id", "customers"),
           "product→category": ("products", "product_category_id", "categories"),
           "category→department": ("categories", "category_department_id", "departments")}
    want = {}
    for name, (child, ref, parent) in rel.items():
        kids, parents = _live(states, child), _live(states, parent)
        want[name] = (len(kids), sum(1 for v in kids.values() if v[ref] not in parents))
    got = {r.relation: (r.children, r.orphans) for r in silver.orphan_report(spark, sf001).collect()}
    assert got == want


def test_order_status_counts_and_distinct_values(spark, sf001, states):
    live = _live(states, "orders")
    want = Counter(v["order_status"] for v in live.values())
    got = silver.order_status_counts(spark, sf001).collect()
    assert {r.order_status: r.orders for r in got} == dict(want)
    assert [r.orders for r in got] == sorted((r.orders for r in got), reverse=True)
    allrows = states["orders"].values()
    d = silver.distinct_order_values(spark, sf001).first()
    dates = {v["order_date"] for v in allrows}
    assert d.dates == len(dates - {None})
    assert d.dates_with_null == len(dates)
    assert d.pairs == len({(v["order_date"], v["order_status"]) for v in allrows})


def test_products_in_department(spark, sf001, states):
    p, c, dep = (_live(states, e) for e in ("products", "categories", "departments"))
    want = {k: (k, v["product_name"], v["product_category_id"],
                c[v["product_category_id"]]["category_department_id"])
            for k, v in p.items()
            if v["product_category_id"] in c
            and c[v["product_category_id"]]["category_department_id"] in dep
            and dep[c[v["product_category_id"]]["category_department_id"]]["department_name"]
            == "Home & Kitchen"}
    got = {r.product_id: tuple(r) for r in silver.products_in_department(spark, sf001).collect()}
    assert got == want
    # A value with quotes is bound as a literal, never spliced into query text.
    assert silver.products_in_department(spark, sf001, "O'Brien \"&\" Co").count() == 0
