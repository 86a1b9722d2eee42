"""Facts against a plain-Python build from the sequential model, on whole tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import pyoracle as po
from tidemark.entities import ENTITIES
from tidemark.plans import gold


def _model(spark, root, until=None):
    """Item and order facts from the initial load and the change files before ``until``."""
    states, latest = {}, {}
    for name, spec in ENTITIES.items():
        src = [r.asDict() for r in spark.read.parquet(f"{root}/{spec.source_table}.parquet").collect()]
        lines = [r.asDict() for r in spark.read.parquet(f"{root}/entity_changes.parquet")
                 .where(F.col("feed") == name).collect() if until is None or r.file_ts < until]
        log, _, _ = po.change_log(src, lines, spec)
        states[name] = po.fold(log, spec)
        newest = {}
        for v in po.scd2_history(log, spec):
            k = v[spec.key]
            if k not in newest or v["effective_from"] > newest[k]["effective_from"]:
                newest[k] = v
        latest[name] = newest
    dates = [po.to_date(r.order_date[:10]) if r.order_date else None
             for r in spark.read.parquet(f"{root}/src_orders.parquet").select("order_date").collect()]
    valid = [d for d in dates if d is not None]
    lo = min([dt.date(2012, 1, 1)] + valid)
    hi = max([dt.date(2027, 12, 31)] + valid)
    live = lambda e: {k: v for k, v in states[e].items() if not v["is_deleted"]}
    orders, items = live("orders"), live("order_items")
    cust, prod, cat, dept = (latest[e] for e in ("customers", "products", "categories",
                                                 "departments"))
    order_ok = {k: o for k, o in orders.items()
                if o["order_customer_id"] in cust and lo <= o["order_date"] <= hi}
    item_rows = {}
    for k, i in items.items():
        o = order_ok.get(i["order_item_order_id"])
        p = prod.get(i["order_item_product_id"])
        c = cat.get(p["product_category_id"]) if p else None
        d = dept.get(c["category_department_id"]) if c else None
        if o and p and c and d:
            item_rows[k] = (k, o["order_id"], int(o["order_date"].strftime("%Y%m%d")),
                            int(i["order_item_quantity"]), float(i["order_item_product_price"]),
                            float(i["order_item_subtotal"]))
    totals = {}
    for k, row in item_rows.items():
        q, amt = totals.get(row[1], (0, 0))
        totals[row[1]] = (q + row[3], amt + items[k]["order_item_subtotal"])
    order_rows = {k: (k, int(o["order_date"].strftime("%Y%m%d")), o["order_status"],
                      float(totals.get(k, (0, 0))[1]), totals.get(k, (0, 0))[0])
                  for k, o in order_ok.items()}
    return item_rows, order_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_facts_match_python_build(spark, sf001, odd, scale):
    root = sf001 if scale == "sf0.01" else odd
    want_items, want_orders = _model(spark, root)
    items = gold.fact_order_items(spark, root).collect()
    got_items = {r.order_item_id: (r.order_item_id, r.order_id, r.order_date_key, r.quantity,
                                   r.product_price, r.subtotal) for r in items}
    assert len(items) == len(got_items)
    assert got_items == want_items
    orders = gold.fact_orders(spark, root).collect()
    got_orders = {r.order_id: (r.order_id, r.order_date_key, r.order_status,
                               float(r.total_order_amount), r.total_items) for r in orders}
    assert got_orders == want_orders
    keys = [r.order_item_fact_key for r in items]
    assert len(set(keys)) == len(keys)
