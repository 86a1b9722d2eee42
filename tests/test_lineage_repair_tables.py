"""State lineage and repair on written tables, against the sequential model applied event by event."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests import pyoracle as po
from tests.compare import rows_multiset
from tidemark.entities import ENTITIES
from tidemark.operators import cdc
from tidemark.operators.change_log import ORDER_COLS
from tidemark.plans import ingest, repair_tables, silver


def _stepwise(log, spec):
    """Final state, lineage per key, and the outcome of every event."""
    state, lineage, outcomes = {}, {}, []
    for e in log:
        rejected = []
        po.fold([e], spec, state, rejected)
        place = (e["file_path"], e["line_no"])
        if not rejected:
            created = lineage.get(e[spec.key], (place,))[0]
            lineage[e[spec.key]] = (created, place)
        outcomes.append((e, rejected[0][3] if rejected else "APPLIED"))
    return state, lineage, outcomes


def _in_order(df):
    rows = [r.asDict() for r in df.collect()]
    return sorted(rows, key=lambda r: tuple(r[c] for c in ORDER_COLS))


@pytest.mark.parametrize("entity", ["products", "customers", "orders"])
def test_lineage_names_the_creating_and_the_last_changing_line(spark, odd, entity):
    spec = ENTITIES[entity]
    log = silver.change_log(spark, odd, spec)
    _, want, _ = _stepwise(_in_order(log), spec)
    got = {r.entity_key: ((r.created_file, r.created_line), (r.updated_file, r.updated_line))
           for r in cdc.row_lineage(log, spec).collect()}
    assert got == want


def test_deleting_a_deleted_row_changes_nothing(spark):
    spec = ENTITIES["departments"]
    # Made-up events: created, deleted twice, revived, deleted again.
    events = [("INSERT", "a"), ("DELETE", "a"), ("DELETE", "b"), ("UPDATE", "c"), ("DELETE", "d")]
    rows = [(1, h, op, h, 1, "f", n) for n, (op, h) in enumerate(events)]
    log = (spark.createDataFrame(rows, "department_id bigint, department_name string, op string, record_hash string, "
                                       "_phase int, _path string, _line int")
           .withColumn("_ts", F.lit("2026-01-01").cast("timestamp")).withColumn("file_ts", F.col("_ts"))
           .withColumn("file_path", F.col("_path")).withColumn("line_no", F.col("_line")))
    marked = cdc.mark_repeated_deletes(cdc.annotate_actions(log, spec), spec)
    assert [r.action for r in marked.orderBy("_line").collect()] == [
        "INSERTED", "DELETED", "NO_CHANGE", "UPDATED", "DELETED"]
    assert cdc.row_lineage(log, spec).first().updated_line == 4


@pytest.fixture(scope="module")
def repaired(spark, odd, tmp_path_factory):
    return repair_tables.repaired_tables(spark, odd, str(tmp_path_factory.mktemp("repair")))


def test_repaired_events_take_their_place_in_log_and_state(spark, odd, repaired):
    for tables in repaired:
        spec = tables.spec
        state, _, outcomes = _stepwise(_in_order(tables.log), spec)
        got = {(r.file_path, r.line_no): (r.entity_key, r.op, r.outcome) for r in tables.replayed().collect()}
        want = {(e["file_path"], e["line_no"]): (e[spec.key], e["op"], outcome)
                for e, outcome in outcomes if e["batch_id"] > 0}
        assert got == want
        lines = [r.asDict() for r in spark.read.parquet(f"{odd}/entity_changes.parquet")
                 .where(F.col("feed") == spec.name).collect()]
        assert set(got) == {k for k, v in po.repair([], lines, spec).items() if v[1] == "FIXED"}
        stored = {r[spec.key]: r.asDict() for r in tables.newest("state").select(*cdc.state_columns(spec)).collect()}
        assert stored == state


def test_every_rejected_row_is_closed_once_and_a_second_repair_changes_nothing(spark, odd, repaired):
    ids = []
    for tables in repaired:
        _, rejected = silver.change_log_and_quarantine(spark, odd, tables.spec)
        closed = tables.newest("quarantine")
        count = lambda df: {r.error_category: r["count"] for r in df.groupBy("error_category").count().collect()}
        assert count(closed) == count(rejected)
        rows = closed.select("quarantine_id", "quarantine_status", "reprocessed_at").collect()
        assert all(r.quarantine_status in ("FIXED", "INVALID") and r.reprocessed_at for r in rows)
        ids += [r.quarantine_id for r in rows]
    assert None not in ids and len(ids) == len(set(ids))

    tables = next(t for t in repaired if t.spec.name == "products")
    everything = lambda: [sorted(map(repr, df.collect())) for df in
                          (tables.log, tables.newest("state"), tables.newest("quarantine"))]
    first = everything()
    tables.repair()
    assert everything() == first


def test_few_repaired_keys_are_found_without_shuffling_the_log(spark, tmp_path):
    spec, root, at = ENTITIES["orders"], str(tmp_path), dt.datetime(2026, 1, 2)
    spark.range(5000).select(F.col("id").alias("order_id"), F.lit("2025-01-01 00:00:00.0").alias("order_date"),
                             F.col("id").alias("order_customer_id"), F.lit("CLOSED").alias("order_status")) \
        .write.parquet(f"{root}/src_orders.parquet")
    # Made up: its unknown field sends the line to the quarantine, from which it can be repaired.
    line = ('{"order_id":7,"order_date":"2025-01-01 00:00:00.0","order_customer_id":7,"order_status":"PENDING",'
            '"note":"x","op":"UPDATE"}')
    spark.createDataFrame([("orders", "landing/changes/orders/a.json", at, 1, line)],
                          "feed string, file_path string, file_ts timestamp, line_no int, line string") \
        .write.parquet(f"{root}/entity_changes.parquet")
    tables = repair_tables.SilverTables(spark, f"{root}/silver", spec)
    tables.load(root)
    tables.repair()

    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "4KB")        # more than the one repaired key, less than the keys of the log
    try:
        replayed = tables.replayed()
        joins = [step for step in replayed._jdf.queryExecution().executedPlan().toString().split("\n")
                 if "LeftSemi" in step]
        assert joins and all("BroadcastHashJoin" in step for step in joins)
        assert [(r.entity_key, r.outcome) for r in replayed.collect()] == [(7, "APPLIED")]
    finally:
        spark.conf.set(threshold, before)


def write_odd_departments(spark, root):
    """Made-up departments with repeated, empty and unnamed ids, and change lines of which some can be repaired."""
    spark.createDataFrame([(1, "A"), (1, "A"), (2, "B"), (2, "C"), (None, "D"), (3, None), (4, "E")],
                          "department_id long, department_name string").write.parquet(f"{root}/src_departments.parquet")
    # The unknown field sends a line to the quarantine.
    changes = [("a", 1, 1, "F", "UPDATE", True), ("a", 1, 1, "F", "UPDATE", True), ("a", 2, None, "G", "INSERT", True),
               ("b", 1, 2, None, "DELETE", True), ("b", 2, 9, "H", "UPDATE", True), ("b", 3, 1, "I", "UPDATE", False),
               ("b", 4, 4, "J", "UPDATE", False)]
    rows = [("departments", f"landing/changes/departments/{file}.json", dt.datetime(2026, 1, 2), n,
             json.dumps({"department_id": key, "department_name": name, "op": op} | ({"note": "x"} if drifted else {})))
            for file, n, key, name, op, drifted in changes]
    spark.createDataFrame(rows, "feed string, file_path string, file_ts timestamp, line_no int, line string") \
        .write.parquet(f"{root}/entity_changes.parquet")


def test_replays_are_told_without_reading_the_log_again(spark, tmp_path):
    root, spec = str(tmp_path), ENTITIES["departments"]
    write_odd_departments(spark, root)
    tables = repair_tables.SilverTables(spark, f"{root}/silver", spec)
    tables.load(root)
    tables.repair()
    replayed = tables.replayed()
    assert not [f for f in replayed.inputFiles() if "/departments/log/" in f]
    told = rows_multiset(replayed.select("entity_key", "op", "outcome").collect())
    assert told == {(1, "UPDATE", "APPLIED"): 1, (2, "DELETE", "APPLIED"): 1, (9, "UPDATE", "UNKNOWN_KEY"): 1}
    # The same from the whole log, and after another repair, which finds nothing to do.
    whole = repair_tables.SilverTables(spark, f"{root}/silver", spec).replayed()
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
                for df in (replayed, whole)]
    assert shuffles[0] == 1 < shuffles[1]       # one for all windows, as no key has many events
    assert rows_multiset(whole.collect()) == rows_multiset(replayed.collect())
    tables.repair()
    assert rows_multiset(tables.replayed().collect()) == rows_multiset(replayed.collect())


def test_change_lines_are_parsed_once_for_log_state_and_quarantine(spark, tmp_path, monkeypatch):
    root, parsed = str(tmp_path), []
    write_odd_departments(spark, root)
    parse = ingest.parse_entity_lines
    monkeypatch.setattr(ingest, "parse_entity_lines", lambda lines, spec: parsed.append(spec.name) or parse(lines, spec))
    tables = repair_tables.SilverTables(spark, f"{root}/silver", ENTITIES["departments"])
    tables.load(root)
    tables.repair()
    assert parsed == ["departments"]
    closed = tables.newest("quarantine").select("department_id", "line_no", "quarantine_status")
    # Both copies of a repeated line are fixed; source rows and the line without an id cannot be.
    assert rows_multiset(closed.collect()) == {(1, 1, "FIXED"): 2, (2, 1, "FIXED"): 1, (9, 2, "FIXED"): 1,
                                               (None, 2, "INVALID"): 1, (None, None, "INVALID"): 1, (3, None, "INVALID"): 1}
