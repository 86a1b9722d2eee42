"""The CDC fold on built event sequences, including one very hot key."""

import datetime as dt
import random

import pytest

from tests import pyoracle as po
from tidemark.entities import DEPARTMENTS as SPEC
from tidemark.operators import cdc, scd2

SCHEMA = ("department_id bigint, department_name string, op string, record_hash string, "
          "file_path string, file_ts timestamp, line_no int, _phase int, _ts timestamp, "
          "_path string, _line int")
EPOCH = dt.datetime(1970, 1, 1)


def _events(seed: int, keys: int, hot_events: int, files: int):
    """Random event sequences (made up for the test); key 0 is hot."""
    rnd = random.Random(seed)
    ops = ["INSERT", "UPDATE", "UPDATE", "DELETE", "insert", " UPDATE", None]
    names = ["A", "B", "C"]
    rows = []
    for k in range(1, keys):
        # initial-load rows: some keys start present
        if rnd.random() < 0.5:
            name = rnd.choice(names)
            rows.append(dict(department_id=k, department_name=name, op="INSERT", phase=0))
    for i in range(hot_events + keys * 4):
        k = 0 if i < hot_events else rnd.randrange(1, keys)
        name = rnd.choice(names)
        rows.append(dict(department_id=k, department_name=name, op=rnd.choice(ops), phase=1))
    out, line = [], {}
    base = dt.datetime(2026, 1, 1)
    for r in rows:
        r["record_hash"] = po.record_hash(r, SPEC.hash_columns)
        if r["phase"] == 0:
            r.update(file_path=None, file_ts=None, line_no=None)
        else:
            f = rnd.randrange(files)
            line[f] = line.get(f, 0) + 1
            r.update(file_path=f"landing/changes/departments/f{f:03d}.json",
                     file_ts=base + dt.timedelta(hours=f), line_no=line[f])
        out.append(r)
    # one event per (hash, op): the change log guarantees it
    seen, log = set(), []
    out.sort(key=lambda r: (r["phase"], r["file_ts"] or EPOCH, r["file_path"] or "",
                            r["line_no"] or 0, r["record_hash"]))
    for r in out:
        if (r["record_hash"], r["op"]) not in seen:
            seen.add((r["record_hash"], r["op"]))
            log.append(r)
    return log


def _frame(spark, log):
    rows = [(r["department_id"], r["department_name"], r["op"], r["record_hash"], r["file_path"],
             r["file_ts"], r["line_no"], r["phase"], r["file_ts"] or EPOCH, r["file_path"] or "",
             r["line_no"] or 0) for r in log]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("chunk_lines", [1, 5, 10000])
def test_fold_matches_sequential_model_with_hot_key(spark, chunk_lines):
    log = _events(seed=7, keys=30, hot_events=600, files=25)
    df = _frame(spark, log)
    rejected = []
    want = po.fold(log, SPEC, rejected=rejected)
    got = {r.department_id: r.asDict() for r in
           cdc.final_state(cdc.annotate_actions(df, SPEC, chunk_lines), SPEC).collect()}
    assert set(got) == set(want)
    for k, s in want.items():
        for c in cdc.state_columns(SPEC):
            assert got[k][c] == s[c], (k, c)
    rej = cdc.rejected_events(cdc.annotate_actions(df, SPEC, chunk_lines), SPEC)
    got_rej = sorted(repr((r.entity_key, r.op, r.reason, r.file_path, r.line_no))
                     for r in rej.collect())
    assert got_rej == sorted(repr((k, op, reason, fp, ln))
                             for _, k, op, reason, fp, ln in rejected)


def test_history_with_hot_key(spark):
    log = _events(seed=11, keys=12, hot_events=300, files=40)
    df = _frame(spark, log)
    versions = scd2.history_from_states(cdc.fold_changes(df, SPEC, chunk_lines=4), SPEC).collect()
    want = po.scd2_history(log, SPEC)
    key = lambda v: (v["department_id"], v["effective_from"])
    assert sorted(key(v) for v in versions) == sorted(key(v) for v in want)
    got = {key(v): v for v in versions}
    for v in want:
        assert got[key(v)]["effective_to"] == v["effective_to"]
        assert got[key(v)]["department_name"] == v["department_name"]


def test_history_of_a_key_deleted_in_the_file_that_inserted_it(spark):
    """No version opens for it until a later file revives it."""
    first, second = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 5)
    events = [("INSERT", first, 1, "Toys"), ("DELETE", first, 2, "Toys"), ("UPDATE", second, 1, "Games")]
    log = [dict(department_id=950, department_name=name, op=op, record_hash=name, phase=1, file_ts=ts,
                file_path=f"{ts:%m}.json", line_no=line) for op, ts, line, name in events]
    got = scd2.history_from_states(cdc.fold_changes(_frame(spark, log), SPEC), SPEC).collect()
    assert [(r.department_name, r.effective_from, r.effective_to) for r in got] == [("Games", second, None)]
    assert not scd2.history_from_states(cdc.fold_changes(_frame(spark, log[:2]), SPEC), SPEC).count()


def test_stored_state_seeds_later_batches(spark):
    log = _events(seed=3, keys=20, hot_events=200, files=10)
    half = len(log) // 2
    df1, df2 = _frame(spark, log[:half]), _frame(spark, log[half:])
    empty = spark.createDataFrame([], "department_id bigint, department_name string, op string, "
                                      "is_deleted boolean, record_hash string, "
                                      "created_ts timestamp, updated_ts timestamp")
    s1 = cdc.apply_to_state(empty, df1, SPEC)
    s2 = cdc.apply_to_state(s1, df2, SPEC)
    want = po.fold(log, SPEC)
    got = {r.department_id: r.asDict() for r in s2.collect()}
    assert set(got) == set(want)
    for k, s in want.items():
        for c in cdc.state_columns(SPEC):
            assert got[k][c] == s[c], (k, c)


@pytest.mark.parametrize("chunk_lines", [1, 10000])
def test_history_from_log_with_hot_key(spark, chunk_lines):
    log = _events(seed=5, keys=15, hot_events=400, files=30)
    df = _frame(spark, log)
    got = scd2.history_from_log(df, SPEC, chunk_lines=chunk_lines).collect()
    want = po.history_from_log(log, SPEC)
    key = lambda v: (v["department_id"], v["file_path"] or "", v["line_no"] or 0)
    assert sorted(key(v) for v in got) == sorted(key(v) for v in want)
    g = {key(v): v for v in got}
    for v in want:
        assert g[key(v)]["effective_to"] == v["effective_to"]
        assert g[key(v)]["effective_from"] == v["effective_from"]
        assert g[key(v)]["department_name"] == v["department_name"]
