"""Inferred columns: remembered between loads, with hints, for JSON lines and CSV.  All records are made up."""

import json

from tidemark.operators.inferred import RememberedColumns, csv_records, ingest_inferred, json_records
from tidemark.plans.ingest import ingest_stores_typed


def test_columns_are_remembered_and_misfits_rescued(spark, tmp_path):
    def load(n, *lines, hints=None):
        columns = RememberedColumns(spark, f"{tmp_path}/columns", hints or {"zip": "string", "opened": "date"})
        rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_no int, line string")
        got = ingest_inferred(json_records(rows), columns, n)
        return dict(got.dtypes), [tuple(r) for r in got.orderBy("line_no").select(*sorted(got.columns)).collect()]

    first = ('{"id": 1, "price": 2, "zip": 12, "ok": true}', '{"id": 2, "price": 2.5, "opened": "2024-02-30"}', "{broken", None,
             '{"id": null, "none": null, "LINE_NO": 4, "tags": [1]}')
    types, rows = load(0, *first)
    assert types == {"line_no": "int", "zip": "string", "opened": "date", "id": "bigint", "ok": "boolean", "price": "double",
                     "tags": "string", "_rescued_data": "string"}
    rescued = [r[0] for r in rows]
    assert rescued == [None, '{"opened":"2024-02-30"}', "{broken", None, '{"LINE_NO":"4"}']
    assert rows[0][1:] == (1, 0, True, None, 2.0, None, "12")

    # A later load of other values keeps the types and only adds columns.
    types, rows = load(1, '{"id": "x", "price": "3", "new": 5}')
    assert types["id"] == "bigint" and types["new"] == "bigint" and types["price"] == "double"
    assert json.loads(rows[0][0]) == {"id": "x"} and 3.0 in rows[0]
    assert load(0, *first)[0].keys() == {*types} - {"new"}                       # the first load again
    assert load(2)[0] == types and load(3, hints={"id": "string"})[0]["id"] == "string"


def test_csv_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,size,a.b,flag\n1,2.5,x,true\n2,3,,false\n")
    (tmp_path / "b.csv").write_text("id,size,a.b,flag\nseven,1,y,true\n")
    columns = RememberedColumns(spark, f"{tmp_path}/columns")
    read = spark.read.option("header", True)
    one = ingest_inferred(csv_records(read.csv(f"{tmp_path}/a.csv")), columns, 0)
    assert one.dtypes == [("a.b", "string"), ("flag", "boolean"), ("id", "bigint"), ("size", "double"), ("_rescued_data", "string")]
    assert sorted(map(tuple, one.collect()), key=lambda r: r[2]) == [("x", True, 1, 2.5, None), (None, False, 2, 3.0, None)]
    two = ingest_inferred(csv_records(read.csv(f"{tmp_path}/b.csv")), columns, 1)
    assert [tuple(r) for r in two.collect()] == [("y", True, None, 1.0, '{"id":"seven"}')]


def test_store_lines_are_all_kept(spark, odd):
    lines = spark.read.parquet(f"{odd}/store_lines.parquet")
    got = ingest_stores_typed(spark, odd)
    assert got.count() == lines.count() and dict(got.dtypes)["opened"] == "date"
    plain = {(r.file_path, r.line_no): r.line for r in lines.collect()}
    for r in got.collect():
        line = plain[r.file_path, r.line_no]
        if r._rescued_data is None and line is not None:
            record = json.loads(line)
            assert (r.store_id, r.opened and str(r.opened)) == (record.get("store_id"), record.get("opened"))
