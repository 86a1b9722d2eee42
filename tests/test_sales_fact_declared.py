"""The streamed point-of-sale fact and the table that is widened after it was filled."""

import json

from tests import pyoracle as po
from tidemark.entities import ENTITIES
from tidemark.plans import declared
from tidemark.sources.tables import stream_table


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_widened_table_keeps_old_rows_and_takes_new_columns(spark, odd):
    got = declared.widen_customers_table(spark, odd)
    names = ["customer_id", "customer_fname", "customer_lname", "customer_email"]
    want = [tuple(r) + (None, None) for r in spark.read.parquet(f"{odd}/src_customers.parquet").select(*names).collect()]
    for r in spark.read.parquet(f"{odd}/entity_changes.parquet").where("feed = 'customers'").collect():
        b = po.bronze_row(r.line, ENTITIES["customers"])
        if b["_corrupt_record"] is None:
            tier = json.loads(r.line).get("loyalty_tier")
            want.append(tuple(b[c] for c in names) + (None if tier is None else po.json_text(tier),
                                                      r.file_path.rsplit("/", 1)[-1]))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_table_of_many_files_is_one_micro_batch(spark, tmp_path):
    spark.range(40).repartition(5).write.parquet(f"{tmp_path}/t.parquet")
    sizes = []
    (stream_table(spark, str(tmp_path), "t", "id long").writeStream.option("checkpointLocation", f"{tmp_path}/c")
     .foreachBatch(lambda batch, _: sizes.append(batch.count())).trigger(availableNow=True).start().awaitTermination())
    assert sizes == [40]
