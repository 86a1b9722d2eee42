"""Landing schemas that are remembered and widened as files arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import json_fields as jf
from tidemark.streaming import snapshots as snap

FIELD_SCHEMA = ("feed string, column_name string, data_type string, "
                "first struct<file_ts:timestamp,file_path:string>, filled bigint, rescued bigint")
#: Columns that every loaded row has; fields of these names are rescued.
ROW_COLUMNS = ["feed", "file_path", "line_no", "_rescued_data", "batch_id"]


def fits(value: Column, data_type: str | Column) -> Column:
    """Whether a JSON value has a type's kind; quoted numbers are text, and text takes everything."""
    kind = F.schema_of_variant(value)
    whole = kind.isin(*jf.INTEGER_KINDS)
    number = whole | kind.isin("FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    data_type = F.lit(data_type) if isinstance(data_type, str) else data_type
    return F.when(data_type == "BIGINT", whole).when(data_type == "DOUBLE", number).otherwise(True)


def field_counts(parsed: DataFrame, hints: dict[str, str]) -> DataFrame:
    """Per feed and field of parsed lines: its type, first file, and how many values it has and does not take."""
    data_type = F.lit("STRING")
    for name, hint in hints.items():
        data_type = F.when(F.col("column_name") == name, hint).otherwise(data_type)
    fields = (parsed.select("feed", F.struct("file_ts", "file_path").alias("first"),
                            F.explode(jf.OBJ).alias("column_name", "value"))
              .withColumn("data_type", data_type))
    filled = ~F.is_variant_null("value")
    # Plain counts per file are kept in a hash table; the first file, which needs sorted rows, is then sought among few.
    per_file = fields.groupBy("feed", "column_name", "data_type", "first").agg(
        F.count_if(filled).alias("filled"),
        F.count_if(filled & ~fits(F.col("value"), F.col("data_type"))).alias("rescued"))
    return per_file.groupBy("feed", "column_name", "data_type").agg(
        F.min("first").alias("first"), F.sum("filled").alias("filled"), F.sum("rescued").alias("rescued"))


def typed_rows(parsed: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Parsed lines under ``columns``; what has no column or does not fit is in ``_rescued_data``, as are broken lines."""
    def misfit(name: Column, value: Column) -> Column:
        taken = F.lit(False)
        for kind in sorted(set(columns.values())):
            taken = taken | (name.isin([c for c, t in columns.items() if t == kind]) & fits(value, kind))
        return ~F.is_variant_null(value) & ~taken

    misfits = F.map_filter(jf.OBJ, misfit)
    typed = [F.when(fits(F.col(jf.OBJ).getItem(name), kind), F.col(jf.TXT).getItem(name)).try_cast(kind).alias(name)
             for name, kind in columns.items()]
    rescued = F.when(~F.coalesce(jf.OK, F.lit(False)), F.col("line")).when(F.size(misfits) > 0, F.to_json(misfits))
    return parsed.select("feed", "file_path", "line_no", *typed, rescued.alias("_rescued_data"))


def start_schema_ingest(lines: DataFrame, folder: str, checkpoint: str, hints: dict[str, str]) -> StreamingQuery:
    """Load ``feed, file_path, file_ts, line_no, line`` under a schema that grows with the fields seen.

    ``folder`` gets the ``schema`` and the ``rows``, one folder per micro-batch.
    A batch adds its fields to the schema stored before it, so a restart infers
    nothing again and a replayed batch counts nothing twice.  A field whose name
    differs from an earlier one only in case is in the schema, but its values
    are rescued, as a table cannot have both columns.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = jf.with_parsed_line(batch)
        before = snap.latest_before(spark, f"{folder}/schema", batch_id, FIELD_SCHEMA)
        merged = (before.unionByName(field_counts(parsed, hints)).groupBy("feed", "column_name", "data_type")
                  .agg(F.min("first").alias("first"), F.sum("filled").alias("filled"), F.sum("rescued").alias("rescued")))
        snap.write_snapshot(merged.coalesce(1), f"{folder}/schema", batch_id)
        # One row per column of the tables.
        stored = snap.latest_before(spark, f"{folder}/schema", batch_id + 1, FIELD_SCHEMA)
        columns, names = {}, {"", *ROW_COLUMNS}
        for name, kind in (stored.groupBy("column_name", "data_type").agg(F.min("first").alias("first"))
                           .orderBy("first", "column_name").select("column_name", "data_type").collect()):
            if name.lower() not in names:
                names.add(name.lower())
                columns[name] = kind
        typed_rows(parsed, columns).write.mode("overwrite").partitionBy("feed").parquet(f"{folder}/rows/batch_id={batch_id}")

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stored_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of every feed loaded into ``folder``."""
    return snap.latest(spark, f"{folder}/schema", FIELD_SCHEMA).select(
        "feed", "column_name", "data_type", F.col("first.file_path").alias("first_file"), "filled", "rescued")
