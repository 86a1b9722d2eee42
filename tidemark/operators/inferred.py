"""Ingestion with inferred columns that later loads remember.

The first load infers names and types from its records.  They are written down,
so the next load, or a restart, reads them and infers only fields it has not
seen before.  A column never changes its type: values that cannot be read as it
go to ``_rescued_data``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import json_fields as jf
from tidemark.streaming import snapshots as snap

#: Per record: field texts, and the type that each value has by itself.
TEXTS, TYPES, BROKEN = "_texts", "_types", "_broken"
RESCUED = "_rescued_data"


def json_records(lines: DataFrame) -> DataFrame:
    """The records of JSON lines (``line``); a line that is not one object is broken."""
    kinds = ", ".join(f"'{k}'" for k in jf.INTEGER_KINDS)
    types = F.expr(f"""transform_values({jf.OBJ}, (k, v) -> CASE
        WHEN is_variant_null(v) THEN NULL
        WHEN schema_of_variant(v) IN ({kinds}) THEN 'bigint'
        WHEN schema_of_variant(v) IN ('FLOAT', 'DOUBLE') OR schema_of_variant(v) LIKE 'DECIMAL%' THEN 'double'
        WHEN schema_of_variant(v) = 'BOOLEAN' THEN 'boolean' ELSE 'string' END)""")
    rest = [F.col(c) for c in lines.columns if c != "line"]
    return jf.with_parsed_line(lines).select(*rest, F.col(jf.TXT).alias(TEXTS), types.alias(TYPES),
                                             F.when(~F.col(jf.OK), F.col("line")).alias(BROKEN))


def csv_records(rows: DataFrame) -> DataFrame:
    """The records of CSV rows read with a header and every column as text."""
    texts = F.map_from_arrays(F.array(*[F.lit(c) for c in rows.columns]), F.array(*[F.col(f"`{c}`") for c in rows.columns]))
    types = F.transform_values(TEXTS, lambda _, v: F.when(v.isNull(), None).when(v.try_cast("bigint").isNotNull(), "bigint")
                               .when(v.try_cast("double").isNotNull(), "double")
                               .when(F.lower(v).isin("true", "false"), "boolean").otherwise("string"))
    return rows.select(texts.alias(TEXTS)).select(TEXTS, types.alias(TYPES), F.lit(None).cast("string").alias(BROKEN))


class RememberedColumns:
    """Names and types of the columns that a source has shown, kept at ``path``.

    ``hints`` give columns their type whatever their values look like; hinted
    columns exist from the first load on.
    """

    def __init__(self, spark: SparkSession, path: str, hints: dict[str, str] | None = None):
        self.spark, self.path, self.hints = spark, path, hints or {}

    def known(self, before: int | None = None) -> dict[str, str]:
        rows = snap.latest_before(self.spark, self.path, 1 << 62 if before is None else before,
                                  "place int, name string, type string").orderBy("place").collect()
        return {r.name: r.type for r in rows} | self.hints

    def learn(self, records: DataFrame, load: int, taken: list[str]) -> dict[str, str]:
        """The columns up to and with this load.  Names that differ from ``taken`` or known ones only in case are no columns."""
        known = self.known(before=load)
        unseen = (records.select(F.explode(TYPES).alias("name", "type"))
                  .where(F.col("type").isNotNull() & ~F.col("name").isin(list(known))))
        # A row per new column, whatever the number of records.
        found = unseen.groupBy("name").agg(F.collect_set("type").alias("types")).orderBy("name").collect()
        names = {n.lower() for n in (*known, *taken)}
        columns = dict(known)
        for name, types in found:
            if name.lower() not in names:
                names.add(name.lower())
                columns[name] = types[0] if len(types) == 1 else "double" if set(types) == {"bigint", "double"} else "string"
        if columns != known or not snap.snapshot_ids(self.spark, self.path):
            snap.write_snapshot(self.spark.createDataFrame(
                [(i, n, t) for i, (n, t) in enumerate(columns.items())], "place int, name string, type string").coalesce(1),
                self.path, load)
        return columns


def ingest_inferred(records: DataFrame, columns: RememberedColumns, load: int = 0) -> DataFrame:
    """The records of one load as typed rows.

    ``_rescued_data`` is a JSON object of the fields that do not fit their
    column or have none, or the text of a broken record.  Loads are numbered in
    order; one that is repeated under its number finds the same columns.
    """
    rest = [c for c in records.columns if c not in (TEXTS, TYPES, BROKEN)]
    types = columns.learn(records, load, [*rest, RESCUED])

    def misfit(name, text):
        unfit = F.lit(True)
        for column, kind in types.items():
            unfit = F.when(name == F.lit(column), text.try_cast(kind).isNull()).otherwise(unfit)
        return text.isNotNull() & unfit

    misfits = F.map_filter(TEXTS, misfit)
    typed = [F.col(TEXTS).getItem(name).try_cast(kind).alias(name) for name, kind in types.items()]
    return records.select(*rest, *typed, F.coalesce(BROKEN, F.when(F.size(misfits) > 0, F.to_json(misfits))).alias(RESCUED))
