"""Bronze layer: keep every landing line, typed where possible.

Input is a DataFrame of landing lines ``(file_path, file_ts, line_no, line)``
as produced by :mod:`tidemark.sources.landing` (or a table holding them).  The
operators are pure projections: no shuffle, one pass per line, so they run
unchanged in batch jobs and inside ``foreachBatch``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.entities import EntitySpec
from tidemark.functions import json_fields as jf

FILE_NAME_PATTERN = r"([^/]+)$"
POS_FIELDS = ("order_id", "store_id", "item_id", "qty", "price", "payment_type", "new_column")
STORE_FIELDS = ("store_id", "city", "state", "manager", "opened")


def file_name(path: Column) -> Column:
    """Last segment of a file path."""
    return F.regexp_extract(path, FILE_NAME_PATTERN, 1)


def parse_entity_lines(lines: DataFrame, spec: EntitySpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Split each change line into typed columns, rescued fields and corrupt text.

    * not one JSON object (or repeated keys): ``_corrupt_record`` = line,
      everything else NULL;
    * otherwise each column takes its field; typed fields of the wrong JSON
      kind (quoted numbers too) and unknown fields go to ``_rescued_data``;
    * ``op`` is the op text as is, ``INSERT`` when absent or NULL;
    * ``extra`` names further fields to return as text columns.
    """
    known = spec.column_names + ["op"]
    typed = dict(spec.bronze_types)
    parsed = jf.with_parsed_line(lines)
    cols = [F.when(F.col(jf.OK), jf.typed_field(c, t)).alias(c) for c, t in spec.bronze_columns]
    return parsed.select(
        "file_path", "file_ts", "line_no", *cols,
        F.coalesce(F.when(F.col(jf.OK), jf.text_field("op")), F.lit("INSERT")).alias("op"),
        F.when(F.col(jf.OK), jf.rescued_data(known, typed)).alias("_rescued_data"),
        F.when(~F.col(jf.OK), F.col("line")).alias("_corrupt_record"),
        file_name(F.col("file_path")).alias("source_file_name"),
        *[F.when(F.col(jf.OK), jf.text_field(f)).alias(f) for f in extra],
    )


def parse_pos_lines(lines: DataFrame) -> DataFrame:
    """Point-of-sale lines as all-text columns plus folder partitions.

    Corrupt lines keep their text in ``_rescued_data`` with every field NULL.
    ``txn_date`` and ``txn_hour`` come from the ``date=`` / ``hour=`` folders.
    """
    parsed = jf.with_parsed_line(lines, kinds=False)
    ok = F.col(jf.OK)
    fields = [F.when(ok, jf.text_field(f)).alias(f) for f in POS_FIELDS if f != "new_column"]
    return parsed.select(
        "file_path", "file_ts", "line_no", *fields,
        F.when(ok, jf.text_field("new_column")).alias("new_column"),
        F.when(ok, jf.text_field("txn_time")).alias("txn_timestamp"),
        F.when(~ok, F.col("line")).alias("_rescued_data"),
        F.to_date(F.regexp_extract("file_path", r"date=(\d{4}-\d{2}-\d{2})", 1)).alias("txn_date"),
        F.regexp_extract("file_path", r"hour=(\d{1,2})", 1).try_cast("int").alias("txn_hour"),
        F.lit(False).alias("is_deleted"),
        F.lit("POS").alias("source_system"),
    )


def parse_store_lines(lines: DataFrame, fields: tuple[str, ...] = STORE_FIELDS) -> DataFrame:
    """Store master lines as text columns; corrupt lines go to ``_rescued_data``."""
    parsed = jf.with_parsed_line(lines, kinds=False)
    ok = F.col(jf.OK)
    return parsed.select(
        "file_path", "file_ts", "line_no",
        *[F.when(ok, jf.text_field(f)).alias(f) for f in fields],
        F.when(~ok, F.col("line")).alias("_rescued_data"),
        F.lit(False).alias("is_deleted"),
        F.lit("POS").alias("source_system"),
    )


def add_lineage(bronze: DataFrame, run_id: str, batch_id: int, source_system: str = "ERP",
                business: list[str] | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Stamp run lineage: ingestion time and date, run and batch ids, raw copy.

    ``raw_data`` is the parsed row re-serialised as JSON.  ``now`` is injected
    so that a replayed batch writes identical rows.
    """
    ts = F.lit(now) if now is not None else F.current_timestamp()
    cols = business or [c for c in bronze.columns
                        if c not in ("file_path", "file_ts", "line_no", "_corrupt_record",
                                     "_rescued_data", "source_file_name")]
    stamps = {
        "raw_data": F.to_json(F.struct(*[F.col(c) for c in cols])),
        "ingestion_ts": ts.cast("timestamp"),
        "ingestion_dt": ts.cast("date"),
        "run_id": F.lit(run_id),
        "batch_id": F.lit(batch_id).cast("bigint"),
        "source_system": F.lit(source_system),
        "replay_flag": F.lit(False),
    }
    # Columns the parser already set (POS and store rows carry source_system) are kept.
    return bronze.select("*", *[e.alias(n) for n, e in stamps.items() if n not in bronze.columns])
