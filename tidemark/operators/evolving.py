"""Schema evolution and strict schemas for JSON landing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json_fields as jf


class SchemaMismatchError(RuntimeError):
    """A landing file carries fields a strict schema does not allow."""


def discover_fields(lines: DataFrame, known: list[str]) -> list[str]:
    """Field names of well-formed lines that are not in ``known``, sorted.

    Only the distinct names reach the driver: as many as the table gets columns.
    """
    parsed = jf.with_parsed_line(lines, kinds=False).where(F.col(jf.OK))
    names = (parsed.select(F.explode(F.map_keys(F.col(jf.TXT))).alias("k"))
             .where(~F.col("k").isin(*known)).distinct().orderBy("k").collect())
    return [r.k for r in names]


def project_all_text(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Every field as text; corrupt lines keep their text in ``_corrupt_record``."""
    parsed = jf.with_parsed_line(lines, kinds=False)
    ok = F.col(jf.OK)
    return parsed.select("file_path", "file_ts", "line_no",
                         *[F.when(ok, jf.text_field(f)).alias(f) for f in fields],
                         F.when(~ok, F.col("line")).alias("_corrupt_record"))


def unknown_fields_per_file(lines: DataFrame, allowed: list[str]) -> DataFrame:
    """Per landing file: sorted distinct field names outside ``allowed``."""
    parsed = jf.with_parsed_line(lines, kinds=False)
    unknown = F.filter(F.map_keys(F.col(jf.TXT)), lambda k: ~k.isin(*allowed))
    # Distinct (file, field) pairs first, combined in each task: no array per line is gathered.
    pairs = parsed.select("file_path", "file_ts", F.explode_outer(unknown).alias("_u")).distinct()
    return pairs.groupBy("file_path", "file_ts").agg(F.array_sort(F.collect_set("_u")).alias("unknown_fields"))


def strict_load_plan(lines: DataFrame, allowed: list[str]) -> DataFrame:
    """Files in arrival order up to and including the first with unknown fields.

    ``loaded`` is false only for that first failing file.  The first failing
    position is a single scalar, fetched once and applied as a literal filter.
    """
    per_file = unknown_fields_per_file(lines, allowed)
    bad = (per_file.where(F.size("unknown_fields") > 0)
           .agg(F.min(F.struct("file_ts", "file_path")).alias("b")).first().b)
    if bad is not None:
        pos = F.struct("file_ts", "file_path")
        per_file = per_file.where(pos <= F.struct(F.lit(bad.file_ts).alias("file_ts"),
                                                  F.lit(bad.file_path).alias("file_path")))
    return per_file.select("file_path", (F.size("unknown_fields") == 0).alias("loaded"),
                           "unknown_fields")


def enforce_strict(lines: DataFrame, allowed: list[str]) -> None:
    """Raise :class:`SchemaMismatchError` naming the first file with unknown fields."""
    bad = (unknown_fields_per_file(lines, allowed).where(F.size("unknown_fields") > 0)
           .orderBy("file_ts", "file_path").limit(1).collect())
    if bad:
        raise SchemaMismatchError(
            f"{bad[0].file_path}: unknown fields {list(bad[0].unknown_fields)}")
