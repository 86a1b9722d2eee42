"""Casting landing text to the silver types without failing under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# yyyy-MM-dd, optionally followed by a time of day.
ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"


def parse_order_date(text: Column) -> Column:
    """A DATE from ``yyyy-MM-dd`` text, optionally followed by a time; else NULL."""
    t = F.trim(text.cast("string"))
    return F.when(t.rlike(ISO_DATE_PREFIX),
                  F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def date_prefix(text: Column) -> Column:
    """A DATE from text that begins with a valid ``yyyy-MM-dd``; else NULL."""
    t = text.cast("string")
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}"),
                  F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def to_silver(col: Column, type_name: str, source_type: DataType | None = None) -> Column:
    """Cast a bronze or source column to its silver type; junk becomes NULL.

    Integers accept only integer text (spaces allowed), money rounds half up to
    two places, dates accept ``yyyy-MM-dd`` with an optional time.
    """
    if type_name == "date":
        return parse_order_date(col)
    if type_name == "string":
        return col if isinstance(source_type, StringType) or source_type is None else col.cast("string")
    return col.try_cast(type_name)
