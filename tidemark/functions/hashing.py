"""Row fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEPARATOR = "||"


def record_hash(columns: list[str] | tuple[str, ...]) -> Column:
    """Lower-case hex SHA-256 of the typed columns as text joined by ``||``.

    NULLs are skipped (``concat_ws``); decimals print with their scale and
    dates as ``yyyy-MM-dd``.
    """
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *[F.col(c).cast("string") for c in columns]), 256)
