"""Silver change log: validate, type, hash and deduplicate entity events.

Events are the rows of the initial source extract (op ``INSERT``, no file)
followed by the bronze change lines in arrival order ``(file_ts, file_path,
line_no)``.  Every event ends in exactly one of three places:

* the quarantine - corrupt, drifted or rule-breaking rows;
* dropped as a repeat - an earlier valid event had the same ``(record_hash, op)``;
* the change log.

Deduplication is a hash aggregate keyed by ``(record_hash, op)`` that keeps the
earliest event (``min`` of the arrival-order struct).  It combines map-side, so
a key repeated millions of times costs one partial row per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.entities import EntitySpec
from tidemark.functions.casts import to_silver
from tidemark.functions.hashing import record_hash
from tidemark.sources.scratch import store

# Arrival-order columns carried by every event.
ORDER_COLS = ("_phase", "_ts", "_path", "_line", "record_hash")
EPOCH = "1970-01-01 00:00:00"
INITIAL_LOAD_TIME = "2025-12-31 00:00:00"
# Metadata of the key column: the number of events that the busiest key has, where they are counted.
MOST_EVENTS = "most_events"

CORRUPT = ("CORRUPT_RECORD", "Malformed JSON record", "FULL_RECORD", "Valid JSON format expected")
DRIFT = ("SCHEMA_DRIFT", "Schema drift / unexpected columns", "_rescued_data",
         "Schema must match expected schema")


def order_struct() -> Column:
    """The total arrival order of events as one comparable struct."""
    return F.struct(*[F.col(c) for c in ORDER_COLS])


def source_events(src: DataFrame, spec: EntitySpec) -> DataFrame:
    """Initial-load events from a source extract."""
    types = dict(src.dtypes)
    cols = [to_silver(F.col(c), t, _spark_type(src, c)).alias(c) for c, t in spec.columns]
    raw = [F.col(c).cast("string").alias(f"_raw_{c}") for c in spec.column_names if c in types]
    return src.select(
        *cols, *raw,
        F.lit("INSERT").alias("op"),
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("timestamp").alias("file_ts"),
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("_corrupt_record"),
        F.lit(None).cast("string").alias("_rescued_data"),
        F.lit(0).alias("_phase"),
    )


def bronze_events(bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """Change-line events from bronze rows (see :func:`parse_entity_lines`)."""
    cols = [to_silver(F.col(c), t, _spark_type(bronze, c)).alias(c) for c, t in spec.columns]
    raw = [F.col(c).cast("string").alias(f"_raw_{c}") for c in spec.column_names]
    return bronze.select(
        *cols, *raw, "op", "file_path", "file_ts", "line_no",
        "_corrupt_record", "_rescued_data", F.lit(1).alias("_phase"),
    )


def _spark_type(df: DataFrame, column: str):
    return df.schema[column].dataType


def rule_failure(spec: EntitySpec, extra_required: tuple[str, ...] = ()) -> tuple[Column, Column]:
    """``(failed_column, failed_rule)`` of the first failing rule; NULL when all pass.

    A row whose op is exactly ``DELETE`` only needs its key; any other row
    needs every required column and non-negative amounts.  NULL rule results
    count as failures.
    """
    is_delete = F.col("op").eqNullSafe("DELETE")
    checks: list[tuple[Column, str, str]] = []
    for c in list(spec.required) + [c for c in extra_required if c not in spec.required]:
        checks.append((F.col(c).isNull(), c, f"{c} IS NOT NULL"))
    for c in spec.non_negative:
        checks.append((F.coalesce(F.col(c) < 0, F.lit(False)), c, f"{c} >= 0"))
    key_null = F.col(spec.key).isNull()
    first_col = F.lit(None).cast("string")
    first_rule = F.lit(None).cast("string")
    for cond, c, r in reversed(checks):
        first_col = F.when(cond, F.lit(c)).otherwise(first_col)
        first_rule = F.when(cond, F.lit(r)).otherwise(first_rule)
    failed_column = F.when(is_delete, F.when(key_null, F.lit(spec.key))).otherwise(first_col)
    failed_rule = F.when(is_delete, F.when(key_null, F.lit(f"{spec.key} IS NOT NULL"))) \
        .otherwise(first_rule)
    return failed_column, failed_rule


def validate(events: DataFrame, spec: EntitySpec) -> DataFrame:
    """Add diagnostics; ``error_category`` is NULL for valid events.

    Corrupt lines come first, then drifted lines (rescued fields), then rule
    failures; ``failed_column`` names the first failing rule.
    """
    failed_column, failed_rule = rule_failure(spec)
    corrupt = F.col("_corrupt_record").isNotNull()
    drift = F.col("_rescued_data").isNotNull()

    def pick(i: int, rule_value: Column) -> Column:
        return (F.when(corrupt, F.lit(CORRUPT[i])).when(drift, F.lit(DRIFT[i]))
                .otherwise(rule_value))

    rule_reason = F.when(failed_column.isNotNull(),
                         F.concat(F.lit("Rule failed: "), failed_rule))
    return events.select(
        "*",
        pick(0, F.when(failed_column.isNotNull(), F.lit("RULE_VIOLATION"))).alias("error_category"),
        pick(1, rule_reason).alias("error_reason"),
        pick(2, failed_column).alias("failed_column"),
        pick(3, failed_rule).alias("validation_rule"),
    )


def classify_events(src: DataFrame, bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """All events of one entity with types, hash, order columns and diagnostics."""
    return _classified(source_events(src, spec).unionByName(bronze_events(bronze, spec)), spec)


def _classified(events: DataFrame, spec: EntitySpec) -> DataFrame:
    events = events.select(
        "*",
        record_hash(spec.hash_columns).alias("record_hash"),
        F.coalesce(F.col("file_ts"), F.lit(EPOCH).cast("timestamp")).alias("_ts"),
        F.coalesce(F.col("file_path"), F.lit("")).alias("_path"),
        F.coalesce(F.col("line_no"), F.lit(0)).alias("_line"),
    )
    return validate(events, spec)


def dedup_first(valid: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keep the earliest valid event per ``(record_hash, op)``; count the repeats."""
    position = [c for c in ORDER_COLS if c != "record_hash"]
    rest = [c for c in valid.columns if c not in ("record_hash", "op", *position)]
    first = F.min(F.struct(*[F.col(c) for c in position + rest])).alias("_first")
    # The hash travels as 32 bytes instead of 64 digits.
    grouped = (valid.groupBy(F.unhex("record_hash").alias("_hash"), "op").agg(first, F.count(F.lit(1)).alias("_copies"))
               .withColumn("record_hash", F.lower(F.hex("_hash"))))
    return grouped.select(*[F.col(f"_first.{c}").alias(c) for c in position + rest],
                          "record_hash", "op", (F.col("_copies") - 1).alias("_dropped"))


def build_change_log(src: DataFrame, bronze: DataFrame, spec: EntitySpec
                     ) -> tuple[DataFrame, DataFrame]:
    """Return ``(change_log, quarantine)`` for one entity.

    ``change_log`` carries the typed columns, ``op``, ``is_deleted``,
    ``record_hash``, lineage, the arrival-order columns and ``_dropped`` (how
    many later repeats were folded into the row).  ``quarantine`` carries the
    original text of every rejected row and its diagnostics.
    """
    events = classify_events(src, bronze, spec)
    quarantine = events.where(F.col("error_category").isNotNull())
    return _logged(events, spec), quarantine


def _valid_events(events: DataFrame, spec: EntitySpec) -> DataFrame:
    """The classified ``events`` that passed, without diagnostics and original text."""
    return events.where(F.col("error_category").isNull()).drop(
        "error_category", "error_reason", "failed_column", "validation_rule", "_corrupt_record", "_rescued_data",
        *[f"_raw_{c}" for c in spec.column_names])


def _logged(events: DataFrame, spec: EntitySpec) -> DataFrame:
    return _logged_events(_valid_events(events, spec), spec)


def _logged_events(valid: DataFrame, spec: EntitySpec) -> DataFrame:
    log = dedup_first(valid, spec)
    return log.withColumn("is_deleted", F.coalesce(F.col("op") == "DELETE", F.lit(False)))


def initial_rows(src: DataFrame, spec: EntitySpec) -> DataFrame:
    """The valid source row that fills each key at the initial load, as a change-log event.

    Of several rows of a key the first in the order of events counts; the others
    find the key taken and change nothing.
    """
    # Valid rows have a key.  Saying so keeps the plans of all readers equal, so that they share one shuffle.
    valid = _valid_events(_classified(source_events(src, spec), spec), spec).where(F.col(spec.key).isNotNull())
    values = [c for c in spec.column_names if c != spec.key]
    # Eight bytes of the hash order the rows of a key; the whole hash is taken again from the row that counts.
    first = F.min(F.struct(F.unhex(F.substring("record_hash", 1, 16)).alias("_hash"), *values)).alias("_first")
    rows = valid.groupBy(spec.key).agg(first).select(spec.key, *[F.col(f"_first.{c}").alias(c) for c in values])
    return rows.select(
        *spec.column_names, record_hash(spec.hash_columns).alias("record_hash"), F.lit("INSERT").alias("op"),
        F.lit(False).alias("is_deleted"), F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("timestamp").alias("file_ts"), F.lit(None).cast("int").alias("line_no"),
        F.lit(0).alias("_phase"), F.lit(EPOCH).cast("timestamp").alias("_ts"), F.lit("").alias("_path"),
        F.lit(0).alias("_line"))


def most_events(stored: DataFrame, key: str) -> int:
    """How many of the ``stored`` events the busiest key has."""
    return stored.groupBy(key).count().agg(F.max("count").alias("n")).first().n or 0


def mark_busiest(events: DataFrame, key: str, most: int) -> DataFrame:
    """Note on the key column that no key has more than ``most`` events, for the fold to choose its windows."""
    return events.withMetadata(key, {MOST_EVENTS: most})


def split_by_change(src: DataFrame, bronze: DataFrame, spec: EntitySpec, count_events: bool = False
                    ) -> tuple[DataFrame, DataFrame]:
    """``(unchanged, events)``: initial rows of keys without any change line, and all events of the other keys.

    They give the same states and histories as the whole change log.  Most keys
    never change, and an unchanged one needs no ordering of events: its state is
    its initial row.  The log is still what tells which events were repeats.

    ``count_events`` counts the change lines of each key first, which are stored
    by then: a fold of keys that all have few events shuffles them only once.
    """
    changes = store(_logged(_classified(bronze_events(bronze, spec), spec), spec).drop("_dropped"), "changes")
    touched = changes.select(spec.key).distinct()
    initial = initial_rows(src, spec)
    if count_events:
        # The initial row is one more.  Both parts get the mark, so that they still share one shuffle.
        initial = mark_busiest(initial, spec.key, most_events(changes, spec.key) + 1)
    return (initial.join(touched, spec.key, "left_anti"),
            initial.join(touched, spec.key, "left_semi").unionByName(changes))


def disputed_log(src: DataFrame, bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """The change log of all keys with a change line or several initial rows.

    Every other key has one INSERT, which no rule can reject.
    """
    changes = store(_valid_events(_classified(bronze_events(bronze, spec), spec), spec), "changes")
    initial = source_events(src, spec)
    repeated = initial.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(spec.key)
    keys = repeated.unionByName(changes.select(spec.key)).distinct()
    # Joined before they are hashed, so that only their plain values are shuffled.
    rows = _valid_events(_classified(initial.join(keys, spec.key, "left_semi"), spec), spec)
    return _logged_events(rows.unionByName(changes), spec)


def quarantine_id(spec: EntitySpec, copy: Column | None = None) -> Column:
    """Deterministic id of a rejected event from its lineage and original content.

    ``copy`` tells apart rows that are equal in all of that (1 when there is one).

    A replayed batch produces the same ids, and repair closes rows by this id,
    never by business key.
    """
    text_cols = [F.col(f"_raw_{c}").alias(c) for c in spec.column_names]
    return F.sha2(F.concat_ws("|", F.lit(spec.name), F.coalesce("file_path", F.lit("")),
                              F.coalesce(F.col("line_no").cast("string"), F.lit("")),
                              F.to_json(F.struct(*text_cols)),
                              F.coalesce("_corrupt_record", F.lit("")),
                              F.coalesce("_rescued_data", F.lit("")), F.col("op"),
                              (F.lit(1) if copy is None else copy).cast("string")), 256)


def identify_copies(quarantine: DataFrame, spec: EntitySpec) -> DataFrame:
    """Rejected events with a ``quarantine_id`` each, repeated source rows included.

    Equal rows are counted (map-side combined) and unfolded with a number each,
    so the ids stay the same whatever the order of the rows.
    """
    counted = quarantine.groupBy(*quarantine.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = counted.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")).alias("_copy"))
    return numbered.withColumn("quarantine_id", quarantine_id(spec, F.col("_copy"))).drop("_copies", "_copy")


def quarantine_rows(quarantine: DataFrame, spec: EntitySpec, rejected_at: Column | None = None
                    ) -> DataFrame:
    """Quarantine table rows: original text, diagnostics, status ``NEW``."""
    at = rejected_at if rejected_at is not None else F.current_timestamp()
    text_cols = [F.col(f"_raw_{c}").alias(c) for c in spec.column_names]
    return quarantine.select(
        quarantine_id(spec).alias("quarantine_id"), *text_cols, "op", "_rescued_data",
        "_corrupt_record", "file_path", "file_ts", "line_no",
        "error_category", "error_reason", "failed_column", "validation_rule",
        F.lit("NEW").alias("quarantine_status"), at.alias("rejected_at"),
        F.lit(None).cast("timestamp").alias("reprocessed_at"),
    )
