"""Type-2 slowly changing dimensions.

Two builders:

* :func:`history_from_states` follows the current-state table's change feed:
  batches are the initial load and then each landing file in arrival order;
  after each batch a key whose state changed closes its open version and opens
  a new one (unless the new state is a delete).  Keys changed and changed back
  within one batch get nothing.
* :func:`history_from_log` versions straight from change-log events, one
  version per logged insert or update, with no hash guard.

Both reduce the events to one row per (key, batch) with a ``max_by`` aggregate
before any window, so the per-key windows run over batches, not events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.entities import EntitySpec
from tidemark.operators.cdc import CHUNK_LINES, event_time, fold_changes, state_columns, two_level_scan
from tidemark.operators.change_log import INITIAL_LOAD_TIME, order_struct
from tidemark.operators.keys import dense_keys
from tidemark.sources.scratch import store

BATCH_COLS = ("_phase", "_batch_ts", "_batch_path")


def states_per_batch(folded: DataFrame, spec: EntitySpec,
                     initial_time: str = INITIAL_LOAD_TIME) -> DataFrame:
    """State of each key after each batch that touched it."""
    e = folded.select(spec.key, "_state", "_ord", "_phase",
                      event_time(initial_time).alias("_batch_ts"),
                      F.coalesce("file_path", F.lit("")).alias("_batch_path"))
    return e.groupBy(spec.key, *BATCH_COLS).agg(F.max_by("_state", "_ord").alias("_state"))


def history_from_states(folded: DataFrame, spec: EntitySpec,
                        initial_time: str = INITIAL_LOAD_TIME) -> DataFrame:
    """Versions of each key: one per opened version, with validity interval."""
    key = spec.key
    per_batch = states_per_batch(folded, spec, initial_time)
    w = Window.partitionBy(key).orderBy(*BATCH_COLS)
    with_prev = per_batch.withColumn("_prev", F.lag("_state").over(w))
    changed = with_prev.where(~F.col("_state").eqNullSafe(F.col("_prev")))
    changed = changed.withColumn("_next_ts", F.lead("_batch_ts").over(w))
    opens = ~F.col("_state.op").eqNullSafe(F.lit("DELETE"))
    versions = changed.where(opens & F.col("_state").isNotNull())
    cols = [F.col(f"_state.{c}").alias(c) for c in spec.dimension_columns]
    current = F.col("_next_ts").isNull()
    return versions.select(*cols, current.alias("is_active"), current.alias("is_current"),
                           F.col("_batch_ts").alias("effective_from"),
                           F.col("_next_ts").alias("effective_to"))


def initial_versions(unchanged: DataFrame, spec: EntitySpec, initial_time: str = INITIAL_LOAD_TIME) -> DataFrame:
    """The only version of keys that have had no event but their initial load."""
    return unchanged.select(*spec.dimension_columns, F.lit(True).alias("is_active"), F.lit(True).alias("is_current"),
                            event_time(initial_time).alias("effective_from"),
                            F.lit(None).cast("timestamp").alias("effective_to"))


def split_versions(parts: tuple[DataFrame, DataFrame], spec: EntitySpec) -> DataFrame:
    """Versions of an entity from its unchanged initial rows and the events of its other keys."""
    unchanged, events = parts
    return initial_versions(unchanged, spec).unionByName(history_from_states(fold_changes(events, spec), spec))


def refresh_history(history: DataFrame, events: DataFrame, log: DataFrame, spec: EntitySpec) -> DataFrame:
    """A numbered history after ``events`` joined the ``log``.

    Keys that the events touch get their versions anew from all their logged
    events, so the split into batches and late files make no difference.
    Versions known before keep their surrogate keys, new ones continue after
    the largest key in use.
    """
    key, number = spec.key, spec.surrogate_key
    touched = events.select(key).distinct()
    # Files of one moment open versions with equal starts; the place among them tells these apart.
    same_start = Window.partitionBy(key, "effective_from").orderBy(F.col("effective_to").asc_nulls_last())
    place = F.row_number().over(same_start)
    old = history.join(touched, key, "left_semi").select(key, "effective_from", number, place.alias("_place"))
    folded = fold_changes(log.join(touched, key, "left_semi"), spec)
    versions = store(history_from_states(folded, spec).withColumn("_place", place)
                     .join(old, [key, "effective_from", "_place"], "left").drop("_place"), "versions")
    used = history.agg(F.coalesce(F.max(number), F.lit(0)).alias("n")).first().n
    new = dense_keys(versions.where(F.col(number).isNull()).drop(number), [key, "effective_from"], number, used + 1)
    return (history.join(touched, key, "left_anti")
            .unionByName(versions.where(F.col(number).isNotNull()).select(*history.columns))
            .unionByName(new.select(*history.columns)))


def history_from_log(log: DataFrame, spec: EntitySpec,
                     initial_time: str = INITIAL_LOAD_TIME,
                     chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Versions straight from change-log events (no hash guard).

    INSERT opens a version unless one is current; UPDATE closes the current
    version, if any, and opens a new one; DELETE closes it.  A version is
    current before an event exactly when the key's previous valid event was an
    INSERT or an UPDATE, and a version closes at the next UPDATE or DELETE.
    Both are two-level scans (previous op: prefix maximum; closing time: suffix
    minimum), so a key with a huge number of events is never one task.
    """
    key = spec.key
    op = F.col("op")
    valid = log.where(op.isin("INSERT", "UPDATE", "DELETE")).withColumn(
        "_t", event_time(initial_time))
    pair = F.struct(order_struct().alias("o"), op.alias("op"))
    closing = F.when(op.isin("UPDATE", "DELETE"),
                     F.struct(order_struct().alias("o"), F.col("_t").alias("t")))
    e = two_level_scan(valid, key, {"_prev": ("max", pair, False)}, chunk_lines=chunk_lines)
    e = e.drop("_ord", "_chunk")
    e = two_level_scan(e, key, {"_next": ("min", closing, False)}, backward=True,
                       chunk_lines=chunk_lines)
    current_before = F.coalesce(F.col("_prev.op").isin("INSERT", "UPDATE"), F.lit(False))
    opens = (op == "UPDATE") | ((op == "INSERT") & ~current_before)
    current = F.col("_next").isNull()
    return e.where(opens).select(
        "file_path", "line_no", *spec.dimension_columns,
        current.alias("is_active"), current.alias("is_current"),
        F.col("_t").alias("effective_from"), F.col("_next.t").alias("effective_to"))


def latest_versions(dim: DataFrame, natural_key: str) -> DataFrame:
    """The newest version (largest ``effective_from``) per natural key, even if closed."""
    cols = [c for c in dim.columns if c != natural_key]
    agg = dim.groupBy(natural_key).agg(
        F.max_by(F.struct(*cols), F.col("effective_from")).alias("_v"))
    return agg.select(natural_key, *[F.col(f"_v.{c}").alias(c) for c in cols])


__all__ = ["history_from_states", "refresh_history", "history_from_log", "latest_versions", "states_per_batch",
           "state_columns"]
