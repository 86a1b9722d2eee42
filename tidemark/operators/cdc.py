"""Change-data-capture apply: hash-guarded upserts with soft deletes.

The behaviour is a sequential fold over each key's events in arrival order:

=========  =========================  =======================================
state      event                      result
=========  =========================  =======================================
absent     INSERT                     stored
absent     UPDATE / DELETE            ignored (UNKNOWN_KEY)
present    INSERT                     ignored (KEY_EXISTS), even when deleted
present    UPDATE, other hash         values, op, hash replaced; revived
present    UPDATE, same hash          ignored (NO_CHANGE), even when deleted
present    DELETE                     is_deleted, op DELETE; values kept
deleted    DELETE                     ignored (NO_CHANGE)
any        other op                   ignored (UNKNOWN_OP)
=========  =========================  =======================================

It needs no loop.  A key becomes present at its first INSERT (the *seed*) and
never becomes absent again, so everything before the seed is UNKNOWN_KEY and
every later INSERT is KEY_EXISTS.  An UPDATE after the seed is ignored exactly
when its hash equals the hash of the previous non-delete event - the seed or
an UPDATE - because an ignored UPDATE already carries the stored hash.  Since
UPDATEs before the seed also come before it, "previous non-delete event" is
the later of (the seed, the last UPDATE so far).  So every event's action
follows from two prefix summaries of the events before it:

* ``S1`` - the minimum ``(order, hash)`` over INSERT (and stored) events: the seed;
* ``S2`` - the maximum ``(order, hash)`` over UPDATE events: the last update.

Both are associative, so they are computed in two levels and no task ever
holds all events of one key: a window per (key, chunk) over contiguous runs
of events (one landing file, or a slice of a large one), a per-key window
over the chunk summaries (one row per chunk), and an equi-join that carries
each chunk's prefix back to its events.  The state after an event is again a
pair of prefix maxima (last effective values, last effective op), computed
the same way; the final state needs only aggregates.

Where the events are counted and no key has more than a chunk holds, a key is
one window: the events are shuffled once, by key, for all scans and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.entities import EntitySpec
from tidemark.operators.change_log import MOST_EVENTS, ORDER_COLS, order_struct

VALID_OPS = ("INSERT", "UPDATE", "DELETE")
APPLIED = ("INSERTED", "UPDATED", "DELETED")
STATE_COLS = ("op", "is_deleted", "record_hash")
CHUNK_LINES = 10000          # events of one file per chunk, at most
SEED_PREFIX = 2              # initial-load chunks: first hex digits of the hash


def chunk_of(chunk_lines: int = CHUNK_LINES) -> Column:
    """Contiguous runs of a key's events in arrival order.

    Change lines of one file form one chunk (sliced every ``chunk_lines``
    lines); initial-load rows, ordered by hash, are sliced by hash prefix.
    The chunk struct orders the chunks as the events are ordered.
    """
    line_slice = F.floor(F.col("_line") / F.lit(chunk_lines)).cast("long")
    hash_slice = F.when(F.col("_phase") <= 0, F.substring("record_hash", 1, SEED_PREFIX)) \
        .otherwise(F.lit(""))
    return F.struct(F.col("_phase").alias("p"), F.col("_ts").alias("t"),
                    F.col("_path").alias("f"), line_slice.alias("l"), hash_slice.alias("h"))


def chunked_scan(df: DataFrame, key: str, specs: dict[str, tuple[str, Column, bool]],
               backward: bool = False) -> DataFrame:
    """Prefix (or, with ``backward``, suffix) min/max per key without a per-key task.

    ``specs`` maps an output column to ``(kind, value, inclusive)``: ``kind`` is
    ``min`` or ``max``, ``value`` a comparable expression (NULL is skipped),
    ``inclusive`` whether the current event counts.  ``df`` needs ``_chunk``
    and ``_ord``.  Level one runs per (key, chunk); level two runs per key over
    one summary row per chunk; an equi-join on (key, chunk) carries the result
    of earlier (or later) chunks back to the events.  Keys that are known to have
    few events need level one only, over all events of the key.
    """
    few = df.schema[key].metadata.get(MOST_EVENTS, CHUNK_LINES + 1) <= CHUNK_LINES
    local_w = (Window.partitionBy(key) if few else Window.partitionBy(key, "_chunk")).orderBy("_ord")
    out = df
    for name, (kind, value, inclusive) in specs.items():
        if backward:
            frame = local_w.rowsBetween(Window.currentRow if inclusive else 1,
                                        Window.unboundedFollowing)
        else:
            frame = local_w.rowsBetween(Window.unboundedPreceding,
                                        Window.currentRow if inclusive else -1)
        agg = F.min if kind == "min" else F.max
        out = out.withColumn(f"_v_{name}", value).withColumn(
            f"_l_{name}", agg(f"_v_{name}").over(frame))
    if few:
        return out.drop(*[f"_v_{n}" for n in specs]).withColumnsRenamed({f"_l_{n}": n for n in specs})
    summary = out.groupBy(key, "_chunk").agg(*[
        (F.min if k == "min" else F.max)(f"_v_{n}").alias(f"_c_{n}")
        for n, (k, _, _) in specs.items()])
    chunk_w = Window.partitionBy(key).orderBy("_chunk")
    carry_w = (chunk_w.rowsBetween(1, Window.unboundedFollowing) if backward
               else chunk_w.rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(key, "_chunk", *[
        (F.min if k == "min" else F.max)(f"_c_{n}").over(carry_w).alias(f"_p_{n}")
        for n, (k, _, _) in specs.items()])
    # Most keys have a single chunk, to which nothing is carried.
    carry = carry.where(reduce(Column.__or__, [F.col(f"_p_{n}").isNotNull() for n in specs]))
    joined = out.join(carry, [key, "_chunk"], "left")
    for name, (kind, _, _) in specs.items():
        pick = F.least if kind == "min" else F.greatest
        joined = joined.withColumn(name, pick(f"_l_{name}", f"_p_{name}")).drop(
            f"_v_{name}", f"_l_{name}", f"_p_{name}")
    return joined


def two_level_scan(df: DataFrame, key: str, specs: dict[str, tuple[str, Column, bool]],
                   backward: bool = False, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Per-key prefix/suffix min or max over change-log events in arrival order."""
    e = df.withColumn("_ord", order_struct()).withColumn("_chunk", chunk_of(chunk_lines))
    return chunked_scan(e, key, specs, backward)


def annotate_actions(events: DataFrame, spec: EntitySpec,
                     chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Add ``action``: INSERTED, UPDATED, DELETED, STORED or a rejection reason.

    Rejection reasons are UNKNOWN_OP, UNKNOWN_KEY, KEY_EXISTS and NO_CHANGE.
    Rows with ``_stored = true`` are stored state rows (see
    :func:`stored_as_events`); they seed their key ahead of every event.
    """
    if "_stored" not in events.columns:
        events = events.withColumn("_stored", F.lit(False))
    op, stored = F.col("op"), F.col("_stored")
    e = events.withColumn("_ord", order_struct()).withColumn("_chunk", chunk_of(chunk_lines))
    pair = F.struct(F.col("_ord").alias("o"), F.col("record_hash").alias("h"))
    e = chunked_scan(e, spec.key, {
        "_seed": ("min", F.when((op == "INSERT") | stored, pair), False),
        "_upd": ("max", F.when(op == "UPDATE", pair), False),
    })
    seed_before = F.col("_seed").isNotNull()
    prev_hash = F.when(F.col("_upd").isNotNull() & (F.col("_upd.o") > F.col("_seed.o")),
                       F.col("_upd.h")).otherwise(F.col("_seed.h"))
    action = (F.when(stored, F.lit("STORED"))
              .when(~op.isin(*VALID_OPS) | op.isNull(), F.lit("UNKNOWN_OP"))
              .when(op == "INSERT", F.when(seed_before, F.lit("KEY_EXISTS"))
                    .otherwise(F.lit("INSERTED")))
              .when(~seed_before, F.lit("UNKNOWN_KEY"))
              .when(op == "DELETE", F.lit("DELETED"))
              .when(F.col("record_hash") == prev_hash, F.lit("NO_CHANGE"))
              .otherwise(F.lit("UPDATED")))
    return e.withColumn("action", action).drop("_seed", "_upd")


def mark_repeated_deletes(annotated: DataFrame, spec: EntitySpec) -> DataFrame:
    """Turn the DELETE of a key that is already deleted into NO_CHANGE.

    Such an event leaves the state as it is, so only callers that ask which
    events changed a row (rejections, lineage, replays) pay for this scan.
    """
    changing = F.col("action").isin(*APPLIED, "STORED")
    e = two_level_scan(annotated, spec.key, {
        "_before": ("max", F.when(changing, F.struct(F.col("_ord").alias("o"), F.col("op").alias("op"))), False)})
    repeated = (F.col("action") == "DELETED") & (F.col("_before.op") == "DELETE")
    return e.withColumn("action", F.when(repeated, F.lit("NO_CHANGE")).otherwise(F.col("action"))).drop("_before")


def row_lineage(log: DataFrame, spec: EntitySpec) -> DataFrame:
    """The landing line that created each state row and the one that last changed it.

    Initial-load events have no file or line and carry the time of that load.
    """
    events = mark_repeated_deletes(annotate_actions(log, spec), spec)
    line = F.struct(F.col("_ord").alias("o"), F.col("file_path").alias("file"), F.col("line_no").alias("line"),
                    event_time().alias("ts"))
    action = F.col("action")
    rows = events.groupBy(spec.key).agg(F.min(F.when(action == "INSERTED", line)).alias("created"),
                                        F.max(F.when(action.isin(*APPLIED), line)).alias("updated"))
    return rows.where(F.col("created").isNotNull()).select(
        F.lit(spec.name).alias("entity"), F.col(spec.key).alias("entity_key"),
        *[F.col(f"{event}.{part}").alias(f"{event}_{part}")
          for event in ("created", "updated") for part in ("file", "line", "ts")])


def _values(spec: EntitySpec) -> Column:
    return F.struct(*[F.col(c) for c in spec.column_names], F.col("record_hash"))


def _state_from(vals: str, last: str, spec: EntitySpec) -> Column:
    return F.when(F.col(vals).isNotNull(), F.struct(
        *[F.col(f"{vals}.v.{c}").alias(c) for c in spec.column_names],
        F.col(f"{last}.op").alias("op"),
        (F.col(f"{last}.op") == "DELETE").alias("is_deleted"),
        F.col(f"{vals}.v.record_hash").alias("record_hash")))


def fold_changes(events: DataFrame, spec: EntitySpec,
                 chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Annotate each change-log event with ``action`` and the key's state after it.

    ``_state`` is a struct of the business columns, ``op``, ``is_deleted`` and
    ``record_hash`` after the event, NULL while the key is absent.
    """
    e = annotate_actions(events, spec, chunk_lines)
    keeps_values = F.col("action").isin("INSERTED", "UPDATED", "STORED")
    effective = F.col("action").isin(*APPLIED, "STORED")
    e = chunked_scan(e, spec.key, {
        "_vals": ("max", F.when(keeps_values, F.struct(F.col("_ord").alias("o"),
                                                       _values(spec).alias("v"))), True),
        "_last": ("max", F.when(effective, F.struct(F.col("_ord").alias("o"),
                                                    F.col("op").alias("op"))), True),
    })
    return e.withColumn("_state", _state_from("_vals", "_last", spec)).drop("_vals", "_last")


def stored_as_events(state: DataFrame, spec: EntitySpec) -> DataFrame:
    """Stored state rows shaped as seed events that sort before any change."""
    return state.select(
        *spec.column_names, "op", "record_hash",
        F.lit(-1).alias("_phase"), F.lit("1970-01-01 00:00:00").cast("timestamp").alias("_ts"),
        F.lit("").alias("_path"), F.lit(0).alias("_line"),
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("timestamp").alias("file_ts"), F.lit(None).cast("int").alias("line_no"),
        F.lit(True).alias("_stored"),
        F.col("created_ts").alias("_created"), F.col("updated_ts").alias("_updated"))


def final_state(annotated: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per stored key: the state after its last event.

    Plain aggregates over the annotated events (map-side combined): the last
    effective values and the last effective op per key.
    """
    if "_created" not in annotated.columns:
        annotated = annotated.withColumn("_created", F.lit(None).cast("timestamp")) \
                             .withColumn("_updated", F.lit(None).cast("timestamp"))
    action = F.col("action")
    vals = F.max(F.when(action.isin("INSERTED", "UPDATED", "STORED"),
                        F.struct(F.col("_ord").alias("o"), _values(spec).alias("v")))).alias("_vals")
    last = F.max(F.when(action.isin(*APPLIED, "STORED"),
                        F.struct(F.col("_ord").alias("o"), F.col("op").alias("op")))).alias("_last")
    t = F.col("_event_ts")
    created = F.coalesce(F.min("_created"),
                         F.min(F.when(action == "INSERTED", t))).alias("created_ts")
    updated = F.greatest(F.max("_updated"),
                         F.max(F.when(action.isin(*APPLIED), t))).alias("updated_ts")
    agg = (annotated.withColumn("_event_ts", event_time())
                    .groupBy(spec.key).agg(vals, last, created, updated))
    st = _state_from("_vals", "_last", spec)
    return agg.where(F.col("_vals").isNotNull()).select(st.alias("_s"), "created_ts", "updated_ts") \
        .select(*[F.col(f"_s.{c}").alias(c) for c in spec.column_names + list(STATE_COLS)],
                "created_ts", "updated_ts")


def changed_states(state: DataFrame, events: DataFrame, spec: EntitySpec) -> DataFrame:
    """New rows of the keys in ``events``, which all come after those that made the stored ``state``.

    Only the stored rows of these keys and the events themselves are folded.
    Applying the same events again gives the same rows.
    """
    touched = events.select(spec.key).distinct()
    seeds = stored_as_events(state.join(touched, spec.key, "left_semi"), spec)
    ev = events.select(*[c for c in seeds.columns if c in events.columns])
    for c in seeds.columns:
        if c not in ev.columns:
            ev = ev.withColumn(c, F.lit(None).cast(seeds.schema[c].dataType))
    ev = ev.withColumn("_stored", F.lit(False))
    annotated = annotate_actions(seeds.unionByName(ev.select(*seeds.columns)), spec)
    return final_state(annotated, spec)


def apply_to_state(state: DataFrame, events: DataFrame, spec: EntitySpec) -> DataFrame:
    """New state after applying ``events`` to a stored ``state``; rows of other keys pass through."""
    untouched = state.join(events.select(spec.key).distinct(), spec.key, "left_anti")
    return untouched.unionByName(changed_states(state, events, spec).select(*state.columns))


def refold(state: DataFrame, events: DataFrame, log: DataFrame, spec: EntitySpec) -> DataFrame:
    """New state when ``events`` join the ``log``: touched keys are folded from their whole history."""
    touched = events.select(spec.key).distinct()
    changed = apply_changes(log.join(touched, spec.key, "left_semi"), spec)
    return state.join(touched, spec.key, "left_anti").unionByName(changed.select(*state.columns))


def event_time(initial_load_time: str = "2025-12-31 00:00:00") -> Column:
    """When an event took effect: its file time, or the initial load time."""
    return F.coalesce(F.col("file_ts"), F.lit(initial_load_time).cast("timestamp"))


def apply_changes(events: DataFrame, spec: EntitySpec) -> DataFrame:
    """Current state of an entity from its change-log events."""
    return final_state(annotate_actions(events, spec), spec)


def initial_state(unchanged: DataFrame, spec: EntitySpec) -> DataFrame:
    """State rows of keys that have had no event but their initial load."""
    return unchanged.select(*state_columns(spec), event_time().alias("created_ts"), event_time().alias("updated_ts"))


def split_logged(log: DataFrame, spec: EntitySpec) -> tuple[DataFrame, DataFrame]:
    """The parts of :func:`~tidemark.operators.change_log.split_by_change`, taken from a stored change log."""
    changed = log.where(F.col("_phase") > 0).select(spec.key).distinct()
    others = [c for c in log.columns if c != spec.key]
    first = (log.join(changed, spec.key, "left_anti").groupBy(spec.key)
             .agg(F.min_by(F.struct(*others), "record_hash").alias("_first")))
    return (first.select(*[F.col(c if c == spec.key else f"_first.{c}").alias(c) for c in log.columns]),
            log.join(changed, spec.key, "left_semi"))


def split_state(parts: tuple[DataFrame, DataFrame], spec: EntitySpec) -> DataFrame:
    """Current state of an entity from its unchanged initial rows and the events of its other keys."""
    unchanged, events = parts
    return initial_state(unchanged, spec).unionByName(apply_changes(events, spec))


def initial_lineage(unchanged: DataFrame, spec: EntitySpec) -> DataFrame:
    """:func:`row_lineage` of keys that have had no event but their initial load."""
    parts = {"file": F.col("file_path"), "line": F.col("line_no"), "ts": event_time()}
    return unchanged.select(F.lit(spec.name).alias("entity"), F.col(spec.key).alias("entity_key"),
                            *[value.alias(f"{event}_{part}") for event in ("created", "updated")
                              for part, value in parts.items()])


def disputed_events(log: DataFrame, spec: EntitySpec) -> DataFrame:
    """The events of all keys but those whose only event is an INSERT, which no rule can reject."""
    lone = (F.count(F.lit(1)) == 1) & F.bool_and(F.col("op").eqNullSafe("INSERT"))
    keys = log.groupBy(spec.key).agg(lone.alias("_lone")).where(~F.col("_lone")).select(spec.key)
    return log.join(keys, spec.key, "left_semi")


def rejected_events(annotated: DataFrame, spec: EntitySpec) -> DataFrame:
    """Events that change nothing, with the reason and the event as JSON."""
    reasons = ("UNKNOWN_OP", "UNKNOWN_KEY", "KEY_EXISTS", "NO_CHANGE")
    payload = F.to_json(F.struct(*[F.col(c) for c in spec.column_names], "op", "record_hash"))
    return mark_repeated_deletes(annotated, spec).where(F.col("action").isin(*reasons)).select(
        F.lit(spec.name).alias("entity"),
        F.col(spec.key).cast("bigint").alias("entity_key"),
        "op", F.col("action").alias("reason"), "file_path", "line_no",
        payload.alias("payload"),
    )


def state_columns(spec: EntitySpec) -> list[str]:
    return spec.column_names + list(STATE_COLS)


def null_safe_equal(left: str, right: str, columns: list[str]) -> Column:
    """True when every column is equal, NULL equal to NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def change_feed(before: DataFrame, after: DataFrame, spec: EntitySpec,
                compare: list[str] | None = None) -> DataFrame:
    """Row-level changes between two states of an entity.

    One full outer join on the key.  New keys give ``insert``, vanished keys
    ``delete``, and changed keys an ``update_preimage`` and an
    ``update_postimage`` row (a soft delete is an update).
    """
    cols = compare or state_columns(spec)
    key = spec.key
    b = before.select(key, F.struct(*cols).alias("b"))
    a = after.select(key, F.struct(*cols).alias("a"))
    j = b.join(a, key, "full_outer")
    same = null_safe_equal("b", "a", cols)
    kinds = (F.when(F.col("b").isNull(), F.array(F.lit("insert")))
             .when(F.col("a").isNull(), F.array(F.lit("delete")))
             .when(~same, F.array(F.lit("update_preimage"), F.lit("update_postimage")))
             .otherwise(F.array().cast("array<string>")))
    exploded = j.select(key, "a", "b", F.explode(kinds).alias("_change_type"))
    image = F.when(F.col("_change_type").isin("insert", "update_postimage"), F.col("a")) \
        .otherwise(F.col("b"))
    return exploded.select(image.alias("_img"), "_change_type").select(
        *[F.col(f"_img.{c}").alias(c) for c in cols], "_change_type")
