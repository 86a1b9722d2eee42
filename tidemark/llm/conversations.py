"""Repair of broken conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Each row of a broken one can be kept, given another
role or deleted, and empty turns can be inserted, all at integer costs.  The
repairs of a conversation are the paths through a lattice: one level per row,
and on each level the state that the turns so far have reached.

The cheapest path is found by an auction.  Every node has a price, at first 0.
A path grows from its origin to the neighbour that is cheapest to go on from; a
node that its own price undercuts gets the price of its best neighbour instead,
and the path draws back from it.  When the path arrives, its prices prove it to
be a cheapest one, and every other cheapest path runs along tight arcs, those
whose cost is the difference of two prices.  Among them the path with the least
string of edits is traced.

A conversation may be of any length.  Rows get their order from a sort that
spreads over all tasks, and are cut into segments.  A segment needs from the
others only the prices behind it and the state before it, four small numbers
each, which are passed along the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.keys import dense_keys
from tidemark.sources.scratch import store

RETYPE, DELETE, INSERT, FINISH = 3, 4, 3, 3
SEGMENT_ROWS = 1 << 16
#: Rows per auction; a longer segment is auctioned from its end, each part with the prices of the next.
PART_ROWS = 12
#: States: nothing said yet, after system, after user, after assistant.  Who may be added next, and the state after.
NEXT = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
#: Prices behind the last row: only an empty or a completed conversation may end.
END = (0, None, None, 0)
GOAL = -1
SPACE = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}
DETOUR = DELETE + 2 * INSERT
SEGMENT = "conv_id bigint, segment bigint, first_at bigint, codes string, roles string"
EDITS = "audit string, speakers string, cost bigint"
SEGMENT_COLUMNS = ["conv_id", "segment", "first_at", "codes", "roles"]

Arcs = list[list[tuple[str, str, int, int]]]


@dataclass
class RepairPlan:
    """Rows in conversation order, and for every segment of them the edits to make."""

    rows: DataFrame        #: conv_id, turn, said (a digest of role and text), at (place among all rows)
    segments: DataFrame    #: conv_id, segment, first_at, codes, roles, audit, speakers, cost


def _arcs(codes: str, end: tuple[int | None, ...], last: bool) -> Arcs:
    """Arcs (edit, role added, cost, next node) of each node, in the order of their edits; node = 4 * level + state."""
    out: Arcs = []
    for level in range(len(codes) + 1):
        for state, (role, after) in enumerate(NEXT):
            arcs = []
            if level == len(codes):
                if end[state] is not None:
                    arcs.append(("", "", end[state], GOAL))
            else:
                arcs.append(("D", "", DELETE, 4 * level + 4 + state))
            if level < len(codes) or last:
                arcs.append(("I", role, INSERT, 4 * level + after))
            if level < len(codes) and codes[level] not in "bd":
                said, finish = codes[level].lower(), FINISH * codes[level].isupper()
                if said == role:
                    arcs.append(("K", said, finish, 4 * level + 4 + after))
                elif said == "s" and state == 0:
                    arcs.append(("K", "s", finish, 4 * level + 5))
                arcs.append(("R", role, RETYPE + finish, 4 * level + 4 + after))
            out.append(arcs)
    return out


def _auction(arcs: Arcs, prices: list[int], origin: int) -> None:
    """Raise ``prices`` until that of ``origin`` is its distance to the goal."""
    path = [origin]
    while path[-1] != GOAL:
        node = path[-1]
        best, towards = min((cost + prices[to], to) for _, _, cost, to in arcs[node])
        if prices[node] < best:
            prices[node] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(towards)


def _trace(arcs: Arcs, prices: list[int], origin: int) -> tuple[list[tuple[str, str, int, int]], int]:
    """The tight path from ``origin`` to the goal with the least edits, and the node it arrives from."""
    def tight(node: int) -> Iterator[tuple[str, str, int, int]]:
        return (arc for arc in arcs[node] if prices[node] == arc[2] + prices[arc[3]])

    path, node, untried, dead = [], origin, [tight(origin)], set()
    while True:
        arc = next(untried[-1], None)
        if arc is None:                # not every tight arc leads to the goal
            dead.add(node)
            untried.pop()
            path.pop()
            node = path[-1][3] if path else origin
        elif arc[3] == GOAL:
            return path, node
        elif arc[3] not in dead:
            path.append(arc)
            node = arc[3]
            untried.append(tight(node))


@lru_cache(maxsize=4_000)
def _part(codes: str, end: tuple[int | None, ...], last: bool) -> tuple[Arcs, tuple[int, ...]]:
    """A part's arcs and prices, those of its four entry nodes converged."""
    arcs = _arcs(codes, end, last)
    prices = [0] * (len(arcs) + 1)     # the goal's price stays 0, at index -1
    for state in range(4):
        _auction(arcs, prices, state)
    return arcs, tuple(prices)


def segment_prices(codes: str, end: tuple[int | None, ...] = END, last: bool = True) -> list[tuple[int | None, ...]]:
    """Prices at the begin of every part of a segment, and behind the last one."""
    out = [end]
    starts = range(0, max(1, len(codes)), PART_ROWS)
    for start in reversed(starts):
        part = codes[start:start + PART_ROWS]
        out.append(_part(part, out[-1], last and start == starts[-1])[1][:4])
    return out[::-1]


def cheapest_edits(codes: str, end: tuple[int | None, ...] = END, last: bool = True,
                   state: int = 0) -> tuple[str, str, int, int]:
    """Edits, the role each adds ("-" for none), their cost and the state reached, from ``state`` on.

    ``codes`` has one letter per row: b (blank), d (duplicate) or its role's
    initial (x for any but system, user and assistant), upper case if the text is truncated.
    """
    prices, audit, speakers, cost = segment_prices(codes, end, last), [], [], 0
    for k in range(len(prices) - 1):
        part = codes[k * PART_ROWS:(k + 1) * PART_ROWS]
        path, node = _trace(*_part(part, prices[k + 1], last and k == len(prices) - 2), state)
        state = node % 4
        audit += [edit for edit, _, _, _ in path]
        speakers += [role or "-" for _, role, _, _ in path]
        cost += sum(price for _, _, price, _ in path)
    return "".join(audit), "".join(speakers), cost, state


#: Most conversations are short and many have the same faults.
_short_edits = lru_cache(maxsize=100_000)(cheapest_edits)


def _content(turns: DataFrame) -> list[Column]:
    """``conv_id, turn, role, text`` with one space for a NULL role or text, and a digest of the last two."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    return [F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"),
            said.alias("said")]


def plan_repairs(turns: DataFrame) -> RepairPlan:
    """The cheapest edits that make every conversation of ``turns`` (conv_id, turn, role, text) sound.

    Rows are taken by turn, NULL first; those of one turn in a fixed order that
    their content decides.  A blank text, and a role and text that occurred
    before in the conversation, are deleted; a text that does not end in ``.``,
    ``!`` or ``?`` costs extra unless deleted.  NULL roles and texts count as
    one space, rows without ``conv_id`` as one conversation; other columns are ignored.
    """
    text = F.rtrim(F.col("text"), F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    light = turns.select(*_content(turns)).select(
        "conv_id", "turn", "said", role.alias("role"), (text == "").alias("blank"),
        (~F.substring(text, -1, 1).isin(".", "!", "?")).alias("truncated"),
        F.monotonically_increasing_id().alias("copy"))       # keeps equal rows out of one task
    rows = dense_keys(light, ["conv_id", "turn", "said", "copy"], "at", start=0).drop("copy")
    first = rows.groupBy("conv_id", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    code = (F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d")
            .when(F.col("truncated"), F.upper("role")).otherwise(F.col("role")))
    row = F.struct("at", code.alias("code"), "role")

    def joined(field: str) -> Column:
        return F.array_join(F.transform("rows", lambda r: r[field]), "").alias(field + "s")

    segments = (rows.join(first, "at", "left").groupBy("conv_id", F.floor(F.col("at") / SEGMENT_ROWS).alias("segment"))
                .agg(F.array_sort(F.collect_list(row)).alias("rows"))
                .select("conv_id", "segment", F.col("rows")[0]["at"].alias("first_at"), joined("code"), joined("role")))
    return RepairPlan(rows, store(_with_edits(store(segments, "conversation_segments")), "conversation_edits"))


def _with_edits(segments: DataFrame) -> DataFrame:
    ends = segments.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("segment").alias("begin"), F.max("segment").alias("last"))
    cut = ends.where("begin < last")                        # at most one conversation per border between segments
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    whole = segments.join(cut, same, "left_anti").mapInArrow(_edit_whole, f"{SEGMENT}, {EDITS}")
    parts = segments.join(cut, same).drop("_conv")

    behind = _along(parts.mapInArrow(_tolls, "conv_id bigint, segment bigint, tolls array<array<bigint>>"),
                    _prices_behind, "behind array<bigint>")
    routes = store(_meet(parts, behind).mapInArrow(_routes, f"{SEGMENT}, {EDITS}, entry int, leave int"), "segment_routes")
    exits = F.sort_array(F.collect_list(F.struct("entry", "leave")))["leave"]
    entered = _along(routes.groupBy("conv_id", "segment").agg(exits.alias("exits")), _entries, "entered int")
    return whole.unionByName(_meet(routes, entered).where("entry = entered").select(whole.columns))


def _meet(segments: DataFrame, facts: DataFrame) -> DataFrame:
    facts = facts.withColumnsRenamed({"conv_id": "_conv", "segment": "_segment"})
    return segments.join(facts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("segment") == F.col("_segment"))
                         ).drop("_conv", "_segment")


def _along(segments: DataFrame, carry: Callable[[list], list], result: str) -> DataFrame:
    """Pass a few numbers along each cut conversation: one small value per segment in, one out."""
    value = segments.columns[2]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("segment")
        return pd.DataFrame({"conv_id": group["conv_id"], "segment": group["segment"],
                             result.split()[0]: carry(group[value].tolist())})

    return segments.groupBy("conv_id").applyInPandas(run, f"conv_id bigint, segment bigint, {result}")


def _edit_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(_short_edits if len(codes) <= 64 else cheapest_edits)(codes)[:3]
                 for codes in batch.column("codes").to_pylist()]
        yield _extended(batch.select(SEGMENT_COLUMNS), zip(*found), ("audit", "speakers", "cost"))


def _extended(batch: pa.RecordBatch, values: Iterable, names: tuple[str, ...]) -> pa.RecordBatch:
    columns = [pa.array(v) for v in values] or [pa.nulls(0)] * len(names)
    return pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])


def _tolls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What it costs to cross a segment, by the state it is left in and entered in; for a last one, to end well.

    Two states' prices never differ by more than ``DETOUR``, so that leaving in
    another state than asked for, at that toll, never makes a way look too cheap.
    """
    aims = [tuple(0 if state == aim else DETOUR for state in range(4)) for aim in range(4)]
    for batch in batches:
        tolls = [[segment_prices(codes, END if last else aim, last)[0] for aim in ([END] if last else aims)]
                 for codes, last in _codes_and_last(batch)]
        yield _extended(batch.select(["conv_id", "segment"]), [tolls], ("tolls",))


def _codes_and_last(batch: pa.RecordBatch) -> Iterable[tuple[str, bool]]:
    segment, last = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("segment", "last"))
    return zip(batch.column("codes").to_pylist(), segment == last)


def _prices_behind(tolls: list) -> list:
    behind, out = None, []
    for toll in reversed(tolls):
        out.append(behind)
        behind = ([int(t) for t in toll[0]] if behind is None else
                  [min(int(toll[after][state]) + behind[after] for after in range(4)) for state in range(4)])
    return out[::-1]


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A segment's edits for each state it may be entered in."""
    for batch in batches:
        found = [cheapest_edits(codes, END if last else tuple(behind), last, state) + (state,)
                 for (codes, last), behind in zip(_codes_and_last(batch), batch.column("behind").to_pylist())
                 for state in range(4)]
        audit, speakers, cost, leave, entry = zip(*found) if found else [()] * 5
        rows = batch.select(SEGMENT_COLUMNS).take(pa.array(np.repeat(np.arange(len(batch)), 4)))
        yield _extended(rows, [audit, speakers, cost, pa.array(entry, pa.int32()), pa.array(leave, pa.int32())],
                        ("audit", "speakers", "cost", "entry", "leave"))


def _entries(exits: list) -> list:
    state, out = 0, []
    for leave in exits:
        out.append(state)
        state = int(leave[state])
    return out


def conversation_report(plan: RepairPlan) -> DataFrame:
    """Per conversation: missing turns, rows by fault, illegal successions of roles, and the edits with their cost."""
    turns = plan.rows.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))

    def count(pattern: str) -> Column:
        return F.regexp_count("codes", F.lit(pattern)).cast("bigint")

    # A succession is legal where a role is followed by one of those named.
    legal = F.regexp_count("roles", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    before = F.lag(F.substring("roles", -1, 1)).over(Window.partitionBy("conv_id").orderBy("segment"))
    joint = F.when(F.concat(before, F.substring("roles", 1, 1)).isin("su", "ua", "au"), 0).when(before.isNotNull(), 1)
    sums = plan.segments.select("conv_id", "segment", "audit", "cost", count("b").alias("blank"), count("d").alias(
        "duplicate"), count("[A-Z]").alias("truncated"), (F.length("roles") - 1 - legal + F.coalesce(joint, F.lit(0)))
        .cast("bigint").alias("illegal"))
    names = ("blank", "duplicate", "truncated", "illegal", "cost")
    faults = sums.groupBy(F.col("conv_id").alias("_conv")).agg(*[F.sum(c).alias(c) for c in names], F.array_join(
        F.array_sort(F.collect_list(F.struct("segment", "audit")))["audit"], "").alias("audit"))
    return turns.join(faults, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "gaps", *names, "audit")


def repaired_turns(turns: DataFrame, plan: RepairPlan) -> DataFrame:
    """The sound conversations: ``conv_id, place`` (their order), ``edit`` (K, R or I), ``turn, role, text``.

    ``turn`` is that of the row a turn was made from, NULL for inserted ones.
    """
    spoken = plan.segments.mapInArrow(_spoken, "conv_id bigint, place bigint, edit string, speaker string, at bigint")
    said = plan.rows.select("at", F.xxhash64("conv_id", "turn").alias("of"), "turn", "said")
    # A repeated row is spoken once, so one of its copies is enough.
    texts = turns.select(*_content(turns)).groupBy(F.xxhash64("conv_id", "turn").alias("of"), "said").agg(
        F.first("role").alias("role"), F.first("text").alias("text"))
    role = F.when(F.col("speaker") == "u", ROLES["u"]).otherwise(ROLES["a"])
    kept = spoken.where("at is not null").join(said, "at").join(texts, ["of", "said"]).select(
        "conv_id", "place", "edit", "turn", F.when(F.col("edit") == "K", F.col("role")).otherwise(role).alias("role"), "text")
    added = spoken.where("at is null").select("conv_id", "place", "edit", F.lit(None).cast("bigint").alias("turn"),
                                              role.alias("role"), F.lit("").alias("text"))
    return kept.unionByName(added)


def _spoken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversations; the cheapest edits never insert more than two in a row."""
    for batch in batches:
        audits = batch.column("audit").to_pylist()
        edits = np.frombuffer("".join(audits).encode(), "S1")
        added = np.frombuffer("".join(batch.column("speakers").to_pylist()).encode(), "S1")
        starts = np.cumsum([0, *map(len, audits)])
        of, edit = np.repeat(np.arange(len(audits)), np.diff(starts)), np.arange(len(edits))
        from_row = edits != b"I"
        rows = np.concatenate([[0], np.cumsum(from_row)])        # rows before each edit, in the whole batch
        at = batch.column("first_at").to_numpy()[of] + rows[:-1] - rows[starts[of]]
        latest = np.maximum(np.maximum.accumulate(np.where(from_row, edit, -1)), starts[of] - 1)
        place = 4 * at + np.where(from_row, 3, edit - latest - 1)
        stays = edits != b"D"
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(pa.array(of[stays])), pa.array(place[stays]), pa.array(edits[stays].astype("U1")),
             pa.array(added[stays].astype("U1")), pa.array(at[stays], mask=~from_row[stays])],
            ["conv_id", "place", "edit", "speaker", "at"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines.

    A digest can only be taken in order, so each conversation passes through one
    task, which holds no more of it than a batch.
    """
    lines = repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _digests, "conv_id bigint, sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for conv, line in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if digest is None or conv != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield _digest_rows(done)
    yield _digest_rows([(current, digest.hexdigest())] if digest is not None else [])


def _digest_rows(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in rows], pa.int64()),
                                       pa.array([d for _, d in rows], pa.string())], ["conv_id", "sha256"])
