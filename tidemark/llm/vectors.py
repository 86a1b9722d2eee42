"""Near-duplicate embeddings by sorted passes over random projections.

In each pass a vector's key is the string of its signs against random
hyperplanes, so close vectors share long beginnings.  Vectors are sorted by that
string and compared with the next few in the order; what one pass separates,
another brings together.  Verified pairs of all passes are united.  The more
vectors there are, the longer the beginning that neighbours in the order share, so
the number of passes follows from the number of vectors.

The windows find which vectors belong together, not how many partners each has:
that is then counted exactly inside each group.  In a large group, vectors within
half the greatest angle of its centre are all partners by the triangle
inequality, so their number is enough; only the others are compared, in blocks of
bounded size.
Equal vectors are merged first, so that one vector repeated over a third of the
table is a single row of every pass.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import components, spanning_stars
from tidemark.sources.scratch import store

#: Fewest passes, whatever the size of the table, and the share of close pairs that they are to find.
PASSES, RECALL = 16, 0.99
NEIGHBOURS, BITS = 32, 64
#: Rows of a group that are counted against each other at once.
BLOCK = 512
#: About as many vectors of a large group give its centre.
CENTRE_ROWS = 64
CHUNK_ROWS = 1 << 13


def passes_needed(vectors: int, threshold: float, neighbours: int = NEIGHBOURS, recall: float = RECALL) -> int:
    """Passes that find a pair at ``threshold`` among ``vectors`` others with probability ``recall``.

    Two vectors at an angle a have equal signs with probability 1 - a / pi.  If
    their strings part after s signs, no more than about vectors / 2 ** s others lie
    between them, so one pass finds them if s is at least log2(vectors / neighbours).
    This takes the hyperplanes to halve the vectors evenly.
    """
    shared = max(0.0, math.log2(max(vectors, 1) / max(neighbours, 1)))
    found = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** shared
    if found >= recall:
        return PASSES
    return max(PASSES, math.ceil(math.log1p(-recall) / math.log1p(-found))) if found > 0 else PASSES


def _tagged(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Each row with its vector's bytes and a digest of them; both NULL if it links with nothing."""
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = []
            for value in batch.column(1):
                row = None if value.values is None or value.values.null_count else value.values.to_numpy()
                fine = row is not None and len(row) and np.isfinite(row).all() and row.any()
                data.append(row.astype("<f8").tobytes() if fine else None)
            digest = [d and hashlib.blake2b(d, digest_size=16).digest() for d in data]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digest, pa.binary()), pa.array(data, pa.binary())],
                                             ["vec_id", "digest", "data"])

    return vectors.select(F.col(vec_id).cast("bigint"), F.col(embedding)).mapInArrow(
        tag, "vec_id bigint, digest binary, data binary")


def _unit(data: pa.Array) -> np.ndarray:
    """Unit vectors as rows; shorter ones are filled with zeros."""
    raw = data.to_pylist()
    size = max(map(len, raw), default=0) // 8
    out = np.zeros((len(raw), size))
    for i, d in enumerate(raw):
        row = np.frombuffer(d, "<f8")
        row = row / np.abs(row).max()
        out[i, :len(row)] = row / np.sqrt(row @ row)
    return out


def _in_runs(work: Callable, columns: int, whole_runs: bool, keep: int = 0) -> Callable:
    """Feed sorted batches to ``work`` in chunks that never part a run of equal first columns,
    or, with ``keep``, that begin with the last rows of the chunk before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush(over: bool) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            cut = rest = len(table)
            if not over and whole_runs:
                runs = np.stack([table.column(i).to_numpy() for i in range(columns)])
                changed = np.flatnonzero((runs[:, 1:] != runs[:, :-1]).any(0))
                cut = rest = int(changed[-1]) + 1 if len(changed) else 0
            elif not over:
                rest = max(0, cut - keep)
            held.extend(table.slice(rest).to_batches())
            return work(table.slice(0, cut).combine_chunks())

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK_ROWS + keep:
                yield flush(False)
        if held:
            yield flush(True)

    return run


def _window_links(groups: DataFrame, threshold: float, passes: int, neighbours: int, seed: int) -> DataFrame:
    """Spanning links of the verified pairs that are neighbours in some pass."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            unit = _unit(batch.column(1))
            for p in range(passes):
                planes = np.random.default_rng([seed, p]).standard_normal((unit.shape[1], BITS))
                bits = np.packbits(unit @ planes > 0, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), p, np.int32)), pa.array([b.tobytes() for b in bits], pa.binary()),
                     *batch.columns], ["pass", "signs", "node", "data"])

    def compare(table: pa.Table) -> pa.RecordBatch:
        unit, number = _unit(table["data"].combine_chunks()), table["pass"].to_numpy()
        size = np.array([len(d) for d in table["data"].to_pylist()])
        node, a, b = table["node"].to_numpy(), [], []
        for step in range(1, min(neighbours, len(node) - 1) + 1):
            close = np.flatnonzero((np.einsum("ij,ij->i", unit[:-step], unit[step:]) >= threshold)
                                   & (number[:-step] == number[step:]) & (size[:-step] == size[step:]))
            a.append(node[close])
            b.append(node[close + step])
        x, y = spanning_stars(np.concatenate(a), np.concatenate(b)) if a else (node[:0], node[:0])
        return pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["a", "b"])

    keyed = groups.select("node", "data").mapInArrow(project, "pass int, signs binary, node bigint, data binary")
    order = ["pass", "signs", "node"]
    return (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_in_runs(compare, 1, False, keep=neighbours), "a bigint, b bigint"))


def _with_core(members: DataFrame, threshold: float) -> DataFrame:
    """``members`` with ``core``: true for vectors of large groups that are sure to be partners of each other."""
    half = np.cos(np.arccos(threshold) / 2) + 1e-9          # more than rounding can cost

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [_unit(some.values).mean(0).astype("<f8").tobytes() for some in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(means, pa.binary())], ["component", "centre"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            core, known = np.zeros(len(batch), bool), np.flatnonzero(batch.column(4).is_valid())
            if len(known):
                unit, centres = (_unit(batch.column(i).take(pa.array(known))) for i in (3, 4))
                core[known] = np.einsum("ij,ij->i", unit, centres) >= half
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(core)],
                                             ["component", "node", "copies", "data", "core"])

    large = members.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
    some = (members.join(large, "component")
            .where(F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / CENTRE_ROWS)) == 0)
            .groupBy("component").agg(F.collect_list("data").alias("some")))
    centres = store(some.mapInArrow(centre, "component bigint, centre binary"), "group_centres")
    return members.join(centres, "component", "left").select("component", "node", "copies", "data", "centre").mapInArrow(
        mark, "component bigint, node bigint, copies bigint, data binary, core boolean")


def _partner_counts(members: DataFrame, threshold: float) -> DataFrame:
    """``node, links``: partners of each vector inside its group, copies counted.

    Vectors outside the core are cut into blocks, and so is the core; every two
    blocks that are not both of the core meet in a run of their own, so the rows
    handled at once stay bounded.
    """
    def count(table: pa.Table) -> pa.RecordBatch:
        group, low, high, block, node, copies = (table[i].to_numpy() for i in range(6))
        raw = table["data"].combine_chunks()
        unit, size = _unit(raw), np.array([len(d) for d in raw.to_pylist()])
        n = len(node)
        new = np.flatnonzero(np.r_[True, (np.diff(group) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)])
        after = np.repeat(np.r_[new[1:], n], np.diff(np.r_[new, n]))
        links, step, here = np.zeros(n, np.int64), 1, np.flatnonzero(np.arange(n) + 1 < after)
        while len(here):
            there = here + step
            met = ((low[here] == high[here]) | (block[here] != block[there])) & (size[here] == size[there])
            i, j = here[met], there[met]
            close = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
            i, j = i[close], j[close]
            links[i] += copies[j]
            links[j] += copies[i]
            step += 1
            here = here[here + step < after[here]]
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(links)], ["node", "links"])

    marked = store(_with_core(members, threshold), "group_members")
    outer, core = F.count_if(~F.col("core")), F.count_if("core")
    groups = marked.groupBy("component").agg(
        F.ceil(outer / BLOCK).cast("int").alias("outer"), F.ceil(core / BLOCK).cast("int").alias("inner"),
        F.sum(F.when(F.col("core"), F.col("copies")).otherwise(0)).alias("core_copies"))
    placed = marked.join(groups, "component")
    sure = placed.where("core").select("node", (F.col("core_copies") - F.col("copies")).alias("links"))
    block = F.pmod(F.xxhash64("node"), F.greatest(F.lit(1), F.when(F.col("core"), F.col("inner")).otherwise(F.col("outer"))))
    last = F.when(F.col("core"), F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    runs = (placed.withColumn("block", (block + F.when(F.col("core"), F.col("outer")).otherwise(0)).cast("int"))
            .withColumn("other", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
            .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "node", "copies", "data"))
    order = ["component", "low", "high"]
    return (runs.repartition(*order).sortWithinPartitions(*order)
            .mapInArrow(_in_runs(count, 3, True), "node bigint, links bigint").unionByName(sure)
            .groupBy("node").agg(F.sum("links").alias("links")))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, passes: int | None = None,
                           neighbours: int = NEIGHBOURS, seed: int = 11, vec_id: str = "vec_id",
                           embedding: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors``.

    Vectors link at a cosine of ``threshold`` or more, in double precision.
    Vectors that are NULL, empty, zero or hold NULL or non-finite numbers link
    with nothing, and so do vectors of different lengths.  Without ``passes`` there
    are as many as find a pair at the threshold with probability ``RECALL``; more
    ``passes`` or ``neighbours`` raise that share.  No pair below the threshold is
    ever linked.
    """
    tagged = store(_tagged(vectors, vec_id, embedding), "vectors")
    groups = store(tagged.where("digest is not null").groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.any_value("data").alias("data"))
        .where("node is not null"), "distinct_vectors")
    if passes is None:
        passes = passes_needed(groups.count(), threshold, neighbours)
    found = store(components(_window_links(groups, threshold, passes, neighbours, seed)), "vector_groups")
    named = found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
    members = groups.join(named, "node")
    counts = _partner_counts(members, threshold)
    result = store(groups.select("digest", "node", "copies").join(found, "node", "left").join(counts, "node", "left")
                   .select("digest", F.coalesce("component", "node").alias("component_id"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector_links")
    return tagged.select("vec_id", "digest").join(result, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
