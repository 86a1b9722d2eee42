"""Connected components of graphs that do not fit on one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.scratch import store


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the links ``a[i] - b[i]``, as one link per node to its smallest one.

    Tasks that find many links inside a group of near copies pass on only
    these: as many as there are nodes, not as there are pairs.
    """
    if len(a) == 0:
        return a, b
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        for ends in (label[x], label[y], x, y):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    child = label != np.arange(len(nodes))
    return nodes[child], nodes[label[child]]


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step: neighbours move to the smallest one known."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    parent = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(parent, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(parent.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for links ``a, b``; the component is its smallest node.

    The smallest nodes themselves and nodes without links are not listed.
    Alternating star steps need a number of rounds that grows with the logarithm
    of the node count, also for long chains; each round is written to the shared
    folder.  Self-links, repeated links and either direction are fine.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct(), "links")
    seen = mark(now)
    while seen[0]:
        now = store(_round(now), "links")
        if (found := mark(now)) == seen:
            break
        seen = found
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
