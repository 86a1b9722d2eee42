"""Groups of records that share clues, directly or over others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.scratch import store


def linked_groups(clues: DataFrame) -> DataFrame:
    """``id, group, size`` for rows ``id, clue``: ids that share a clue are linked, over any number of steps.

    ``group`` is the smallest id of the group and ``size`` its number of ids.
    Rows with a NULL id are ignored; an id whose clues are all NULL is a group
    of its own.

    Ids start with themselves as label.  In each round a label is renamed to the
    least label that it shares a clue with, in an order that is hashed anew per
    round.  About half of the labels that still share clues vanish each time,
    also in long chains.  Clues with one label left are done, so later rounds
    read ever less.  A clue that many ids share costs a row per id, never a pair.
    """
    named = clues.where("id is not null")
    labels = named.select("id", F.col("id").alias("label")).distinct()
    left = named.where("clue is not null").select(F.col("id").alias("label"), "clue").distinct()
    turn = 0
    while True:
        order = F.struct(F.xxhash64("label", F.lit(turn)).alias("place"), F.col("label").alias("to"))
        least = (left.groupBy("clue").agg(F.min(order).alias("least"), (F.min("label") < F.max("label")).alias("shared"))
                 .where("shared").select("clue", "least"))
        shared = store(left.join(least, "clue"), "shared_clues")
        if shared.isEmpty():
            break
        renamed = store(shared.groupBy("label").agg(F.min("least").alias("least")).select("label", "least.to"), "renamed")
        labels = store(labels.join(renamed, "label", "left").select("id", F.coalesce("to", "label").alias("label")), "labels")
        left = shared.join(renamed, "label").select(F.col("to").alias("label"), "clue").distinct()
        turn += 1
    groups = labels.groupBy("label").agg(F.min("id").alias("group"), F.count(F.lit(1)).alias("size"))
    return labels.join(groups, "label").select("id", "group", "size")
