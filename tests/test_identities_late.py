"""Groups of linked ids, and sales set aside as late."""

import random
from datetime import timedelta

import pytest
from tidemark.operators.identities import linked_groups


def test_linked_groups_of_chains_stars_and_single_ids(spark):
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    chain, star, lone = ids[:120], ids[120:280], ids[280:]
    rows = [(a, f"c{n}") for n, pair in enumerate(zip(chain, chain[1:])) for a in pair]
    rows += [(a, "hub") for a in star] + [(a, None) for a in lone] + [(None, "hub"), (None, "c1"), (star[0], "hub")]
    got = {r.id: (r.group, r.size) for r in linked_groups(spark.createDataFrame(rows, "id long, clue string")).collect()}
    want = {a: (min(group), len(group)) for group in (chain, star, *([a] for a in lone)) for a in group}
    assert got == want
    assert linked_groups(spark.createDataFrame([], "id long, clue string")).count() == 0
