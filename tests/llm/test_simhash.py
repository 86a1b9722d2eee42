import random
import re

import xxhash

from tidemark.llm.graph import components
from tidemark.llm.simhash import close_fingerprints, drop_near_duplicates, fingerprints, near_duplicates


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and root(a) != root(b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {n: root(n) for n in nodes}


ODD_TEXTS = [None, "", "  \n\t", "one", "One  two", "a b c d", "a b c d e", "ÀB Àb àb x", "x" * 5000,
             "word " * 20000, "a\x0bb\x0cc\rd e f", "\x00 \x1f a b", "日本 語 の 文 章 です"]


def test_fingerprints_match_plain_python(spark):
    rows = list(enumerate(ODD_TEXTS))
    got = {r.doc_id: r.fp % 2**64 for r in
           fingerprints(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {i: plain_fingerprint(t) for i, t in rows}


def test_links_lose_no_pair_within_the_distance(spark):
    rng = random.Random(5)
    fps = {0, 2**64 - 1}
    for _ in range(60):
        x = rng.getrandbits(64)
        fps.add(x)
        for _ in range(rng.randrange(5)):
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                x ^= 1 << bit
            fps.add(x)
    fps = dict(enumerate(sorted(fps)))
    rows = [(fp - 2**64 if fp >> 63 else fp, node) for node, fp in fps.items()]
    links = close_fingerprints(spark.createDataFrame(rows, "fp bigint, node bigint"))
    got = {n: n for n in fps} | {r.node: r.component for r in components(links).collect()}
    assert got == plain_components(fps, lambda a, b: (fps[a] ^ fps[b]).bit_count() <= 4)


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(7, 7), (8, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 301)} | {1000 + i: 1000 for i in range(1, 200)}


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long, "x"), (3, long + " tail", "y"), (9, "something else entirely here now", None),
            (9, "something else entirely here now", None), (None, "no id at all in this row", "z"),
            (11, None, "a"), (12, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fp string")
    assert sorted(r.doc_id or 0 for r in drop_near_duplicates(docs).collect()) == [0, 3, 9, 11]
    assert drop_near_duplicates(docs).columns == docs.columns
    groups = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert groups == {(5, 3), (3, 3), (9, 9), (None, None), (11, 11), (12, 11)}
    assert near_duplicates(docs.limit(0)).count() == 0
