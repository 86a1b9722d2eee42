import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import ranked_search
from tidemark.llm.ranked_search import best_documents, read_in_step

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, queries, k):
    terms = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    terms = [(i, c) for i, c in terms if c]
    n_docs, n_words = len(terms), sum(sum(c.values()) for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    wanted = defaultdict(set)
    for item, text in queries:
        wanted[item] |= set(TERM.findall((text or "").translate(LOWER)))
    out = []
    for item, query in wanted.items():
        scores = []
        for doc, c in terms:
            m = 50 + 50 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in query if t in c)
            if score > 0:
                scores.append((-score, doc is not None, doc or 0, doc))
        out += [(item, r + 1, doc, -s) for r, (s, _, _, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("several_blocks", [False, True])
def test_equals_brute_force(spark, monkeypatch, several_blocks):
    rng = random.Random(5)
    vocab = ["the", "of"] * 40 + [f"w{i}é" for i in range(300)]
    docs = [(i, " ".join(rng.choice(vocab) for _ in range(rng.randrange(0, 60)))) for i in range(500)]
    docs += [(i + 500, docs[7][1]) for i in range(40)]                    # many equal scores
    docs += [(None, "The w1é!"), (3, "w1é-w2é"), (3, "w1é-w2é"), (900, None), (901, "..."), (902, "The, " * 50_000)]
    queries = [(i, " ".join(rng.choice(vocab) for _ in range(rng.randrange(1, 30)))) for i in range(12)]
    queries += [(20, None), (21, ""), (22, "nowhere"), (None, "w1é"), (0, "w5é W6é"), (23, docs[7][1])]
    if several_blocks:
        monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 60)
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, score int").repartition(3)
    got = best_documents(frame, spark.createDataFrame(queries, "item_id bigint, text string"), k=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, queries, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, item_id bigint, text string")
    one = spark.createDataFrame([(1, 1, "word")], none.schema)
    assert [best_documents(d, q).count() for d, q in ((none, one), (one, none), (none, none))] == [0, 0, 0]


def test_reading_stops_early_and_exactly(monkeypatch):
    rng = np.random.default_rng(2)
    lists, total = [], np.zeros(5000, np.int64)
    for _ in range(6):
        docs = rng.permutation(5000)[:rng.integers(1, 5000)].astype(np.int32)
        impacts = np.sort(rng.zipf(1.5, len(docs)).clip(1, 10**9))[::-1].astype(np.int64)
        total[docs] += impacts
        lists.append((docs, impacts))
    found, scores = read_in_step(lists, 5000, 20, first_read=4)
    border = np.sort(total)[-20]
    assert set(np.flatnonzero(total >= border)) == set(found.tolist()) and (scores == total[found]).all()
    monkeypatch.setattr(ranked_search, "MARKS", 6 * 700)
    parts = [(begin, *read_in_step(part, size, 20)) for begin, size, part in ranked_search._slices(lists, 5000)]
    best = {int(begin + d): int(s) for begin, docs, sums in parts for d, s in zip(docs, sums) if s >= border}
    assert len(parts) == 8 and best == dict(zip(found.tolist(), scores.tolist()))
