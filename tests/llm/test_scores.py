import random

import pytest

from tidemark.llm.quality import fit_quality, score_quality
from tidemark.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

# Words and labels are made up for the tests.
INSULTS = ["blorg", "snarfish", "gnarfel"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    vocab = ["".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(vocab) for _ in range(rng.randrange(5, 200))]
        toxic, good = i % 5 == 0, i % 4 != 0
        if toxic:
            for _ in range(rng.randrange(1, 4)):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words) if good else " ".join(w + "%%%" for w in words), "x"))
        labels.append((i, int(good), int(toxic)))
    labels += [(5000, None, None), (5001, 1, 1)]
    return (spark.createDataFrame(rows, "doc_id bigint, text string, score string"),
            spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"), rows, labels)


def test_held_out_toxicity_and_spans(spark, corpus):
    docs, labels, rows, known = corpus
    model = fit_toxicity(docs, labels.where("doc_id % 3 <> 1"))
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    wrong = [i for i, _, toxic in known[:600] if i % 3 == 1 and (got[i].score >= 0.7) != bool(toxic)]
    assert len(wrong) <= 4
    for i, text, _ in rows:
        for s in got[i].spans:
            assert any(w in text[s.start:s.end] for w in INSULTS)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "ünd " * 30_000 + "blorg"), (3, "gnarfel é"), (None, "blorg")],
                                "doc_id bigint, text string")
    scores = {(r.doc_id, len(r.spans)): r.score for r in score_toxicity(odd, model).collect()}
    assert scores[1, 0] == scores[2, 0] < 0.5 < 0.7 <= scores[3, 1] and scores[None, 1] >= 0.7
    # Made-up rows that share an id, or have none, are judged by their own texts.
    more = odd.unionByName(spark.createDataFrame([(3, "fine"), (None, "fine")], odd.schema))
    kept = drop_toxic(more, model).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, "fine"), (1, ""), (2, ""), (3, "fine")]
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_quality(spark, corpus):
    docs, labels, _, known = corpus
    got = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels.where("doc_id % 5 <> 0"))).collect()}
    assert len(got) == 600 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.3) != bool(good) for i, good, _ in known[:600] if i % 5 == 0) <= 6


def test_models_without_labels(spark, corpus):
    docs, labels, _, _ = corpus
    none = labels.limit(0)
    assert {0 <= r.score <= 1 for r in score_quality(docs, fit_quality(docs, none)).collect()} == {True}
    assert {r.score < 0.7 for r in score_toxicity(docs, fit_toxicity(docs, none)).collect()} == {True}
