"""All stages of the corpus pipeline on a small corpus with known survivors."""

import random

import corpus_pipeline


def test_known_documents_survive(spark, tmp_path):
    # Words, insults and labels are made up for the test.
    rng = random.Random(9)
    vocab = ["".join(rng.choice("aeiobcdlmnrst") for _ in range(rng.randrange(3, 9))) for _ in range(900)]
    text = lambda n: " ".join(rng.choice(vocab) for _ in range(n))
    item, docs, labels = text(40), [], []
    for i in range(400):
        toxic = i % 8 == 0
        docs.append((i, text(120) + (" blorgish snarfle " if toxic else " ") + text(20), "en", f"s{i % 3}"))
        labels.append((i, 1, int(toxic)))
    docs += [(1000 + i, docs[1][1], "en", "s1") for i in range(30)]                     # copies of document 1
    docs += [(2000 + i, text(30) + " " + item + " " + text(30), "en", "s2") for i in range(5)]
    for name, rows, schema in (("documents", docs, "doc_id bigint, text string, lang string, source string"),
                               ("labels", labels, "doc_id bigint, quality int, toxic int"),
                               ("benchmark", [(1, item)], "item_id bigint, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), spark.read.parquet(f"{tmp_path}/documents.parquet")
    clean = {i for i in range(400) if i % 8}
    for name, want in (("toxicity", {i for i, *_ in docs if i % 8 or i >= 400}), ("near-duplicates", None),
                       ("benchmark decontamination", clean)):
        columns, kept = kept.columns, stages[name](spark, kept, str(tmp_path)).checkpoint()
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert kept.columns == columns and (want is None or ids == want), name
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} <= clean and len({r.doc_id for r in out}) > 150
    sizes = [sum(r.shard == s for r in out) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1
