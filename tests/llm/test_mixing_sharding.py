import math
from collections import Counter

from tidemark.llm.mixing import mix_sources, repetition_rates, tempered_weights
from tidemark.llm.sharding import interleaved_shards


def documents(spark):
    rows = [(i, f"text number {i:05d}", "big" if i % 3 else ("small" if i % 30 else None)) for i in range(6000)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def test_counts_are_poisson_at_the_target_rates(spark):
    docs = documents(spark)
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("unknown", 5.0)], "source string, weight double")
    rates = {r.source: r.rate for r in repetition_rates(docs, weights).collect()}
    assert abs(rates["big"] * 4000 - 1500) < 1e-6 and abs(rates["small"] * 1800 - 4500) < 1e-6 and rates[None] == 0
    mixed = mix_sources(docs, weights).collect()
    per_doc = Counter((r.source, r.doc_id) for r in mixed)
    assert all(sorted(r.copy for r in mixed if r.doc_id == d) == list(range(n)) for (_, d), n in list(per_doc.items())[:20])
    for source, n in (("big", 4000), ("small", 1800)):
        seen, rate = Counter(c for (s, _), c in per_doc.items() if s == source), rates[source]
        seen[0] = n - sum(seen.values())
        for k in range(7):
            p = math.exp(-rate) * rate ** k / math.factorial(k)
            assert abs(seen[k] - n * p) < 5 * math.sqrt(n * p) + 3
    order = [r.doc_id for r in mixed]
    assert order != sorted(order)
    again = Counter((r.source, r.doc_id) for r in mix_sources(docs.repartition(5), weights).collect())
    assert again == per_doc


def test_mixing_odd_tables(spark):
    odd = spark.createDataFrame([(1, None, "a", 5), (1, None, "a", 5), (None, "x", None, 6), (2, "", "b", 7)],
                                "doc_id bigint, text string, source string, copy int")
    out = mix_sources(odd, tempered_weights(odd), epochs=400.0)
    assert out.columns == odd.columns and {r.source for r in out.collect()} == {"a", "b", None}
    assert mix_sources(odd.limit(0), tempered_weights(odd)).count() == 0


def test_columns_of_any_name_survive(spark):
    names = ["doc_id", "text", "source", "_key", "_count", "_order", "_uniform", "_cumulative", "_for", "_row", "row", "n"]
    docs = spark.createDataFrame([(i, f"t{i}", "a", *range(i, i + 9)) for i in range(9)],
                                 ", ".join(f"{c} {'string' if c in ('text', 'source') else 'bigint'}" for c in names))
    rows = sorted(map(tuple, docs.collect()))
    mixed = mix_sources(docs, tempered_weights(docs), epochs=60.0)
    assert mixed.columns == [*names, "copy"] and sorted(set(r[:-1] for r in map(tuple, mixed.collect()))) == rows
    placed = interleaved_shards(docs, shards=2)
    assert placed.columns == [*names, "shard", "slot"] and sorted(r[:-2] for r in map(tuple, placed.collect())) == rows


def test_copies_of_a_document_are_spread(spark):
    docs = spark.createDataFrame([(i // 4, "same", "a") for i in range(1200)], "doc_id bigint, text string, source string")
    shards = {}
    for r in interleaved_shards(docs, shards=24).collect():
        shards.setdefault(r.doc_id, set()).add(r.shard)
    assert sum(len(s) for s in shards.values()) / len(shards) > 3.5      # 3.8 expected


def test_every_shard_matches_the_mixture(spark):
    docs = documents(spark)
    docs = docs.union(docs.where("doc_id < 50")).withColumnRenamed("text", "slot")
    rows = interleaved_shards(docs, shards=7).collect()
    assert len(rows) == 6050
    by_shard = Counter(r.shard for r in rows)
    assert set(by_shard) == set(range(7)) and max(by_shard.values()) - min(by_shard.values()) <= 1
    for shard, n in by_shard.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for source in ("big", "small", None):
        counts = Counter(r.shard for r in rows if r.source == source)
        assert max(counts.values()) - min(counts.values()) <= 2
    same = interleaved_shards(docs.where("doc_id < 50").selectExpr("1 as doc_id", "'copy' as text", "source"), shards=7)
    assert len({(r.shard, r.slot) for r in same.collect()}) == 100
    few = interleaved_shards(docs.limit(3), shards=7).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}
    assert interleaved_shards(docs.limit(0), shards=7).count() == 0
