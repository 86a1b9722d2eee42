import random

import numpy as np
import pytest

from tidemark.llm.language import LETTERS, PAD, SIZES, _gram_runs, _hashed, codewords, fit_languages, identify_languages

# Languages made up for the tests: words of different letters.
ALPHABETS = {"aa": "abcdeio", "bb": "aeiklmn", "cc": "oubrsté", "dd": "iuyzwxß", "ee": "aoфжклм", "ff": "eipqrst"}


def speak(rng, lang, words):
    return " ".join("".join(rng.choice(ALPHABETS[lang]) for _ in range(rng.randrange(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    rows = [(i, speak(rng, lang, rng.randrange(3, 120)), lang)
            for i in range(900) for lang in [list(ALPHABETS)[i % 6]]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


@pytest.mark.parametrize("languages", [6, 3])
def test_held_out_languages(corpus, languages):
    docs = corpus.where(corpus.lang.isin(list(ALPHABETS)[:languages]))
    model = fit_languages(docs.where("doc_id % 5 <> 0"))
    got = identify_languages(docs.where("doc_id % 5 = 0"), model).collect()
    assert sum(r.lang_pred == r.lang for r in got) >= 0.97 * len(got) > 0
    assert all(0 <= r.score <= 1 and r.ambiguous == (r.score < 0.9) for r in got)


def test_odd_texts_and_columns(spark, corpus):
    model = fit_languages(corpus)
    rng = random.Random(4)
    both = speak(rng, "aa", 12) + " " + speak(rng, "dd", 12)
    rows = [(None, None, 1), (1, "", 1), (1, "12 :-) ٣", 1), (2, speak(rng, "dd", 100_000), 1), (2, both, 1)]
    got = identify_languages(spark.createDataFrame(rows, "doc_id bigint, text string, score int"), model)
    assert got.columns == ["doc_id", "text", "score", "lang_pred", "ambiguous"]
    found = {r.text: r for r in got.collect()}
    assert [(found[t].lang_pred, found[t].score) for t in (None, "", "12 :-) ٣")] == [("und", 0.0)] * 3
    assert found[rows[3][1]].lang_pred == "dd" and found[both].lang_pred in ("aa", "dd")
    assert identify_languages(corpus.limit(0), model).count() == 0


def test_nothing_or_one_language_learnt(corpus):
    none = fit_languages(corpus.limit(0))
    assert {r.lang_pred for r in identify_languages(corpus.limit(20), none).collect()} == {"und"}
    one = fit_languages(corpus.where("lang = 'aa'"))
    assert {(r.lang_pred, r.score) for r in identify_languages(corpus.limit(20), one).collect()} == {("aa", 1.0)}


def test_codewords_survive_wrong_bits():
    for n in (3, 4, 5, 6, 20, 100):
        code = codewords(n)
        apart = min((code[i] != code[j]).sum() for i in range(n) for j in range(i))
        assert apart >= (2 if n == 3 else 4) and not (np.abs(code.sum(0)) == n).any()


def test_opinions_equal_a_sum_over_each_texts_grams(corpus):
    import pyarrow as pa
    model = fit_languages(corpus)
    texts = ["abc  deio!", "", None, "x", "éé, zwx", "a" * 300_000]
    got = model.opinions(pa.array(texts))
    for text, row in zip(texts[:5], got):
        letters = bytes(LETTERS[list((text or "").encode())].tolist()).decode("latin-1")
        while "  " in letters:
            letters = letters.replace("  ", " ")
        data = (" " * PAD + letters + " " * PAD).encode("latin-1")
        want = sum(model.evidence[_hashed(np.frombuffer(data[i:i + size], np.uint8).astype(np.uint32), size)[0]]
                   for size in SIZES for i in range(PAD + len(letters)))
        assert np.allclose(row, want / len(SIZES), atol=1e-3)
    assert [first for first, _, _ in _gram_runs(pa.array(texts))] == [0, 5]
