"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier over
hashed letter n-grams decides whether a text belongs to the languages with a 1
or to those with a 0 there, and the text is given the language whose codeword
fits all these opinions best.  A few wrong bits are outvoted by the others.

Fitting reads all labelled texts whole: one pass counts n-grams by language,
and a second one measures how far each classifier can be trusted with each
language, which sets its weight when codewords are compared.  What reaches the
driver is one row of counts per language, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import unused
from tidemark.llm.words import LOWER, RUN_BYTES, text_buffer

#: n-grams of these many bytes; everything but letters counts as white space.
SIZES = (2, 3, 4)
PAD = max(SIZES) - 1
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
#: How many n-grams of the whole corpus's mixture are added to each language's own.
PRIOR_GRAMS = 2000.0
#: Languages up to this number get every possible bit; more get ``BITS_PER_DOUBLING`` for each doubling.
EXHAUSTIVE = 5
BITS_PER_DOUBLING = 10

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
LETTERS = _LETTERS[LOWER]


@dataclass
class LanguageModel:
    """``codes`` (languages x bits, +1 or -1), each bit's n-gram ``evidence``, and ``trust`` in each bit by language."""

    languages: list[str]
    codes: np.ndarray
    evidence: np.ndarray
    trust: np.ndarray

    def opinions(self, texts: pa.Array) -> np.ndarray:
        """Log odds of a 1 for every text and bit."""
        out = np.zeros((len(texts), self.codes.shape[1]))
        for first, starts, grams in _gram_runs(texts):
            for hashed in grams:
                if len(starts) > 1:
                    out[first:first + len(starts)] += np.add.reduceat(self.evidence[hashed], starts, axis=0)
                else:        # a long text is summed piece by piece, so that memory stays bounded
                    out[first] += sum(self.evidence[hashed[i:i + RUN_BYTES]].sum(0, dtype=np.float64)
                                      for i in range(0, len(hashed), RUN_BYTES))
        return out / len(SIZES)

    def probabilities(self, opinions: np.ndarray) -> np.ndarray:
        """How well each language's codeword fits, as shares of one."""
        loss = np.stack([np.logaddexp(0, -opinions * code) @ trust for code, trust in zip(self.codes, self.trust)], 1)
        fit = np.exp(loss.min(1, keepdims=True) - loss)
        return fit / fit.sum(1, keepdims=True)


def _gram_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """First text, start of each text and hashed n-grams (per size) of runs of about ``RUN_BYTES``.

    White space before each text keeps its n-grams apart from its neighbours'.
    """
    raw, at = text_buffer(texts)
    n, i = len(at) - 1, 0
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(at, at[i] + RUN_BYTES, side="right")) - 1))
        letters = LETTERS[raw[at[i]:at[j]]]
        used = letters != 32
        used[1:] |= used[:-1]                              # one blank stands for any run of them
        lengths = np.diff(np.concatenate([[0], np.cumsum(used)])[at[i:j + 1] - at[i]])
        letters = letters[used]
        starts = np.concatenate([[0], np.cumsum(lengths + PAD)])
        data = np.full(starts[-1] + PAD, 32, np.uint32)
        data[np.arange(len(letters)) + np.repeat(np.arange(1, j - i + 1) * PAD, lengths)] = letters
        yield i, starts[:-1], [_hashed(data, size)[:starts[-1]] for size in SIZES]
        i = j


def _hashed(data: np.ndarray, size: int) -> np.ndarray:
    gram = data.copy()
    for k in range(1, size):
        gram[:-k] |= data[k:] << np.uint32(8 * k)
    with np.errstate(over="ignore"):
        gram = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * size)
    return (gram >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """Codewords (+1 or -1) that differ in as many bits as possible.

    Up to ``EXHAUSTIVE`` languages, every way to split them in two is a bit.
    Beyond, the best of 200 seeded random codes is taken.
    """
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= EXHAUSTIVE:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    rng, best, widest = np.random.default_rng(seed), None, -1.0
    bits = int(np.ceil(BITS_PER_DOUBLING * np.log2(languages)))
    for _ in range(200):
        code = np.where(rng.random((languages, bits)) < 0.5, 1.0, -1.0)
        if (np.abs(code.sum(0)) == languages).any():     # a bit that separates nothing
            continue
        agree = code @ code.T - 2 * bits * np.eye(languages)
        if bits - agree.max() > widest:
            best, widest = code, bits - agree.max()
    return best


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row with a language; NULL texts teach nothing, rows without a language are left out."""
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).where(
        "lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for name in set(names):
                total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                for _, _, grams in _gram_runs(batch.column(1).filter(pa.array(names == name))):
                    for hashed in grams:
                        total += np.bincount(hashed, minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()),
                                              pa.array(total[used], pa.int64())], ["lang", "gram", "n"])

    # At most BUCKETS rows per language, however many texts there are.
    rows = known.mapInArrow(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    index = {name: i for i, name in enumerate(languages)}
    counts = np.zeros((len(languages), BUCKETS))
    counts[[index[name] for name in rows["lang"].to_pylist()], rows["gram"].to_numpy()] = rows["n"].to_numpy()
    blank = [_hashed(np.full(size, 32, np.uint32), size)[0] for size in SIZES]
    counts[:, blank] = 0                                   # white space speaks for no language
    mixture = (counts.sum(0) + 0.1) / (counts.sum() + 0.1 * BUCKETS)
    shares = (counts + PRIOR_GRAMS * mixture) / (counts.sum(1, keepdims=True) + PRIOR_GRAMS)

    codes = codewords(len(languages))
    evidence = np.zeros((BUCKETS, codes.shape[1]), np.float32)
    for bit, column in enumerate(codes.T):
        evidence[:, bit] = np.log(shares[column > 0].mean(0)) - np.log(shares[column < 0].mean(0))
    evidence[blank] = 0
    model = LanguageModel(languages, codes, evidence, np.ones_like(codes))
    if codes.shape[1]:
        model.trust = _trust(known, model)
    return model


def _trust(known: DataFrame, model: LanguageModel) -> np.ndarray:
    """The share of each language's texts for which a bit is told rightly, scaled to a mean of one per language."""
    shared = known.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        index = {name: i for i, name in enumerate(fitted.languages)}
        right, n = np.zeros_like(fitted.codes), np.zeros(len(index), np.int64)
        for batch in batches:
            of = np.array([index[name] for name in batch.column(0).to_pylist()], np.int64)
            np.add.at(right, of, fitted.opinions(batch.column(1)) * fitted.codes[of] > 0)
            n += np.bincount(of, minlength=len(index))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n)), pa.int32()), pa.array(n),
                                          pa.array(right.tolist(), pa.list_(pa.float64()))], ["lang", "n", "right"])

    bits = range(model.codes.shape[1])
    rows = known.mapInArrow(judge, "lang int, n bigint, right array<double>").groupBy("lang").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("right", F.lit(b))) for b in bits]).alias("right")).collect()
    trust = np.ones_like(model.codes)
    for row in rows:
        trust[row.lang] = (np.array(row.right) + 1) / (row.n + 2)
    return trust / trust.mean(1, keepdims=True)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", sure: float = 0.9) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share of the fit) and ``ambiguous`` (a score below ``sure``).

    Texts that are NULL or hold no letter are ``und``, with score 0, as is every
    text when no language was learnt.  Rows and other columns stay as they are;
    columns already called like the three new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def decode(texts: pa.Array) -> pa.Array:
        fitted = shared.value
        fit = fitted.probabilities(fitted.opinions(texts))
        return pa.StructArray.from_arrays([pa.array(fitted.languages).take(pa.array(fit.argmax(1))),
                                           pa.array(fit.max(1))], ["lang", "score"])

    found = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if model.languages:
        found = F.when(F.col(text).rlike(r"\p{L}"), decode(F.col(text))).otherwise(found)
    name = unused(docs, "found")
    return docs.withColumn(name, found).withColumns({
        "lang_pred": F.col(f"{name}.lang"), "score": F.col(f"{name}.score"),
        "ambiguous": F.col(f"{name}.score") < sure}).drop(name)
