"""Toxic spans by a linear-chain conditional random field.

Labels exist for documents, the field needs labelled tokens.  The words and
word beginnings that explain the toxic documents, and hardly occur in clean
ones, label the tokens of a bounded sample; the field is trained on those tags.
It has two states.  Forward-backward marginals give each word its probability
of being toxic; the sum over the tagged words of the whole text is calibrated to the document's
score, and words above one half form the offending spans.

Forward-backward runs over whole texts.  They are laid out in chains of
``CHAIN`` words that are worked off side by side, one numpy step per place in
the chain, each with what reaches it from the chains before and behind it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labelled import fit_logistic, labelled_texts, logistic
from tidemark.llm.words import ALPHANUMERIC, Words, split_words, word_hashes

CHAIN = 64
#: Word beginnings of these lengths in bytes are features beside the whole word.
STEMS = (4, 5, 6, 7, 8)
#: A feature is a candidate if it is in this many toxic documents, and this many times likelier there.
MIN_DOCS, MIN_LIFT = 3, 12.0


@dataclass
class ToxicityModel:
    features: np.ndarray      #: sorted hashes
    weights: np.ndarray       #: of each feature, for the toxic state
    bias: float
    moves: np.ndarray         #: 2 x 2, from state to state
    fit: tuple[float, float, float, float] = (0.0, 1.0, 0.0, 0.0)

    def evidence(self, words: Words) -> np.ndarray:
        """Log-odds that each word alone gives for the toxic state."""
        out = np.full(len(words.start), self.bias)
        for hashes in word_features(words):
            at, found = self.lookup(hashes)
            out[found] += self.weights[at]
        return out

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``features`` and in ``hashes`` of the known ones."""
        if len(self.features) == 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        sieve = np.zeros(1 << 16, bool)
        sieve[self.features & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(sieve[hashes & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.features, hashes[maybe]), len(self.features) - 1)
        known = self.features[at] == hashes[maybe]
        return at[known], maybe[known]


def word_features(words: Words) -> Iterator[np.ndarray]:
    """Hashes of the whole words, then of their beginnings; a word no longer than a stem repeats no feature."""
    yield word_hashes(words)
    for size in STEMS:
        longer = words.lengths() > size
        cut = Words(words.data, words.start, np.where(longer, words.start + size, words.end), words.bounds, 0)
        yield np.where(longer, word_hashes(cut) + np.uint64(size), np.uint64(0))


def chains(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's cell in a (place in chain, chain) grid, and each text's first chain and number of chains."""
    count = np.diff(words.bounds)
    per_text = -(-count // CHAIN)
    first = np.cumsum(per_text) - per_text
    place = np.arange(len(words.start)) - np.repeat(words.bounds[:-1], count)
    return place % CHAIN * int(per_text.sum()) + np.repeat(first, count) + place // CHAIN, first, per_text


def marginals(evidence: np.ndarray, words: Words, moves: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """P(toxic) of each word given its whole text; adds the expected moves between states to ``pairs`` if given.

    What a chain does to the message that enters it is a 2 x 2 matrix.  With
    these, messages pass from chain to chain, and then within all chains at once.
    """
    if len(evidence) == 0:
        return np.zeros(0)
    cells, first, per_text = chains(words)
    total = int(per_text.sum())
    odds, used = np.ones(CHAIN * total), np.zeros(CHAIN * total, bool)
    odds[cells], used[cells] = np.exp(np.clip(evidence, -30, 30)), True
    odds, used = odds.reshape(CHAIN, total), used.reshape(CHAIN, total)
    go = np.exp(moves)
    begins = np.zeros(total, bool)
    begins[first[per_text > 0]] = True

    def step(clean: np.ndarray, toxic: np.ndarray, t: int) -> tuple[np.ndarray, np.ndarray]:
        moved = clean * go[0, 0] + toxic * go[1, 0], clean * go[0, 1] + toxic * go[1, 1]
        if t == 0:                     # nothing moves into the first word of a text
            moved = np.where(begins, clean, moved[0]), np.where(begins, toxic, moved[1])
        return moved[0], moved[1] * odds[t]

    enter, leave = np.full(total, 0.5), np.full(total, 0.5)
    if per_text.max() > 1:
        clean, toxic = np.array([[1.0], [0.0]]).repeat(total, 1), np.array([[0.0], [1.0]]).repeat(total, 1)
        for t in range(CHAIN):         # rows: the state before the chain
            ahead = step(clean, toxic, t)
            scale = np.where(used[t], (ahead[0] + ahead[1]).sum(0), 1)
            clean, toxic = (np.where(used[t], new / scale, old) for new, old in zip(ahead, (clean, toxic)))
        steps = [first[per_text > j] + j for j in range(1, per_text.max())]
        for at in steps:
            a = enter[at - 1]
            yes, no = ((1 - a) * side[0, at - 1] + a * side[1, at - 1] for side in (toxic, clean))
            enter[at] = yes / (yes + no)
        for at in reversed(steps):
            no, yes = (1 - leave[at]) * clean[:, at] + leave[at] * toxic[:, at]
            leave[at - 1] = yes / (yes + no)

    ahead, back = np.empty((CHAIN, total)), np.empty((CHAIN, total))
    a, b = enter, leave
    for t in range(CHAIN):
        no, yes = step(1 - a, a, t)
        ahead[t] = a = yes / (yes + no)
    for t in range(CHAIN - 1, -1, -1):
        back[t] = b
        yes, no = odds[t] * b, 1 - b
        one = go[1, 0] * no + go[1, 1] * yes
        b = np.where(used[t], one / (one + go[0, 0] * no + go[0, 1] * yes), b)
    a, b = ahead.reshape(-1)[cells], back.reshape(-1)[cells]
    if pairs is not None:
        on = np.ones(len(a), bool)
        on[words.bounds[:-1][words.bounds[:-1] < len(a)]] = False          # words that follow one of their text
        here, clean, toxic = a[np.flatnonzero(on) - 1], (1 - b)[on], odds.reshape(-1)[cells][on] * b[on]
        both = np.stack([(1 - here) * go[0, 0] * clean, (1 - here) * go[0, 1] * toxic,
                         here * go[1, 0] * clean, here * go[1, 1] * toxic])
        pairs += (both / both.sum(0)).sum(1).reshape(2, 2)
    return a * b / (a * b + (1 - a) * (1 - b))


def _telling_features(runs: list[Words], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidate features, and those among them that label tokens.

    Words of a much-copied toxic text occur in many toxic documents too.  So
    features are taken one by one, and each halves the weight of the documents
    that it explains: what only accompanies chosen features soon weighs nothing.
    """
    seen = []
    for run in runs:
        text = (run.text_of_word() + run.first_text).astype(np.uint64)
        for hashes in word_features(run):
            seen.append(np.unique(np.stack([hashes, text], 1)[hashes != 0], axis=0))
    rows = np.unique(np.concatenate(seen), axis=0) if seen else np.zeros((0, 2), np.uint64)
    features, at = np.unique(rows[:, 0], return_inverse=True)
    doc = rows[:, 1].astype(np.int64)
    bad = np.bincount(at, toxic[doc], len(features))
    good = np.bincount(at, 1 - toxic[doc], len(features))
    lift = (bad / max(1, toxic.sum())) / ((good + 0.5) / max(1, (1 - toxic).sum()))
    keep = (bad >= MIN_DOCS) & (lift >= MIN_LIFT)
    at, doc = (np.cumsum(keep) - 1)[at[keep[at]]], doc[keep[at]]
    candidates, weight = features[keep], toxic.astype(float)
    chosen = np.zeros(len(candidates), bool)
    while len(candidates):
        explains = np.bincount(at, weight[doc], len(candidates)) * ~chosen
        best = int(explains.argmax())
        if explains[best] < max(1.0, 0.004 * toxic.sum()):
            break
        chosen[best] = True
        weight[doc[at == best]] /= 2
    return candidates, candidates[chosen]


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 2000,
                 class_bytes: int = 8_000_000, rounds: int = 50) -> ToxicityModel:
    """Fit on up to ``per_class`` labelled documents of each class (see ``labelled_texts``)."""
    rows = labelled_texts(docs, labels, label, per_class, class_bytes)
    toxic = rows["label"].to_numpy().astype(float)
    runs = list(split_words(rows["text"].combine_chunks(), ALPHANUMERIC)) if len(rows) else []
    features, telling = _telling_features(runs, toxic)
    model = ToxicityModel(features, np.zeros(len(features)), -5.0, np.zeros((2, 2)))
    data = []
    for run in runs:
        hits = [model.lookup(h) for h in word_features(run)]
        tags = np.zeros(len(run.start))
        for at, word in hits:
            tags[word[np.isin(features[at], telling)]] = 1
        tags *= toxic[run.text_of_word() + run.first_text]
        same = np.diff(run.text_of_word()) == 0
        moved = np.array([[(same & (tags[:-1] == i) & (tags[1:] == j)).sum() for j in (0, 1)] for i in (0, 1)], float)
        data.append((run, np.concatenate([h[0] for h in hits]), np.concatenate([h[1] for h in hits]), tags, moved))
    size = np.zeros(len(features) + 5)
    for _ in range(rounds if len(telling) else 0):
        slope = np.zeros(len(features) + 5)
        for run, at, word, tags, moved in data:
            evidence = np.full(len(run.start), model.bias)
            np.add.at(evidence, word, model.weights[at])
            expected = np.zeros((2, 2))
            miss = tags - marginals(evidence, run, model.moves, expected)
            slope[:len(features)] += np.bincount(at, miss[word], len(features))
            slope[len(features)] += miss.sum()
            slope[len(features) + 1:] += (moved - expected).reshape(-1)
        slope -= 0.05 * np.r_[model.weights, 0, model.moves.reshape(-1)]
        size += slope ** 2
        step = slope / (np.sqrt(size) + 1e-9)
        model.weights += step[:len(features)]
        model.bias += 0.3 * step[len(features)]
        model.moves += 0.1 * step[len(features) + 1:].reshape(2, 2)
    sums = np.concatenate([document_evidence(model, run)[0] for run in runs]) if runs else np.zeros(0)
    model.fit = fit_logistic(sums, toxic)
    return model


def document_evidence(model: ToxicityModel, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The logarithm of each text's expected number of toxic words, and each word's marginal.

    Words that are likelier clean add nothing: else the sum would grow with the length of a clean text.
    """
    p = marginals(model.evidence(words), words, model.moves)
    total = np.r_[0.0, np.cumsum(np.where(p > 0.5, p, 0))]
    return np.log(total[words.bounds[1:]] - total[words.bounds[:-1]] + 0.05), p


def _spans(words: Words, p: np.ndarray) -> dict[int, list[dict]]:
    """Runs of words above one half, by text, as code-point offsets."""
    toxic = np.flatnonzero(p > 0.5)
    if len(toxic) == 0:
        return {}
    owner = np.searchsorted(words.bounds, toxic, side="right") - 1
    points = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
    new = np.r_[True, (np.diff(toxic) > 1) | (np.diff(owner) > 0)]
    out: dict[int, list[dict]] = {}
    for group in np.split(np.arange(len(toxic)), np.flatnonzero(new)[1:]):
        first, last, text = toxic[group[0]], toxic[group[-1]], int(owner[group[0]])
        base = points[words.text_start[text]]
        out.setdefault(text, []).append({"start": int(points[words.start[first]] - base),
                                         "end": int(points[words.end[last]] - base),
                                         "p": float(p[toxic[group]].max())})
    return out


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, spans`` for every row.

    ``score`` is the probability that the whole text is toxic; ``spans`` lists the
    offending stretches as code-point offsets with their highest marginal.  NULL
    counts as an empty text, which has the lowest score and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("p", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = np.zeros(len(batch)), [[] for _ in range(len(batch))]
            for words in split_words(batch.column(1), ALPHANUMERIC):
                found, p = document_evidence(shared.value, words)
                scores[words.first_text:words.first_text + len(words)] = logistic(found, shared.value.fit)
                for i, where in _spans(words, p).items():
                    spans[words.first_text + i] = where
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(spans, span)],
                                             ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, "doc_id bigint, score double, spans array<struct<start:bigint,end:bigint,p:double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose own text scores ``threshold`` or more, whatever their ids."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxic(texts: pa.Array) -> pa.Array:
        runs = [logistic(document_evidence(shared.value, words)[0], shared.value.fit)
                for words in split_words(texts, ALPHANUMERIC)]
        return pa.array(np.concatenate([np.zeros(0), *runs]))

    return docs.where(toxic(F.col("text")) < threshold)
