"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has eight bytes.  If two of them differ in at most ``k`` bits, at
least ``8 - k`` bytes are equal in place.  Fingerprints are therefore indexed by
byte positions.  Postings of single bytes would hold a 256th of the corpus each
and pair up nearly everything, so a posting takes one byte less than the
guaranteed matches, at positions chosen such that no qualifying pair is missed.
Fingerprints that meet in a posting have their equal bytes counted over all
positions; only pairs that reach ``8 - k`` go on to have their bits compared.

Equal fingerprints are merged before indexing, so a text copied a million times
is indexed once.  Within a posting only spanning links are passed on, never all
pairs, and components are found with distributed star steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import components, spanning_stars
from tidemark.llm.words import NOT_SPACE, Words, split_words
from tidemark.sources.scratch import store

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
CHUNK_ROWS = 1 << 20


def _fingerprints(words: Words, size: int) -> np.ndarray:
    """One 64-bit fingerprint per text: the bits set in over half of its shingles' hashes."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    inside = np.cumsum(inside[:-1]).astype(bool)
    keep = inside.copy()
    keep[1:] |= inside[:-1]                       # one separator after each word
    spaced = np.where(inside, words.data, np.uint8(32))[keep].tobytes()
    place = np.cumsum(keep) - 1
    out = np.zeros(len(words), np.uint64)
    count = np.diff(words.bounds)
    full = np.flatnonzero(count)
    if len(full) == 0:
        return out
    shingles = np.maximum(count[full] - size + 1, 1)
    first = np.cumsum(shingles) - shingles
    text = np.repeat(np.arange(len(full)), shingles)
    begin = words.bounds[full][text] + np.arange(len(text)) - first[text]
    last = np.minimum(begin + size, words.bounds[full + 1][text]) - 1
    start, end = place[words.start[begin]], place[words.end[last] - 1] + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(spaced[s:e], SEED) for s, e in zip(start.tolist(), end.tolist())),
                         np.uint64, len(start))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    out[full] = np.packbits(2 * ones > shingles[:, None], axis=1).view(">u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, fp`` for every row; texts without words (NULL, empty, blank) have fingerprint 0."""
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprints(w, shingle_words) for w in split_words(batch.column(1), NOT_SPACE)]
            fp = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fp.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(tag, "doc_id bigint, fp bigint")


def _posting_positions(matches: int) -> list[tuple[int, ...]]:
    """Few choices of ``matches - 1`` byte positions (at least one), one of which lies within any ``matches`` positions."""
    choices = list(combinations(range(8), max(matches - 1, 1)))
    left = [set(c) for c in combinations(range(8), matches)]
    chosen = []
    while left:
        best = max(choices, key=lambda c: sum(t.issuperset(c) for t in left))
        chosen.append(best)
        left = [t for t in left if not t.issuperset(best)]
    return chosen


def _links(key: np.ndarray, fp: np.ndarray, node: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links among rows sorted by posting key: each row against the later ones of its posting."""
    n = len(key)
    if n == 0:
        return node, node
    begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    after = np.repeat(np.r_[begins[1:], n], np.diff(np.r_[begins, n]))
    a: list[np.ndarray] = []
    b: list[np.ndarray] = []
    step, here = 1, np.flatnonzero(np.arange(n) + 1 < after)
    while len(here):
        differ = fp[here] ^ fp[here + step]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        close = here[shared >= 8 - max_bits]
        close = close[np.bitwise_count(fp[close] ^ fp[close + step]) <= max_bits]
        a.append(node[close])
        b.append(node[close + step])
        if sum(map(len, a)) > CHUNK_ROWS:         # a large group of near copies: keep its spanning links
            x, y = spanning_stars(np.concatenate(a), np.concatenate(b))
            a, b = [x], [y]
        step += 1
        here = here[here + step < after[here]]
    return spanning_stars(np.concatenate(a), np.concatenate(b)) if a else (node[:0], node[:0])


def close_fingerprints(groups: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all rows ``fp, node`` differing in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be 0 to 7: beyond that no byte is sure to be equal")
    masks = [sum(0xFF << 8 * i for i in chosen) for chosen in _posting_positions(8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = (groups.select("fp", "node", F.explode(F.array(*[F.lit(m).cast("bigint") for m in signed])).alias("m"))
                .select(F.xxhash64("m", F.col("fp").bitwiseAND(F.col("m"))).alias("key"), "fp", "node"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []

        def flush(over: bool) -> pa.RecordBatch:
            key, fp, node = (np.concatenate(x) for x in zip(*kept))
            kept.clear()
            cut = len(key) if over else int(np.searchsorted(key, key[-1]))   # the last posting may go on
            kept.append((key[cut:], fp[cut:], node[cut:]))
            a, b = _links(key[:cut], fp[:cut], node[:cut], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            key, fp, node = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            kept.append((key, fp.view(np.uint64), node))
            if sum(len(k[0]) for k in kept[1:]) >= CHUNK_ROWS:
                yield flush(False)
        if kept:
            yield flush(True)

    return postings.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``max_bits`` differing bits.  Ids identify documents: rows that repeat
    an id count as one document.  Rows with a NULL id keep their fingerprint and
    get a component only through documents that have ids.  An empty table gives
    an empty result; other columns are not read.
    """
    tagged = store(fingerprints(docs, shingle_words, doc_id, text), "fingerprints")
    groups = store(tagged.groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprint_groups")
    links = close_fingerprints(groups.where("node is not null"), max_bits)
    group = groups.join(components(links), "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id"))
    return tagged.join(group, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id`` one stays; rows without an id all stay.
    Texts are shuffled only for repeated ids.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    rows = found.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    marked = store(rows.where("doc_id is not null and (component_id <> doc_id or n > 1)"), "near_duplicates")
    single = docs.join(marked.select("doc_id"), "doc_id", "left_anti")
    again = docs.join(marked.where("component_id = doc_id").select("doc_id"), "doc_id", "left_semi")
    return single.unionByName(again.dropDuplicates(["doc_id"])).select(docs.columns)
