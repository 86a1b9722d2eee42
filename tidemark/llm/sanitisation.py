"""Remove personal data, and the words that give it away.

Patterns find the entities to protect: e-mail and IP addresses, payment cards
and phone numbers.  A word in the text can reveal it even when the entity
itself is gone.  How strongly it does is estimated from co-occurrence over the
whole corpus: a word leaves ``-log2 p(entity | word)`` bits of doubt about the
entity, of ``-log2 p(entity)`` without it.  Words that leave at most one bit are
generalised to their kind, those that leave still less are removed, wherever
they stand.

The probability is the lower end of its confidence interval, from distinct
texts.  A rare word that met an address once or twice by chance therefore tells
nothing, however large the corpus is, and texts without the word change nothing.

Most addresses and numbers occur once.  What they share with others (kind, mail
domain, first digits) recurs, so it is measured beside the exact values, over
whole documents.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import ALPHANUMERIC, split_words, word_hashes
from tidemark.sources.scratch import store

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Cards and phone numbers that begin with the same digits form a group.
PREFIX = 6
#: Standard deviations below the observed frequency at which a probability's interval ends: 95% lie above.
BELOW = 1.645
#: Probability of the entity, given the word, from which the word is generalised or removed.
GENERALISE, REMOVE = 0.5, 0.6
#: Bits that a word must tell about an entity besides.
LEAST_BITS = 1.0
#: An entity in more than this share of all mentions is common: there are fewer than its inverse of them.
COMMON = 0.001
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
#: The filter for counting words holds 2**26 bits, whatever the number of words.
BITMAP_WORDS = 1 << 20


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """``start, kind number, end`` of the personal data in a text, sorted.

    Matches of one kind do not overlap; the leftmost wins, and a match that fails
    its check (range, length, checksum) is dropped.
    """
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append((start, 0, domain.end()))
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _groups(text: str, entities: list[tuple[int, int, int]]) -> set[str]:
    """What the entities of a text are called when documents are counted: their values, and what they have in common."""
    found = set()
    for start, number, end in entities:
        kind, value = KINDS[number], text[start:end].lower()
        if number:
            value = re.sub("[^0-9.]" if number == 1 else "[^0-9]", "", value)
        common = value.partition("@")[2] if number == 0 else value.rpartition(".")[0] if number == 1 else value[:PREFIX]
        found |= {kind, f"{kind}:{value}", f"{kind} of {common}"}
    return found


def _met(docs: DataFrame) -> DataFrame:
    """``text_id, copies, groups, words`` of the distinct texts with personal data.

    ``groups`` are those of its entities, ``words`` the hashes of all its words,
    ``copies`` the number of documents that hold the text.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            groups = [_groups(t, find_entities(t)) if t else () for t in texts.to_pylist()]
            with_any = pa.array([i for i, g in enumerate(groups) if g], pa.int64())
            if len(with_any):
                words = []
                for run in split_words(texts.take(with_any), ALPHANUMERIC):
                    h = word_hashes(run).view(np.int64)
                    words += [np.unique(h[a:b]) for a, b in zip(run.bounds[:-1], run.bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(with_any), pa.array([sorted(g) for g in groups if g], pa.list_(pa.string())),
                     pa.array(words, pa.list_(pa.int64()))], ["text_id", "groups", "words"])

    return (docs.select(F.xxhash64("text").alias("text_id"), "text")
            .mapInArrow(read, "text_id bigint, groups array<string>, words array<bigint>")
            .groupBy("text_id").agg(F.count(F.lit(1)).alias("copies"), F.first("groups").alias("groups"),
                                    F.first("words").alias("words")))


def _bitmap(words: DataFrame) -> Broadcast[np.ndarray]:
    """A filter that lets all of ``words`` (``hash``) pass, and few others."""
    bits = words.groupBy(F.shiftright("hash", 6).bitwiseAND(BITMAP_WORDS - 1).alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(BITMAP_WORDS, np.uint64)
    table[bits["w"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return words.sparkSession.sparkContext.broadcast(table)


def _passing(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    bit = table[(hashes >> np.uint64(6)) & np.uint64(BITMAP_WORDS - 1)] >> (hashes & np.uint64(63))
    return np.flatnonzero(bit & np.uint64(1))


def _documents_with(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``hash, documents``: in how many documents each of ``words`` (``hash``) occurs."""
    bitmap = _bitmap(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for run in split_words(batch.column(0), ALPHANUMERIC):
                h = word_hashes(run)
                at = _passing(h, bitmap.value)
                if len(at):
                    text = np.searchsorted(run.bounds, at, side="right")
                    order = np.lexsort((text, h[at]))
                    one, of = h[at][order], text[order]
                    found.append(one[np.r_[True, (one[1:] != one[:-1]) | (of[1:] != of[:-1])]])
            if found:
                hashes, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    return (docs.select("text").mapInArrow(count, "hash bigint, n bigint").groupBy("hash")
            .agg(F.sum("n").alias("documents")))


def _at_least(hits: Column, trials: Column) -> Column:
    """Lower end of the confidence interval (Wilson's) of a probability seen as ``hits`` of ``trials``."""
    seen, z = hits / trials, BELOW
    spread = F.sqrt(seen * (1 - seen) / trials + z * z / (4 * trials * trials))
    return (seen + z * z / (2 * trials) - z * spread) / (1 + z * z / trials)


def _recurring(met: DataFrame, least: int) -> DataFrame:
    """``text_id, sets``: the groups of each text's entities that ``least`` texts or more share.

    Groups found in the same texts tell alike, so a list of addresses counts as one.
    """
    named = met.select("text_id", "copies", F.explode("groups").alias("group"))
    alike = store(named.groupBy("group").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("entity_docs"), F.bit_xor(F.xxhash64("text_id")).alias("rows"))
        .where(F.col("texts") >= least), "entity_groups")
    common = F.col("texts") > COMMON * named.count()
    # All texts with an e-mail address share a group; such groups are few, and joined without a shuffle.
    often, seldom = F.broadcast(alike.where(common)), alike.where(~common)
    return (named.join(often, "group").unionByName(named.join(seldom, "group")).groupBy("text_id")
            .agg(F.collect_set(F.struct("rows", "entity_docs")).alias("sets")))


def _telling_words(docs: DataFrame, generalise: float, remove: float) -> DataFrame:
    """``hash, kind`` of the words that disclose an entity or a group of them: ``clue`` or ``telltale``."""
    met = store(_met(docs), "entity_documents")
    total = float(max(docs.count(), 1))
    # Even a word that never occurs without the entity needs so many texts to reach the threshold.
    least = max(1, math.ceil(generalise * BELOW ** 2 / (1 - generalise) - 1e-9)) if generalise < 1 else 1 << 62
    together = store(met.join(_recurring(met, least), "text_id")
                     .select("copies", F.explode("sets").alias("of"), "words")
                     .select("copies", "of", F.explode("words").alias("hash")).groupBy("hash", "of")
                     .agg(F.count(F.lit(1)).alias("together"), F.sum("copies").alias("copies"))
                     .where(F.col("together") >= least), "meetings")
    counts = _documents_with(docs, together.select("hash"))
    given = _at_least(F.col("together"), F.col("together") + F.col("documents") - F.col("copies"))
    told = (together.join(counts, "hash").withColumn("given", given)
            .where(F.log2(F.col("given") * total / F.col("of.entity_docs")) >= LEAST_BITS)
            .groupBy("hash").agg(F.max("given").alias("given")))
    return told.where(F.col("given") >= generalise).select(
        "hash", F.when(F.col("given") >= remove, "telltale").otherwise("clue").alias("kind"))


def _marked(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """``docs`` (``text`` last) with ``base``, the entities, and ``clues``, the telling words outside them."""
    bitmap = _bitmap(telling)
    names = docs.columns
    place = [("start", pa.int64()), ("end", pa.int64())]
    span, word = (pa.list_(pa.struct([x, *place])) for x in (("kind", pa.string()), ("hash", pa.int64())))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(names) - 1)
            entities = [find_entities(t) if t else [] for t in texts.to_pylist()]
            seen: list[list[dict]] = [[] for _ in entities]
            for run in split_words(texts, ALPHANUMERIC):
                h = word_hashes(run)
                at = _passing(h, bitmap.value)
                if not len(at):
                    continue
                # Code points before each byte: all bytes but those that continue a character.
                points = np.r_[0, np.cumsum((run.data & 0xC0) != 0x80)]
                text = np.searchsorted(run.bounds, at, side="right") - 1
                first = points[run.text_start[text]]
                for i, x, s, e in zip((text + run.first_text).tolist(), h[at].view(np.int64).tolist(),
                                      (points[run.start[at]] - first).tolist(), (points[run.end[at]] - first).tolist()):
                    seen[i].append({"hash": x, "start": s, "end": e})
            for i, found in enumerate(entities):
                if found and seen[i]:
                    begins, ends = [s for s, _, _ in found], list(accumulate((e for _, _, e in found), max))
                    seen[i] = [w for w in seen[i]
                               if not (k := bisect_left(begins, w["end"])) or ends[k - 1] <= w["start"]]
            base = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found] for found in entities]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base, span), pa.array(seen, word)],
                                             [*names, "base", "seen"])

    schema = (docs.withColumn("base", F.lit(None).cast(SPANS))
              .withColumn("seen", F.lit(None).cast("array<struct<hash:bigint,start:bigint,end:bigint>>")).schema)
    rows = store(docs.mapInArrow(mark, schema).withColumn("_row", F.monotonically_increasing_id()), "marked_documents")
    clues = (rows.select("_row", F.inline("seen")).join(telling, "hash").groupBy("_row")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("clues")))
    ordered = F.transform("clues", lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return rows.join(clues, "_row", "left").select(*names, "base", F.coalesce(ordered, F.array().cast(SPANS)).alias("clues"))


def find_disclosures(docs: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """``doc_id, base, clues`` for every row of ``docs`` (``doc_id, text``).

    ``base`` are the entities as ``kind, start, end`` in code points; ``clues`` all
    occurrences of words that disclose an entity of this or another text, of kind
    ``clue`` (to generalise) or ``telltale`` (to remove).  NULL texts have neither.
    Repeated rows are judged one by one and count as documents of their own.
    """
    telling = store(_telling_words(docs, generalise, remove), "disclosures")
    return _marked(docs.select(F.col("doc_id").cast("bigint"), "text"), telling).drop("text")


def sanitised_text(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with entities and clues replaced by their kind, and telltale words taken out."""
    out, at = [], 0
    for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
        if end <= at:
            continue
        out.append(text[at:max(at, start)])
        if kind != "telltale":
            shown = "NUMBER" if text[start:end].isdigit() else "WORD"
            out.append(f"[{shown if kind == 'clue' else kind.upper()}]")
        at = end
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """``docs`` with sanitised texts, row by row.  Texts without findings are passed on as they are."""
    telling = store(_telling_words(docs, generalise, remove), "disclosures")
    rest = [c for c in docs.columns if c != "text"]
    found = _marked(docs.select(F.struct(*rest).alias("rest"), "text"), telling)
    clean = F.udf(lambda text, spans: sanitised_text(text or "", [(s.start, s.end, s.kind) for s in spans]))
    text = F.when(F.size("base") + F.size("clues") > 0, clean("text", F.concat("base", "clues"))).otherwise(F.col("text"))
    return found.select("rest.*", text.alias("text")).select(*docs.columns)
