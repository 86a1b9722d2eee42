"""Ranked search of whole texts for a set of queries, by reading impact-sorted lists.

A document's score for a query is the sum of its terms' impacts, integers that
grow with a term's rarity and its frequency in the document.  The documents are
searched in shards.  In each shard every term has a list of its documents,
highest impact first, and all lists of a query are read from the top in step.
What was read is a document's lower bound; adding, for each list it was not met
in, the impact that list has come down to gives its upper bound.  Reading stops
once every document that may belong to the best ``k`` is known exactly and no
other can reach them.  The documents are never looked up in a list (the "no
random access" threshold algorithm).

Two passes come before: one keeps, of every text, the terms that some query
has, and one counts over all documents how many hold each.  Queries are taken
in blocks of bounded size, and of each shard only ``k`` documents per query go
on, so neither tasks nor driver hold more as the corpus grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import ALPHANUMERIC, split_words, word_hashes
from tidemark.sources.scratch import store

#: Queries are searched together as long as they have about this many terms.
BLOCK_TERMS = 2_000_000
#: A shard is closed once it holds this many postings.
SHARD_POSTINGS = 2_000_000
#: Entries first read from each list; every later read doubles the depth.
FIRST_READ = 64
#: Documents are searched in slices, so that a query of very many terms keeps at most this many marks.
MARKS = 1 << 22
#: Shards' results are first merged in this many groups per query.
MERGE_GROUPS = 256
NO_ID = np.iinfo(np.int64).min


@dataclass
class QueryBlock:
    """The queries' ``terms`` (sorted hashes) and each query's terms as places in them, from ``bounds`` on."""

    terms: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    weights: np.ndarray | None = None
    documents: int = 0
    words: int = 0


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Equal scores are ranked by ascending ``doc_id`` (NULL first), and only scores
    above 0 count.  NULL and empty texts have no terms: such a document is never
    found, such a query finds nothing.  Rows that share an ``item_id`` form one
    query with all their terms; documents that repeat an id are ranked each for
    itself.  Other columns are ignored.
    """
    terms = store(queries.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
                  .mapInArrow(_query_terms, "item_id bigint, term bigint").distinct(), "query_terms")
    blocks = max(1, math.ceil(terms.count() / BLOCK_TERMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search(docs, terms.where(block == b), k) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column(1), ALPHANUMERIC):
            of = pa.array(words.first_text + words.text_of_word())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(of), pa.array(word_hashes(words).view(np.int64))],
                                             ["item_id", "term"])


def _search(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    rows = terms.toArrow().sort_by([("item_id", "ascending"), ("term", "ascending")])     # BLOCK_TERMS rows or so
    items = rows["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    of, hashes = items.indices.to_numpy(), rows["term"].to_numpy().view(np.uint64)
    order = np.argsort(of, kind="stable")
    vocabulary = np.unique(hashes)
    block = QueryBlock(vocabulary, np.searchsorted(vocabulary, hashes[order]).astype(np.int32),
                       np.searchsorted(of[order], np.arange(len(items.dictionary) + 1)))
    postings = store(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _matcher(spark.sparkContext.broadcast(block)), "doc_id bigint, n bigint, terms array<int>, tfs array<int>"),
        "postings")
    _weigh(postings, block)

    ids = spark.createDataFrame(pa.table({"item": np.arange(len(items.dictionary)), "item_id": items.dictionary}),
                                "item bigint, item_id bigint")
    merged = postings.mapInArrow(_searcher(spark.sparkContext.broadcast(block), k),
                                 "item bigint, doc_id bigint, score bigint")
    merged = merged.withColumn("part", F.spark_partition_id() % MERGE_GROUPS)
    for group in (["item", "part"], ["item"]):
        best_first = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc("doc_id"))
        merged = merged.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    # One row per query of the block.
    return merged.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def _matcher(shared):
    """Each document's number of terms, and those of them that some query has with their frequencies."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value.terms
        for batch in batches:
            for words in split_words(batch.column(1), ALPHANUMERIC):
                hashes = word_hashes(words)
                place = np.searchsorted(vocabulary, hashes)
                place[place == len(vocabulary)] = 0
                known = vocabulary[place] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                pairs, tfs = np.unique(words.text_of_word()[known] * len(vocabulary) + place[known], return_counts=True)
                of, terms = np.divmod(pairs, max(1, len(vocabulary)))
                n = np.diff(words.bounds)
                offsets = pa.array(np.searchsorted(of, np.arange(len(n) + 1)), pa.int32())
                rows = pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first_text, len(n)), pa.array(n, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(tfs, pa.int32()))], ["doc_id", "n", "terms", "tfs"])
                yield rows.filter(pa.array(n > 0))

    return match


def _weigh(postings: DataFrame, block: QueryBlock) -> None:
    """Fill in the number of documents and words, and each term's weight by the documents that hold it."""
    size = len(block.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(held[used])], ["term", "df"])

    total = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    block.documents, block.words = total
    rows = postings.select("terms").mapInArrow(count, "term int, df bigint").groupBy("term").agg(
        F.sum("df").alias("df")).toArrow()                 # at most one row per query term
    block.weights = np.zeros(size, np.int64)
    block.weights[rows["term"].to_numpy()] = [
        math.floor(1000 * math.log((2 * block.documents + 2) / (2 * df + 1))) for df in rows["df"].to_pylist()]


def _searcher(shared, k: int):
    """The best ``k`` documents of a task's rows for every query, shard by shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * (len(block.bounds) - 1)     # ids, scores
        for shard in _shards(batches):
            ids = shard["doc_id"].fill_null(NO_ID).to_numpy()
            docs, impacts, starts = impact_lists(shard, block)
            for item, terms in enumerate(np.split(block.places, block.bounds[1:-1])):
                known, scores = best[item]
                floor = int(scores[-1]) if len(scores) == k else 1
                lists = [(docs[starts[t]:starts[t + 1]], impacts[starts[t]:starts[t + 1]]) for t in terms]
                for begin, slice_size, part in _slices([x for x in lists if len(x[0])], len(ids)):
                    found, exact = read_in_step(part, slice_size, k, floor)
                    known, scores = np.concatenate([known, ids[begin + found]]), np.concatenate([scores, exact])
                first = np.lexsort([known, -scores])[:k]
                best[item] = known[first], scores[first]
        items = np.repeat(np.arange(len(best)), [len(known) for known, _ in best])
        known, scores = (np.concatenate([np.zeros(0, np.int64), *(b[i] for b in best)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(known, mask=known == NO_ID),
                                          pa.array(scores)], ["item", "doc_id", "score"])

    return search


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        ends = np.asarray(batch.column("terms").offsets)
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + SHARD_POSTINGS - size, side="right")) - 1)
            last = min(last, len(batch))
            held.append(batch.slice(first, last - first))
            size += int(ends[last] - ends[first])
            first = last
            if size >= SHARD_POSTINGS or first < len(batch):
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _slices(lists: list[tuple[np.ndarray, np.ndarray]], size: int) -> Iterator[tuple[int, int, list]]:
    step = max(1, MARKS // max(1, len(lists)))
    if step >= size:
        yield 0, size, lists
        return
    for begin in range(0, size, step):
        inside = [(docs >= begin) & (docs < begin + step) for docs, _ in lists]
        yield begin, min(step, size - begin), [(docs[i] - begin, impacts[i]) for (docs, impacts), i in zip(lists, inside)]


def impact_lists(shard: pa.Table, block: QueryBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and impacts of all terms' lists, each sorted by falling impact, and where each term's list starts."""
    terms, tfs = (shard[c].combine_chunks().flatten().to_numpy() for c in ("terms", "tfs"))
    n = shard["n"].to_numpy()
    length = 50 + 50 * n * block.documents // max(1, block.words)
    docs = np.repeat(np.arange(len(shard), dtype=np.int32), shard["terms"].combine_chunks().value_lengths().to_numpy())
    tf = tfs.astype(np.int64)
    impacts = block.weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * length[docs]))
    some = np.flatnonzero(impacts > 0)
    order = some[np.lexsort([-impacts[some], terms[some]])]
    return docs[order], impacts[order], np.searchsorted(terms[order], np.arange(len(block.terms) + 1))


def read_in_step(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, floor: int = 1,
                 first_read: int = FIRST_READ) -> tuple[np.ndarray, np.ndarray]:
    """Documents (of ``size``) that may be among the best ``k``, with their exact scores of ``floor`` or more.

    ``lists`` holds each term's documents and positive impacts, highest first.
    All ties at the border are returned.
    """
    lower = np.zeros(size, np.int64)
    met = np.zeros((len(lists), size), bool)
    done, depth = 0, first_read
    alive = np.arange(size)
    while True:
        frontier = np.zeros(len(lists), np.int64)          # the most that an unread entry can add
        for i, (docs, impacts) in enumerate(lists):
            read = docs[done:depth]
            lower[read] += impacts[done:depth]
            met[i, read] = True
            if depth < len(docs):
                frontier[i] = impacts[depth]
        if len(alive) > k:
            floor = max(floor, int(np.partition(lower[alive], -k)[-k]))
        upper = lower[alive] + frontier @ ~met[:, alive]
        alive, upper = alive[upper >= floor], upper[upper >= floor]
        if (upper == lower[alive]).all():
            return alive, lower[alive]
        done, depth = depth, 2 * depth
