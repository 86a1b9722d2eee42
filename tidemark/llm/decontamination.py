"""Find benchmark passages in training documents by a prefix-filtered set join.

A benchmark item is a run of words; each window of ``window`` consecutive words
(or the whole of a shorter item) must be found wherever it occurs.  Comparing
windows with documents directly would join every word of the corpus.  Instead:

1. the shingles of all items are counted over the whole corpus and ordered by
   rarity;
2. containment needs every shingle of a window, so the rarest one is a
   sufficient prefix: only it is looked up, and a window whose rarest shingle
   never occurs is out at once;
3. a shingle met in a document must leave room for the window on both sides
   (length and positional bounds);
4. the surrounding words are compared one by one, so no hit rests on a hash.

Documents are read in two vectorised passes.  What filters them is a bitmap of
fixed size, whatever the size of the benchmark; exact matching is a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import (ALPHANUMERIC, Words, shingle_hashes, shingle_starts, split_words,
                                word_hashes)
from tidemark.sources.scratch import store

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: The filter holds 2**26 bits: 8 MB on each executor, at most 2**20 rows on their way there.
BITMAP_WORDS = 1 << 20

NEAR = "at int, hash bigint, size int, before array<string>, shingle string, after array<string>"


def _spell(words: Words, at: int, size: int, low: int, high: int, reach: int) -> tuple:
    """The shingle at word ``at`` and up to ``reach`` words before it (nearest first) and after it."""
    data, s, e = words.data, words.start, words.end
    text = [data[s[i]:e[i]].tobytes().decode("utf-8", "replace")
            for i in range(max(low, at - reach), min(high, at + size + reach))]
    cut = at - max(low, at - reach)
    return text[:cut][::-1], " ".join(text[cut:cut + size]), text[cut + size:]


def _item_shingles(items: DataFrame, window: int, size: int) -> DataFrame:
    """Each shingle of each item with its surroundings; an item shorter than a shingle is one."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for words in split_words(batch.column(1), ALPHANUMERIC):
                hashes = word_hashes(words)
                sized = {k: shingle_hashes(hashes, k).view(np.int64) for k in range(1, size + 1)}
                for i in range(len(words)):
                    low, high = int(words.bounds[i]), int(words.bounds[i + 1])
                    k = min(size, high - low)
                    for at in range(low, high - k + 1 if k else low):
                        before, shingle, after = _spell(words, at, k, low, high, window - k)
                        rows.append({"item_id": ids[words.first_text + i], "at": at - low,
                                     "hash": int(sized[k][at]), "size": k, "before": before,
                                     "shingle": shingle, "after": after,
                                     "need": min(window, high - low), "words": high - low})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("item_id", pa.string()), ("at", pa.int32()), ("hash", pa.int64()), ("size", pa.int32()),
                        ("before", pa.list_(pa.string())), ("shingle", pa.string()),
                        ("after", pa.list_(pa.string())), ("need", pa.int32()), ("words", pa.int32())])
    numbered = items.select(F.concat_ws(":", F.monotonically_increasing_id(), F.col("item_id").cast("string")), "text")
    cut_up = numbered.mapInArrow(cut, f"item_id string, {NEAR}, need int, words int")
    return cut_up.withColumn("item", F.substring_index("item_id", ":", 1)).withColumn(
        "item_id", F.expr("substr(item_id, length(item) + 2)"))


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """One bit per hash; collects at most ``BITMAP_WORDS`` rows."""
    rows = shingles.groupBy(F.shiftright("hash", 6).bitwiseAND(BITMAP_WORDS - 1).alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_WORDS, np.uint64)
    bitmap[rows["w"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def _marked(words: Words, sizes: list[int], bitmap: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shingle size, the words where a shingle of the bitmap may start, and its hash."""
    hashes = word_hashes(words)
    for size in sizes:
        h = shingle_hashes(hashes, size)
        bit = bitmap[(h >> np.uint64(6)) & np.uint64(BITMAP_WORDS - 1)] >> (h & np.uint64(63)) & np.uint64(1)
        at = np.flatnonzero(bit)
        at = at[shingle_starts(words, size)[at]]
        yield size, at, h[at].view(np.int64)


def _corpus_counts(docs: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """``hash, n``: how often each item shingle occurs in all documents."""
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(shingles))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [h for words in split_words(batch.column(0), ALPHANUMERIC)
                     for _, _, h in _marked(words, sizes, bitmap.value)]
            if found:
                hashes, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(n)], ["hash", "n"])

    return (docs.select("text").mapInArrow(count, "hash bigint, n bigint")
            .groupBy("hash").agg(F.sum("n").alias("n")))


def _lookup(docs: DataFrame, index: DataFrame, window: int, sizes: list[int]) -> DataFrame:
    """Each document with its word count and the indexed shingles that it may hold."""
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(index))
    place = pa.struct([("at", pa.int32()), ("hash", pa.int64()), ("size", pa.int32()),
                       ("before", pa.list_(pa.string())), ("shingle", pa.string()), ("after", pa.list_(pa.string()))])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, near = np.zeros(len(batch), np.int64), [[] for _ in range(len(batch))]
            for words in split_words(batch.column(1), ALPHANUMERIC):
                bounds, first = words.bounds, words.first_text
                counts[first:first + len(words)] = np.diff(bounds)
                for size, at, hashes in _marked(words, sizes, bitmap.value):
                    text = np.searchsorted(bounds, at, side="right") - 1
                    for p, h, i in zip(at.tolist(), hashes.tolist(), text.tolist()):
                        low, high = int(bounds[i]), int(bounds[i + 1])
                        before, shingle, after = _spell(words, p, size, low, high, window - size)
                        near[first + i].append({"at": p - low, "hash": h, "size": size, "before": before,
                                                "shingle": shingle, "after": after})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(near, pa.list_(place))], ["doc_id", "n_words", "near"])

    found = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        look, f"doc_id bigint, n_words bigint, near array<struct<{NEAR.replace(' ', ':').replace(',:', ',')}>>")
    return found.withColumn("row", F.monotonically_increasing_id())


def _same_run(x: str, y: str, longest: int) -> Column:
    """How many leading words two lists have in common."""
    same = F.lit(longest)
    for i in reversed(range(longest)):
        same = F.when(F.get(x, F.lit(i)) == F.get(y, F.lit(i)), same).otherwise(i)
    return same


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every row of ``docs`` (``doc_id, text``).

    ``n_hit`` counts the document's words inside any occurrence of a window of
    ``benchmark`` (``item_id, text``); ``item_ids`` are the items with occurring
    windows, sorted as strings.  NULL texts have no words, items without words
    match nothing, items without an id count as hits but are not listed, and
    repeated rows are judged one by one.
    """
    shingles = store(_item_shingles(benchmark, window, shingle), "item_shingles")
    sizes = sorted(r.size for r in shingles.select("size").distinct().collect())     # at most ``shingle`` values
    counts = store(_corpus_counts(docs, shingles, sizes), "shingle_counts")
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "hash", "at")
    reach = Window.partitionBy("item").orderBy("at")
    counted = shingles.join(counts, "hash", "left").withColumn(
        "rarest", F.min(rarity).over(reach.rowsBetween(0, max(0, window - shingle))))
    prefixes = counted.where(F.col("at") <= F.col("words") - F.col("need")).select("item", "rarest.*").where("n > 0")
    index = store(shingles.join(prefixes.select("item", "at").distinct(), ["item", "at"])
                  .select("item_id", "hash", "size", "need", "shingle", F.col("before").alias("item_before"),
                          F.col("after").alias("item_after"),
                          F.md5(F.to_json(F.struct("before", "shingle", "after", "need"))).alias("place")),
                  "prefix_index")
    rows = store(_lookup(docs, index, window, sizes), "passages")

    near = rows.where(F.size("near") > 0).select("row", F.inline("near")).withColumnRenamed("size", "words")
    room = (F.least(F.size("before"), F.size("item_before")) + F.col("words")
            + F.least(F.size("after"), F.size("item_after")))
    left, right = (_same_run(x, f"item_{x}", window - 1) for x in ("before", "after"))
    places = index.drop("item_id", "size").dropDuplicates(["place"])
    hits = store(near.join(places, ["hash", "shingle"]).where(room >= F.col("need"))
                 .select("row", "place", "need", (F.col("at") - left).alias("begin"),
                         (F.col("at") + F.col("words") + right).alias("end"))
                 .where("end - begin >= need").distinct(), "passage_hits")
    earlier = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (hits.select("row", "begin", "end").distinct()
               .withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0)))
               .groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("begin", "done"))).alias("n_hit")))
    items = (hits.select("row", "place").distinct().join(index.select("place", "item_id").distinct(), "place")
             .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return rows.join(covered, "row", "left").join(items, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; rows without an id stay."""
    found = find_passages(docs, benchmark, window, shingle).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(store(found, "contaminated"), "doc_id", "left_anti").select(docs.columns)
