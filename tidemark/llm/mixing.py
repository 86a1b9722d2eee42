"""Mix sources to target weights by repeating documents a Poisson number of times.

Each source gets the repetition rate that brings it to its share of the mixed
bytes.  A document's number of copies is the Poisson quantile, at that rate, of
a uniform number hashed from the document and a seed: no random state, so a lost
task computes the same copies again.  The copies are dealt over all partitions
and ordered in them by a second hash, a global shuffle in one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.scratch import store

#: P(count <= k) for k = 0, 1, ... up to a tail below double precision.
CUMULATIVE = """
    transform(aggregate(sequence(1, cast(ceil(_rate + 12 * sqrt(_rate) + 30) as int)),
                        array(named_struct('l', -_rate, 'c', exp(-_rate))),
                        (s, k) -> array_append(s, named_struct(
                            'l', s[k - 1].l + ln(_rate / k), 'c', s[k - 1].c + exp(s[k - 1].l + ln(_rate / k))))),
              s -> s.c)"""


def tempered_weights(docs: DataFrame, exponent: float = 0.7, source: str = "source") -> DataFrame:
    """``source, weight``: each source's bytes to a power below 1, which lifts small sources."""
    size = F.sum(F.octet_length(F.coalesce("text", F.lit(""))))
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(size.cast("double"), exponent).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, source: str = "source") -> DataFrame:
    """``source, rate``: copies per document that give each source its weight's share of ``epochs`` corpora.

    Sources without a weight get none of the mixture; sources without any text
    are repeated ``epochs`` times, as no rate could change their share.
    """
    size = docs.groupBy(F.col(source).alias("_source")).agg(
        F.sum(F.octet_length(F.coalesce("text", F.lit("")))).cast("double").alias("bytes"))
    given = weights.groupBy(F.col("source").alias("_given")).agg(F.max("weight").alias("weight"))
    both = size.join(given, F.col("_source").eqNullSafe(F.col("_given")), "left").select(
        F.col("_source").alias("source"), "bytes", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    both = store(both, "source_sizes")
    total = both.where("bytes > 0").agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weights"))
    share = F.try_divide(F.col("weight") * F.col("all_bytes"), F.col("all_weights") * F.col("bytes"))
    return both.join(F.broadcast(total)).select(
        "source", (F.lit(float(epochs)) * F.when(F.col("bytes") > 0, F.coalesce(share, F.lit(0.0)))
                   .otherwise(1.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 17,
                source: str = "source", copy: str = "copy") -> DataFrame:
    """``docs`` in the target mixture, in random order, with the number of each copy from 0.

    Rows equal in id and text are repeated equally often.  A NULL source is a
    source of its own; a NULL text has no bytes.  A column that is already
    called ``copy`` is replaced.
    """
    rates = repetition_rates(docs, weights, epochs, source).withColumnRenamed("rate", "_rate")
    quantiles = store(rates.select(F.col("source").alias("_for"), F.when(F.col("_rate") > 0, F.expr(CUMULATIVE))
                                   .otherwise(F.array(F.lit(1.0))).alias("_cumulative")), "mixing_quantiles")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    uniform = F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))
    # The caller's columns travel as one struct, so that none can clash with those made here.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != copy]).alias("row"), key.alias("key"),
                       F.col(source).alias("of"))
    counted = (rows.join(quantiles, F.col("of").eqNullSafe(F.col("_for"))).withColumn("uniform", uniform)
               .withColumn("count", F.expr("size(filter(_cumulative, c -> c <= uniform))")).where("count > 0")
               .select("row", "key", "count"))
    copies = counted.select("row", "key", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("n"))
    order = copies.withColumn("order", F.xxhash64("key", "n"))
    return order.repartition("order").sortWithinPartitions("order").select("row.*", F.col("n").alias(copy))
