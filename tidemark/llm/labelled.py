"""Bounded samples of labelled documents, and calibration of one-number evidence."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, class_bytes: int) -> pa.Table:
    """``text, label`` of up to ``per_class`` documents labelled 0 and as many labelled 1, each text whole.

    The documents are chosen by a hash of their id, as long as the texts of
    their class do not exceed ``class_bytes``; a single text above that is
    never chosen.  So at most ``2 * class_bytes`` of text reach the driver.
    """
    known = labels.select(F.col("doc_id"), F.col(label).alias("label")).where("doc_id is not null")
    picks = reduce(DataFrame.unionByName, [
        known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for v in (0, 1)])
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # At most 2 * per_class ids and labels: small whatever the corpus.
    rows = texts.join(F.broadcast(picks), "doc_id").withColumn("size", F.octet_length("text")).where(
        F.col("size") <= class_bytes)
    in_order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id", "size", F.xxhash64("text"))
    chosen = rows.withColumn("place", F.row_number().over(in_order)).withColumn(
        "total", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return (chosen.where((F.col("place") <= per_class) & (F.col("total") <= class_bytes))
            .select("doc_id", "text", "label").toArrow().sort_by("doc_id"))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float, float, float]:
    """``shift, scale, slope, intercept`` of P(y = 1) as a logistic function of one number.

    Both classes weigh by their share in ``y``.  With fewer than two classes the
    share itself is predicted for every input.
    """
    shift, scale = (float(np.median(x)), float(np.std(x)) or 1.0) if len(x) else (0.0, 1.0)
    z = np.stack([(x - shift) / scale, np.ones(len(x))], 1)
    w = np.zeros(2)
    target = (y * len(y) + 0.5) / (len(y) + 1) if len(y) else y
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (z * (p * (1 - p))[:, None]) + ridge * np.eye(2)
        step = np.linalg.solve(slope, z.T @ (target - p) - ridge * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return shift, scale, float(w[0]), float(w[1])


def logistic(x: np.ndarray, fit: tuple[float, float, float, float]) -> np.ndarray:
    shift, scale, slope, intercept = fit
    return 1 / (1 + np.exp(-np.clip(slope * (x - shift) / scale + intercept, -30, 30)))
