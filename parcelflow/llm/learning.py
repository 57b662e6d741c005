"""Samples and small numpy models shared by the trained operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows of a sample, at most, however many labels share them.
LARGEST = 60_000
#: Labels whose documents are thinned out before they are ranked, most frequent first; another has less than a thousandth of all.
FREQUENT = 1000


def fold(parts: int) -> Column:
    """A fixed fold of each document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def thinned(known: DataFrame, per_class: int) -> DataFrame:
    """``known`` without most rows of frequent labels, so that no task ranks them all.

    Hashes are even, so the lowest of them hold four times the rows wanted.
    """
    wanted = 4 * per_class
    counts = known.groupBy("label").count().where(F.col("count") > wanted).orderBy(F.desc("count"), "label").limit(FREQUENT)
    bound = counts.select("label", (F.lit(2.0**64 * wanted) / F.col("count") - 2.0**63).alias("bound"))
    return known.join(F.broadcast(bound), "label", "left").where(
        F.col("bound").isNull() | (F.xxhash64("doc_id").cast("double") <= F.col("bound"))).drop("bound")


def sampled(docs: DataFrame, labels: DataFrame, label: str, per_class: int, *columns: str) -> DataFrame:
    """Up to ``per_class`` rows of each value of an integer or text label, chosen by hash.

    ``labels`` has ``doc_id`` and the label.  Rows have ``doc_id``, ``text`` as
    bytes, the named columns and ``label``.  The sample is the same in every run.  It has ``LARGEST`` rows at most: labels too
    many for ``per_class`` rows each get equal shares.  A document labelled twice
    counts for its largest label; null labels and texts are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    known = thinned(known, per_class)
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class)
    chosen = chosen.orderBy("place", F.xxhash64("doc_id"), "doc_id").limit(LARGEST).drop("place")
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"), *columns).where("text is not null")
            .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]))


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[bytes], np.ndarray]:
    """The texts and labels of :func:`sampled`, which alone reach the driver."""
    rows = sorted(sampled(docs, labels, label, per_class).collect(), key=lambda r: r.doc_id)
    return [bytes(r.text) for r in rows], np.array([r.label for r in rows])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0,
                 steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton steps; the last one is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.ones(len(y)) if weight is None else weight
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + penalty * w
        curve = (x * (weight * (p * (1 - p) + 1e-6))[:, None]).T @ x + np.diag(penalty)
        w = w - np.linalg.solve(curve, slope)
    return w
