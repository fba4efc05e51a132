"""Labelled documents for the text classifiers, and logistic calibration of their scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLD_OUT_FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fold whose labels are never learned from: crc32 of the id as text is
    divisible by five.  A null id counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HOLD_OUT_FOLDS == 0, F.lit(True))


def label_votes(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label)`` outside the held-out fold.  Repeated labels of a document count by
    their majority (a tie counts as 1); null labels are left out."""
    return labels.where(F.col(label).isNotNull() & ~held_out()).groupBy("doc_id").agg(
        (F.avg(F.col(label).cast("double")) >= 0.5).cast("int").alias("label"))


def training_documents(docs: DataFrame, votes: DataFrame, sample_docs: int) -> DataFrame:
    """``(doc_id, text, label)`` for at most ``sample_docs`` documents of each label, chosen by a
    hash of their ids.  Only ids and labels are broadcast, and their number is bounded."""
    drawn = [votes.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
             for kind in (0, 1)]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))
    return docs.select("doc_id", "text").join(chosen, "doc_id").where("length(text) > 0")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights (intercept last) of a logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge * len(x))
    penalty[-1] = 1e-9
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (p - y) + penalty * w
        hess = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        move = np.linalg.solve(hess, grad)
        w -= move
        if np.abs(move).max() < 1e-8:
            break
    return w
