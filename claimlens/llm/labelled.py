"""Bounded samples of labelled texts for fitting classifiers, and the split that keeps test rows out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(modulus: int) -> Column:
    """crc32 of doc_id as text, modulo modulus: a split that any tool can repeat. Null without an id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """doc_id, text and label (int) of at most ``rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and the label column; null labels are left out, and
    the largest of several labels for one id counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn a decision value into a probability (Newton steps, smoothed targets)."""
    positive, negative = y.sum(), (1 - y).sum()
    target = np.where(y > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    scale = max(np.abs(x).max(initial=0), 1e-9)
    design = np.stack([x / scale, np.ones(len(x))], 1)
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.diag([1e-4, 1e-6]) * max(len(x), 1)
        step = np.linalg.solve(hessian, design.T @ (target - p) - np.array([1e-4, 1e-6]) * max(len(x), 1) * theta)
        theta += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-8:
            break
    return float(theta[0] / scale), float(theta[1])


def probability(x: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
