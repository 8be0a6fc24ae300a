"""Text quality: a naive Bayes support vector machine over token n-grams.

Tokens are runs of letters, digits or other signs. Each single token or pair
that a text holds is a feature, scaled by the log of how much more often good
texts hold it than bad ones. A linear model with hinge loss is then fitted by
dual coordinate descent on a bounded sample, and its value is turned into the
probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.hashing import SubstringHasher, lower_case_table, mix, text_bytes, text_slices
from claimlens.llm.labelled import fit_logistic, labelled_sample, probability

# Labelled texts that the model is fitted on.
SAMPLE_ROWS = 8_000
FEATURE_BITS = 18


def _character_classes() -> np.ndarray:
    """0 for white space and control characters, 1 for letters and all non-ASCII bytes, 2 for digits, 3 for signs."""
    table = np.full(256, 3, np.uint8)
    table[:33] = 0
    table[48:58] = 2
    table[65:91] = table[97:123] = table[128:] = 1
    return table


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature numbers of every text, one text after the other, and how many each has."""
    data, offsets = text_bytes(column)
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = _character_classes()[data]
    change = kind[1:] != kind[:-1]
    change[offsets] = True
    limits = np.flatnonzero(change)
    limits = limits if len(limits) > 1 else np.zeros(1, np.int64)
    begin, end = limits[:-1], limits[1:]
    tokens = kind[begin + 1] > 0
    begin, end = begin[tokens], end[tokens]
    hashes = SubstringHasher(data, lower_case_table())(begin, end)
    row = np.searchsorted(offsets, begin, "right") - 1
    pairs = row[1:] == row[:-1]
    both = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[pairs]
    numbers = np.concatenate([hashes, both]) >> np.uint64(64 - FEATURE_BITS)
    owner = np.concatenate([row, row[:-1][pairs]]).astype(np.uint64)
    distinct = np.unique(owner << np.uint64(FEATURE_BITS) | numbers)
    counts = np.bincount((distinct >> np.uint64(FEATURE_BITS)).astype(np.int64), minlength=len(column))
    return (distinct & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), counts


@dataclass
class QualityModel:
    """One weight per feature (the ratio already applied), a bias, and the map to a probability."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def values(self, numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
        limits = np.concatenate([[0], np.cumsum(counts)])
        total = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[limits])
        length = np.sqrt(np.maximum(total(self.ratios[numbers].astype(float) ** 2), 1e-12))
        return total(self.weights[numbers].astype(float)) / length + self.bias


def hinge_descent(
    rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: float = 1.0, rounds: int = 12
) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear hinge-loss model by dual coordinate descent.

    Each row is (feature numbers, values) of length one. A step moves one dual
    variable to its optimum within [0, cost] while all others stay.
    """
    weights, bias, dual = np.zeros(size), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            numbers, values = rows[i]
            slack = signs[i] * (weights[numbers] @ values + bias) - 1
            new = min(max(dual[i] - slack / 2, 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[numbers] += step * values
                bias += step
                moved = max(moved, abs(step))
                dual[i] = new
        if moved < 1e-3:
            break
    return weights, bias


def fit(numbers: np.ndarray, counts: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit on four fifths of the texts and calibrate on the rest.

    The features of a text are distinct. They are walked text by text, so that
    no array as long as all features is made beside those of the linear model.
    """
    size = 1 << FEATURE_BITS
    limits = np.concatenate([[0], np.cumsum(counts)])
    test = np.arange(len(good)) % 5 == 0
    if len(np.unique(good[~test])) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.ones(size, np.float32), np.zeros(size, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    held = np.ones((2, size))
    for i in np.flatnonzero(~test):
        held[int(good[i] > 0), numbers[limits[i] : limits[i + 1]]] += 1
    cons, pros = held
    ratios = np.log(pros / pros.sum()) - np.log(cons / cons.sum())
    rows = []
    for i in np.flatnonzero(~test):
        own = numbers[limits[i] : limits[i + 1]]
        length = np.sqrt((ratios[own] ** 2).sum())
        rows.append((own, ratios[own] / max(length, 1e-6)))
    weights, bias = hinge_descent(rows, np.where(good[~test] > 0, 1.0, -1.0), size)
    model = QualityModel(ratios.astype(np.float32), (weights * ratios).astype(np.float32), bias)
    values = model.values(numbers[np.repeat(test, counts)], counts[test])
    model.slope, model.offset = fit_logistic(values, good[test].astype(float))
    return model


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            numbers, counts = features(part["text"])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(numbers))
            yield pa.record_batch([part["doc_id"], part["label"], lists], names=["doc_id", "label", "numbers"])


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` of the labelled documents (label 1 for good texts, 0 for bad ones)."""
    sample = labelled_sample(docs, labels, label, rows)
    found = sample.mapInArrow(_sample_features, "doc_id long, label int, numbers array<int>").toArrow()
    found = found.sort_by("doc_id")
    lists = found["numbers"].combine_chunks()
    return fit(
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64),
        found["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """All columns of docs and, as ``column``, the probability that the text is good.

    A null text counts as empty; texts without tokens get the score of no evidence.
    A column of docs that has the name is replaced.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [np.zeros(0)]
            for part in text_slices(pa.record_batch([texts], names=["text"])):
                values = model.values(*features(part["text"]))
                parts.append(probability(values, model.slope, model.offset))
            yield pa.array(np.concatenate(parts))

    return docs.withColumn(column, score("text"))
