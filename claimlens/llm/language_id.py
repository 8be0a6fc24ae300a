"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit, over
hashed byte n-grams, tells the languages with a one from those with a zero.
The language whose codeword loses least against all bits wins, so a few wrong
bits are corrected; texts that lie between two codewords are marked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.hashing import lower_case_table, text_bytes, text_slices

# Labelled texts that the classifiers are fitted on.
SAMPLE_ROWS = 10_000
# Length of the n-grams in bytes, and how many hash buckets they share.
GRAM = 4
GRAM_BITS = 16
MOST_BITS = 31
UNDETERMINED = "und"


def _fold_table() -> np.ndarray:
    """Lower case; digits, signs and white space become one separator."""
    table = lower_case_table()
    table[:65] = table[91:97] = table[123:128] = 32
    return table


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of every text, one text after the other, and how many each has."""
    data, offsets = text_bytes(column)
    # A separator before each text keeps n-grams from reaching into the next one.
    codes = np.full(len(data) + len(column) + GRAM, 32, np.uint32)
    sizes = np.diff(offsets)
    codes[np.arange(len(data)) + np.repeat(np.arange(1, len(column) + 1), sizes)] = _fold_table()[data]
    total = codes[: len(codes) - GRAM].copy()
    for k in range(1, GRAM):
        total = total << np.uint32(8) | codes[k : len(codes) - GRAM + k]
    return (total * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS), sizes + 1


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language. All splits for few languages, else the best of some random codes."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    draw, best, most = np.random.default_rng(0), None, -1.0
    for _ in range(300):
        code = np.where(draw.random((languages, MOST_BITS)) < 0.5, -1.0, 1.0)
        apart = (MOST_BITS - code @ code.T + 2 * MOST_BITS * np.eye(languages)).min()
        if apart > most and (np.abs(code.sum(0)) < languages).all():
            best, most = code, apart
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, and per n-gram bucket the evidence for each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def decode(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score (0 to 1) and ambiguity of every text."""
        numbers, counts = grams(column)
        starts = np.cumsum(counts) - counts
        if not len(column) or not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column)), np.zeros(len(column), bool)
        margins = np.add.reduceat(self.weights[numbers], starts, axis=0) / np.maximum(counts, 1)[:, None]
        # Logistic loss of every codeword, averaged over the bits.
        loss = np.logaddexp(0, -4 * margins[:, None, :] * self.codes).mean(2)
        share = np.exp(4 * (loss.min(1, keepdims=True) - loss))
        share /= share.sum(1, keepdims=True)
        order = np.sort(loss, 1)
        close = order[:, 1] - order[:, 0] < 0.1 if len(self.languages) > 1 else np.zeros(len(column), bool)
        named = np.array(self.languages, object)[loss.argmin(1)]
        score = share.max(1)
        for i, text in enumerate(column):
            if not has_letter(text.as_py()):
                named[i], score[i], close[i] = UNDETERMINED, 0.0, False
        return list(named), score, close


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def fit(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """From n-gram counts, one row per language."""
    codes = codewords(len(languages))
    share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    weights = np.zeros((counts.shape[1], codes.shape[1]), np.float32)
    for bit in range(codes.shape[1]):
        ones = codes[:, bit] > 0
        if ones.all():
            continue
        evidence = np.log(share[ones].mean(0)) - np.log(share[~ones].mean(0))
        # Scaled so that the weakest language gets a margin of one on average.
        weakest = np.abs(share @ evidence).min()
        weights[:, bit] = evidence / max(weakest, 1e-3)
    return LanguageModel(languages, codes, weights)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in text_slices(batch):
            numbers, counts = grams(part["text"])
            names = np.repeat(np.array(part["lang"].to_pylist(), object), counts)
            for name in set(part["lang"].to_pylist()):
                own = np.bincount(numbers[names == name], minlength=1 << GRAM_BITS)
                totals[name] = totals.get(name, 0) + own
    packed = [t.astype(np.int64).tobytes() for t in totals.values()]
    yield pa.record_batch([pa.array(list(totals), pa.string()), pa.array(packed, pa.binary())], names=["lang", "counts"])


def train_languages(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most ``rows`` rows of docs, drawn by a hash of doc_id, that have a lang and a text.

    Without any, the model finds no language in any text.
    """
    known = docs.where("lang is not null and text is not null")
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(rows).distinct()
    sample = known.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select("text", "lang")
    totals: dict[str, np.ndarray] = {}
    for lang, counts in sample.repartition(8).mapInArrow(_count_grams, "lang string, counts binary").toLocalIterator():
        totals[lang] = totals.get(lang, 0) + np.frombuffer(counts, np.int64)
    if not totals:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((1 << GRAM_BITS, 1), np.float32))
    languages = sorted(totals)
    return fit(languages, np.array([totals[x] for x in languages]).reshape(len(languages), -1))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of docs and lang_pred, lang_score (0 to 1) and ambiguous.

    Texts that are null or hold no letter get ``und`` and the score 0. Columns
    of docs that have these names are replaced.
    """
    @F.arrow_udf("struct<lang_pred: string, lang_score: double, ambiguous: boolean>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores, close = [], [np.zeros(0)], [np.zeros(0, bool)]
            for part in text_slices(pa.record_batch([texts], names=["text"])):
                name, score, near = model.decode(part["text"])
                names += name
                scores.append(score)
                close.append(near)
            columns = [pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(close))]
            yield pa.StructArray.from_arrays(columns, names=["lang_pred", "lang_score", "ambiguous"])

    found = docs.withColumn("_found", identify("text"))
    names = ["lang_pred", "lang_score", "ambiguous"]
    return found.select(*[found[c] for c in docs.columns if c not in names], *[f"_found.{c}" for c in names])
