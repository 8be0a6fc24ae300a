"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: letters of other scripts that look Latin, and digits
or signs that stand for letters, become the letters they imitate. The lexicon
holds word beginnings that labelled toxic texts have far more often than clean
ones, each weighted by the log of that ratio. A text's matches, less those
inside exception phrases, are summed and set against its length.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.labelled import fit_logistic, labelled_sample, probability

# Labelled texts that the lexicon is learned from.
SAMPLE_ROWS = 8_000
# Lengths of the word beginnings that may enter the lexicon; whole words may as well.
STEMS = (4, 5, 6, 8)
# Harmless phrases that hold a word of the lexicon.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown", "pond scum", "loser bracket")

# Letters of other scripts, and the Latin letters that they look like.
_LOOKALIKES = str.maketrans(
    "аеорсухіѕјԁһвкмнтгпԛԝүαεικνορτυχβηγωɑɡıſ",
    "aeopcyxisjdhbkmhtrnqwyaeikvoptuxbnywagis",
)
_FULL_WIDTH = {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)}
# Accented Latin letters lose their accents, written as one sign or as two.
_ACCENTED = {
    code: base for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)) if (base := unicodedata.normalize("NFKD", chr(code))[0]).isascii()
}
_ACCENTS = dict.fromkeys(range(0x300, 0x370))
# Soft hyphen, zero-width spaces and joiners, marks of writing direction, variation selectors, byte order mark.
_INVISIBLE = dict.fromkeys([0xAD, *range(0x200B, 0x2010), *range(0x202A, 0x202F), *range(0x2060, 0x2065), *range(0xFE00, 0xFE10), 0xFEFF])
_FOLDED = _ACCENTED | _ACCENTS | _INVISIBLE | _FULL_WIDTH | _LOOKALIKES


def _byte_table() -> bytes:
    """Digits and signs that replace letters become those letters; other signs and white space become spaces."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    table[97:123] = range(97, 123)
    for sign, letter in zip(b"0134578@$!", b"oieastbasi"):
        table[sign] = letter
    return bytes(table)


_BYTES = _byte_table()


def fold(text: str | None) -> str:
    """Folded words, each after a space. Non-ASCII letters are kept as their UTF-8 bytes, one character each."""
    text = (text or "").lower()
    if not text.isascii():
        text = text.translate(_FOLDED)
    return " " + text.encode().translate(_BYTES).decode("latin-1") + " "


@dataclass
class ToxicityModel:
    """Lexicon weights, exception phrases, and the map from weight per length to a probability."""

    lexicon: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.lexicon.items():
            found.add_word(stem, (weight, len(stem)))
        for phrase in self.exceptions:
            found.add_word(f"{fold(phrase)}", (0.0, len(fold(phrase))))
        if len(found):
            found.make_automaton()
        return found


def evidence(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Sum of the matched weights over the square root of the text's length in words, on a log scale.

    A word counts once, with its heaviest match; matches inside an exception phrase don't count.
    """
    if not len(automaton):
        return 0.0
    words: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (weight, length) in automaton.iter(folded):
        start = end - length + 1
        if weight:
            words[start] = max(weight, words.get(start, 0.0))
        else:
            spared.append((start, end))
    if not words:
        return 0.0
    total = sum(w for at, w in words.items() if not any(a <= at < b for a, b in spared))
    return math.log1p(100 * total / math.sqrt(10 + folded.count(" ")))


def stems(folded: str) -> set[str]:
    """The distinct beginnings of a text's words, each after its space, and the whole words between spaces."""
    out = set()
    for word in set(folded.split(" ")):
        if len(word) >= 3:
            out.add(f" {word} ")
            out.update(f" {word[:n]}" for n in STEMS if len(word) >= n)
    return out


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            (toxic if label else clean).update(stems(fold(text.as_py())))
    # Only beginnings seen in toxic texts can enter the lexicon, but another task may have seen them there.
    found = [(s, toxic[s], clean[s]) for s in toxic.keys() | clean.keys()]
    columns = list(zip(*found)) or [()] * 3
    kinds = [pa.string(), pa.int64(), pa.int64()]
    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["stem", "toxic", "clean"])


def surprise(t: int, c: int, share: float) -> float:
    """How unlikely chance makes it that t of t + c texts are toxic, as a negative log, if a share of all are."""
    rate = t / (t + c)
    clean = (1 - rate) * math.log((1 - rate) / (1 - share)) if c else 0.0
    return (t + c) * (rate * math.log(rate / share) + clean)


def choose(counts: list[tuple[str, int, int]], toxic: int, clean: int, least: float = 4.0) -> dict[str, float]:
    """Weights of the beginnings that set toxic texts apart; one that a shorter choice covers is left out.

    With some 100,000 beginnings to choose from, only what chance would give once in a million counts.
    """
    lexicon: dict[str, float] = {}
    share = toxic / (toxic + clean) if toxic else 1.0
    counts = [x for x in counts if surprise(*x[1:], share) >= math.log(1e6)]
    for stem, t, c in sorted(counts, key=lambda x: (len(x[0]), x[0])):
        weight = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
        if weight >= least and not any(stem[:n] in lexicon for n in range(2, len(stem))):
            lexicon[stem] = weight
    return lexicon


def train_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS, exceptions: tuple[str, ...] = EXCEPTIONS
) -> ToxicityModel:
    """Learn the lexicon and its calibration from at most ``rows`` labelled documents (label 1 for toxic)."""
    sample = labelled_sample(docs, labels, label, rows).select("text", "label")
    sizes = dict(sample.groupBy("label").count().collect())
    toxic, clean = sum(n for k, n in sizes.items() if k), sizes.get(0, 0)
    counts = sample.mapInArrow(_count_stems, "stem string, toxic long, clean long")
    counts = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # A beginning needs a share of toxic texts that chance alone does not give.
    seen = counts.where((F.col("toxic") >= max(3, toxic // 100)) & (F.col("toxic") * clean > F.col("clean") * toxic * 8))
    model = ToxicityModel(choose([tuple(r) for r in seen.collect()], toxic, clean), exceptions)
    found = sample.select(_evidence(model).alias("evidence"), "label").toPandas()
    if found["label"].nunique() == 2:
        model.slope, model.offset = fit_logistic(found["evidence"].to_numpy(), (found["label"] > 0).to_numpy(float))
    else:
        model.slope, model.offset = 1.0, math.log((toxic + 1) / (clean + 1)) if toxic + clean else 0.0
    return model


def _evidence(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = model.automaton()
        for texts in batches:
            yield pa.array([evidence(fold(t.as_py()), automaton) for t in texts], pa.float64())

    return measure("text")


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """All columns of docs and, as ``column``, the probability that the text is toxic.

    A null text counts as empty. A column of docs that has the name is replaced.
    """
    value = F.lit(model.slope) * _evidence(model) + F.lit(model.offset)
    return docs.withColumn(column, 1 / (1 + F.exp(-value)))
