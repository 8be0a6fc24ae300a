"""Reject texts by a list of rules, in the order that finds out soonest.

A text is kept if no rule rejects it, so the order of the rules changes the
work but not the result. Each task tries all rules on the first texts it
gets, notes what each costs and which texts it rejects, and then runs the rest
as a cascade: next comes the rule that rejects most of what is left per second,
and a rejected text is not looked at again. Sampling within the task needs no
further pass over the data and suits the order to what the partition holds.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimlens.llm.hashing import WHITE_SPACE, mix, text_bytes, text_slices, word_hashes

# Texts of each task on which all rules are tried.
SAMPLE_TEXTS = 200

_WINDOW = 8
_SYMBOLS = b"#*$%&|<>"


class Texts:
    """Texts with the measures taken of them so far."""

    def __init__(self, column: pa.Array, known: dict[Measure, np.ndarray] | None = None):
        self.column = column
        self._known = known or {}

    def __len__(self) -> int:
        return len(self.column)

    def __call__(self, measure: Measure) -> np.ndarray:
        if measure not in self._known:
            self._known[measure] = measure(self)
        return self._known[measure]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every word, and the number of words of each text."""
        return word_hashes(self.column, fold_case=False)

    def keep(self, rows: np.ndarray) -> Texts:
        """The texts of some rows, with what is known of them."""
        kept = Texts(self.column.filter(pa.array(rows)), {m: v[rows] for m, v in self._known.items()})
        if "words" in self.__dict__:
            hashes, counts = self.words
            kept.words = hashes[np.repeat(rows, counts)], counts[rows]
        return kept

    def count_bytes(self, counted: np.ndarray) -> np.ndarray:
        """How many bytes of each text the table of 256 truth values counts."""
        data, offsets = text_bytes(self.column)
        total, filled = np.zeros(len(self), np.int64), np.diff(offsets) > 0
        if filled.any():
            total[filled] = np.add.reduceat(counted[data], offsets[:-1][filled], dtype=np.int64)
        return total


Measure = Callable[[Texts], np.ndarray]


def _byte_table(*wanted: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(b"".join(wanted)))


# A character begins at every byte that does not continue one.
_WORD_CHARACTER = ~_byte_table(WHITE_SPACE, bytes(range(0x80, 0xC0)))
_LETTER = _byte_table(bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(0xC0, 256)))


def n_words(texts: Texts) -> np.ndarray:
    """Words: stretches without ASCII white space."""
    return texts.words[1]


def word_chars(texts: Texts) -> np.ndarray:
    """Code points within words."""
    return texts.count_bytes(_WORD_CHARACTER)


def n_letters(texts: Texts) -> np.ndarray:
    """ASCII letters and all characters beyond ASCII."""
    return texts.count_bytes(_LETTER)


def n_symbols(texts: Texts) -> np.ndarray:
    """The characters # * $ % & | < >."""
    return texts.count_bytes(_byte_table(_SYMBOLS))


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text and the content, as numbers, of every line that holds a word."""
    split = pc.split_pattern(texts.column.fill_null("").cast(pa.large_string()), "\n")
    offsets = split.offsets.to_numpy()
    lines = split.flatten().dictionary_encode()
    filled = pc.not_equal(pc.ascii_trim(lines.dictionary, WHITE_SPACE.decode()), "").to_numpy(zero_copy_only=False)
    rows, content = np.repeat(np.arange(len(texts)), np.diff(offsets)), lines.indices.to_numpy()
    wanted = filled[content] if len(content) else np.zeros(0, bool)
    return rows[wanted], content[wanted]


def n_lines(texts: Texts) -> np.ndarray:
    """Lines that hold a word."""
    return np.bincount(_lines(texts)[0], minlength=len(texts))


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of the text."""
    rows, content = _lines(texts)
    keys = np.sort(rows * np.int64(content.max(initial=0) + 1) + content)
    again = keys[1:][keys[1:] == keys[:-1]] // np.int64(content.max(initial=0) + 1)
    return np.bincount(again, minlength=len(texts))


def n_stutters(texts: Texts) -> np.ndarray:
    """Words that equal the word before them."""
    hashes, counts = texts.words
    rows = np.repeat(np.arange(len(texts)), counts)
    return np.bincount(rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])], minlength=len(texts))


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Words within a window of eight words that occurs again in the text, its first occurrence included."""
    hashes, counts = texts.words
    if len(hashes) < _WINDOW:
        return np.zeros(len(texts), np.int64)
    rows = np.repeat(np.arange(len(texts)), counts)
    windows, size = hashes, 1
    while size < _WINDOW:
        windows, size = mix(windows[:-size] + mix(windows[size:])), 2 * size
    inside = np.flatnonzero(rows[: len(windows)] == rows[_WINDOW - 1 :])
    keys = windows[inside] ^ mix(rows[inside])
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return np.zeros(len(texts), np.int64)
    starts = inside[again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys]
    depth = np.zeros(len(hashes) + 1, np.int64)
    depth[starts] += 1
    depth[starts + _WINDOW] -= 1
    return np.bincount(rows[np.cumsum(depth[:-1]) > 0], minlength=len(texts))


@dataclass(frozen=True)
class Rule:
    """A rule with the texts it rejects, given as truth values."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


RULES = (
    Rule("few words", lambda t: t(n_words) < 20),
    Rule("repeated passages", lambda t: 100 * t(n_repeat_words) > 30 * t(n_words)),
    Rule("symbols", lambda t: 10 * t(n_symbols) > t(n_words)),
    Rule("repeated lines", lambda t: (t(n_dup_lines) >= 3) & (10 * t(n_dup_lines) > 3 * t(n_lines))),
    Rule("repeated words", lambda t: 5 * t(n_stutters) > t(n_words)),
    Rule("word length", lambda t: (t(word_chars) < 2 * t(n_words)) | (t(word_chars) > 15 * t(n_words))),
    Rule("few letters", lambda t: 10 * t(n_letters) < 6 * t(word_chars)),
)


def cascade_order(rejected: np.ndarray, seconds: Sequence[float]) -> list[int]:
    """Rules by how many of the texts left before them they reject per second; those that reject none by their cost.

    ``rejected`` has a row for each rule and a column for each sampled text.
    """
    order, left = [], np.ones(rejected.shape[1], bool)
    while len(order) < len(seconds):
        gain = lambda r: ((rejected[r] & left).sum() / seconds[r], -seconds[r])
        order.append(max((r for r in range(len(seconds)) if r not in order), key=gain))
        left &= ~rejected[order[-1]]
    return order


class Cascade:
    """Applies rules to one batch of texts after the other, in an order learned from the first ones."""

    def __init__(self, rules: Sequence[Rule], sample_texts: int):
        self._rules = list(rules)
        self._seconds = np.zeros(len(rules))
        self._sample: list[np.ndarray] = []
        self._wanted = sample_texts

    def _try_all(self, texts: Texts) -> np.ndarray:
        """Index of a rule that rejects each text, or -1, after measuring every rule on its own."""
        rejected = np.zeros((len(self._rules), len(texts)), bool)
        for i, rule in enumerate(self._rules):
            alone = texts.keep(np.ones(len(texts), bool))
            start = time.perf_counter()
            rejected[i] = rule.rejects(alone)
            self._seconds[i] += time.perf_counter() - start
        self._sample.append(rejected)
        self._wanted -= len(texts)
        if self._wanted <= 0:
            order = cascade_order(np.concatenate(self._sample, axis=1), self._seconds + 1e-9)
            self._rules, self._sample = [self._rules[i] for i in order], []
        return np.where(rejected.any(axis=0), rejected.argmax(axis=0), -1)

    def __call__(self, texts: Texts) -> list[str | None]:
        """The name of a rule that rejects each text, or None."""
        rules = self._rules
        if self._wanted > 0:
            verdict = self._try_all(texts)
        else:
            verdict, rows = np.full(len(texts), -1), np.arange(len(texts))
            for i, rule in enumerate(rules):
                rejected = rule.rejects(texts)
                if rejected.any():
                    verdict[rows[rejected]] = i
                    rows, texts = rows[~rejected], texts.keep(~rejected)
                if not len(rows):
                    break
        return [rules[i].name if i >= 0 else None for i in verdict.tolist()]


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[Measure] = (), sample_texts: int = SAMPLE_TEXTS
) -> DataFrame:
    """doc_id, the measures in ``report`` by their names, kept, and rejected_by for every whole text.

    ``kept`` is true if no rule rejects the text. ``rejected_by`` names a rule
    that does; for a text that several reject, it may be any of them. Reported
    measures are taken of all texts, others only where a rule needs them.

    ``docs`` needs columns doc_id and text; others are ignored. A null text
    counts as an empty one; repeated rows are each answered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules, sample_texts)
        for batch in batches:
            for part in text_slices(batch):
                texts = Texts(part["text"])
                measured = [pa.array(texts(m), pa.int64()) for m in report]
                verdict = pa.array(cascade(texts), pa.string())
                yield pa.record_batch([part["doc_id"], *measured, verdict.is_null(), verdict], names=names)

    names = ["doc_id", *(m.__name__ for m in report), "kept", "rejected_by"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    types = [kind, *["long"] * len(report), "boolean", "string"]
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{n} {t}" for n, t in zip(names, types)))
