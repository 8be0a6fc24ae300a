"""Group words that differ by one letter under their most frequent spelling.

Comparing words pairwise is out of reach, so each word generates its possible
neighbours: every letter deleted, and every letter replaced by a later one of
the alphabet. Of two words one edit apart, exactly one generates the other.
Nearly all generated strings are no words. Bloom filters of the vocabulary, one
for each word length and with all bits of a word in one block of 64, reject
them where they are made; the few that pass meet the vocabulary in a join,
which removes the false positives.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.hashing import text_slices
from claimlens.llm.workspace import Workspace

# Letters of a word, once A-Z are lower-cased: a-z and U+00C0 to U+00FF, numbered in this order.
_WORD = re.compile("[a-zÀ-ÿ]+")
_CODES = np.concatenate([np.arange(ord("a"), ord("z") + 1), np.arange(0xC0, 0x100)])
# The first 45 of the 90 letters, as bits.
_HALF = (1 << 45) - 1
# Words of this many letters and more share a filter.
_LONG = 64
# Filter bits for each word, and how many of them it sets.
_BITS_PER_WORD, _BITS_SET = 24, 5
# A filter of more bytes is split, and each part is probed on its own.
FILTER_BYTES = 32 << 20
# Different words a task counts before it passes the counts on.
_COUNTED = 500_000
# Letters whose edits are tried together.
_LETTERS_AT_ONCE = 200_000

_FACTOR = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, least_letters: int) -> DataFrame:
    """(word, n) for all lower-cased words of at least least_letters letters in the column text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            long = {w: n for w, n in found.items() if len(w) >= least_letters}
            return pa.record_batch([pa.array(long, pa.string()), pa.array(long.values(), pa.int64())], names=["word", "n"])

        found: Counter[str] = Counter()
        for batch in batches:
            for part in text_slices(batch):
                for text in part["text"].cast(pa.binary()).to_pylist():
                    found.update(_WORD.findall((text or b"").lower().decode()))
                if len(found) > _COUNTED:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _same_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words with one length, and their letters' numbers as a matrix."""
    text = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
    numbers = np.where(text >= 0xC0, text - 0xC0 + 26, text - ord("a")).astype(np.uint8)
    sizes = np.array([len(w) for w in words.to_pylist()], np.int64)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        places, step = np.flatnonzero(sizes == size), max(1, _LETTERS_AT_ONCE // size)
        for some in (places[i : i + step] for i in range(0, len(places), step)):
            yield some, numbers[starts[some][:, None] + np.arange(size)]


def _weights(size: int) -> np.ndarray:
    powers = np.full(size, _FACTOR, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _letter_values() -> np.ndarray:
    return (np.arange(1, len(_CODES) + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ np.uint64(0xA5A5A5A5)


def _masks() -> np.ndarray:
    """Which bits of a block a word sets, by 16 bits of its hash."""
    picks = np.random.default_rng(1).integers(0, 64, (1 << 16, _BITS_SET)).astype(np.uint64)
    return np.bitwise_or.reduce(np.uint64(1) << picks, axis=1)


class WordFilter:
    """Where each word length has its blocks, in all parts together."""

    def __init__(self, words_by_length: dict[int, int], letters: list[int], part_bytes: int):
        self.letters = letters
        self.blocks = np.zeros(_LONG + 1, np.uint64)
        for length, words in words_by_length.items():
            self.blocks[length] = words * _BITS_PER_WORD // 64 + 64
        self.first = (np.cumsum(self.blocks) - self.blocks).astype(np.int64)
        self.part_blocks = part_bytes // 8
        self.parts = max(1, -(-int(self.blocks.sum()) // self.part_blocks))

    def places(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word, and 16 bits that choose its bits, from sums of letter values times weights."""
        mixed = sums ^ (sums >> np.uint64(32))
        mixed *= np.uint64(_FACTOR)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        length = min(length, _LONG)
        block = ((mixed >> np.uint64(32)) * self.blocks[length] >> np.uint64(32)).astype(np.int64)
        return block + self.first[length], (mixed >> np.uint64(8) & np.uint64(0xFFFF)).astype(np.int64)


def _plan_filter(vocabulary: DataFrame, part_bytes: int) -> WordFilter:
    """Size the filter by the number of words of each length, and note which letters occur."""

    def census(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, letters in _same_length(batch["word"]):
                used = sum(1 << letter for letter in np.unique(letters).tolist())
                row = {"length": min(letters.shape[1], _LONG), "words": len(some), "low": used & _HALF, "high": used >> 45}
                yield pa.RecordBatch.from_pylist([row])

    found = vocabulary.select("word").mapInArrow(census, "length long, words long, low long, high long").groupBy("length")
    rows = found.agg(F.sum("words").alias("words"), F.bit_or("low").alias("low"), F.bit_or("high").alias("high")).collect()
    used = [i for i in range(len(_CODES)) if any((r.low | r.high << 45) >> i & 1 for r in rows)]
    return WordFilter({r.length: r.words for r in rows}, used, part_bytes)


def _fill_filter(vocabulary: DataFrame, plan: WordFilter, part: int) -> np.ndarray:
    """The blocks of one part."""
    start = part * plan.part_blocks
    size = min(plan.part_blocks, int(plan.blocks.sum()) - start)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, masks = _letter_values(), _masks()
        for batch in batches:
            for _, letters in _same_length(batch["word"]):
                length = letters.shape[1]
                block, bits = plan.places((values[letters] * _weights(length)).sum(axis=1), length)
                own = (block >= start) & (block < start + size)
                columns = [pa.array(block[own] - start), pa.array(masks[bits[own]].view(np.int64))]
                yield pa.record_batch(columns, names=["block", "bits"])

    rows = vocabulary.select("word").mapInArrow(fill, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    found, blocks = rows.toArrow(), np.zeros(size, np.uint64)
    blocks[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return blocks


def _edits(letters: np.ndarray, used: list[int]) -> Iterator[tuple[np.ndarray, int, int]]:
    """Sums of all words made from rows of letters by one edit, as (sums, their length, new letter or -1 for a deletion).

    Edits that make no new word, or one that another edit makes, have sum 0.
    """
    size, values, weights = letters.shape[1], _letter_values(), _weights(letters.shape[1])
    terms = values[letters] * weights
    until = np.cumsum(terms, axis=1)
    total = until[:, -1:]
    # What follows a deleted letter moves one place to the left.
    removed = until - terms + (total - until) * np.uint64(pow(_FACTOR, -1, 1 << 64))
    removed[:, 1:][letters[:, 1:] == letters[:, :-1]] = 0
    yield removed, size - 1, -1
    rest = total - terms
    for letter in used:
        changed = rest + values[letter] * weights
        changed[letters >= letter] = 0
        yield changed, size, letter


def _neighbours(words: DataFrame, plan: WordFilter, part: int, shared: Broadcast) -> DataFrame:
    """(word, n, near) for all generated strings that one part of the filter lets pass."""
    start = part * plan.part_blocks

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks, blocks = _masks(), shared.value
        for batch in batches:
            for some, letters in _same_length(batch["word"]):
                texts, counts = batch["word"].take(pa.array(some)).to_pylist(), batch["n"].take(pa.array(some)).to_pylist()
                rows, near = [], []
                for sums, length, letter in _edits(letters, plan.letters):
                    if not plan.blocks[min(length, _LONG)]:
                        continue
                    row, place = np.nonzero(sums)
                    block, bits = plan.places(sums[row, place], length)
                    block -= start
                    own = (block >= 0) & (block < len(blocks))
                    wanted = masks[bits]
                    passed = np.flatnonzero(own & (blocks[np.where(own, block, 0)] & wanted == wanted))
                    new = chr(_CODES[letter]) if letter >= 0 else ""
                    for r, p in zip(row[passed].tolist(), place[passed].tolist()):
                        rows.append(r)
                        near.append(texts[r][:p] + new + texts[r][p + 1 :])
                columns = [[texts[r] for r in rows], [counts[r] for r in rows], near]
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()))]
                yield pa.record_batch(arrays, names=["word", "n", "near"])

    return words.mapInArrow(probe, "word string, n long, near string")


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Every pair of words in (word, n) that are one inserted, deleted or replaced letter apart, once: word, n, near, near_n."""
    plan = _plan_filter(vocabulary, filter_bytes)
    share = vocabulary.sparkSession.sparkContext.broadcast
    parts = (_neighbours(vocabulary, plan, part, share(_fill_filter(vocabulary, plan, part))) for part in range(plan.parts))
    return reduce(DataFrame.union, parts).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def spelling_variants(
    docs: DataFrame,
    work: Workspace,
    least_letters: int = 7,
    least_count: int = 2,
    times: int = 10,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Every word of the texts with the more frequent spelling that it is probably a slip of.

    Words are runs of the letters a-z (A-Z are lower-cased) and U+00C0 to
    U+00FF, with at least least_letters letters and least_count occurrences in
    all texts. Columns: word, n (its occurrences), n_near (words one inserted,
    deleted or replaced letter away), form (the most frequent of these, the
    first in code-point order of equally frequent ones, if it occurs at least
    ``times`` times as often; else null), form_n (its occurrences) and root
    (where following the forms ends; the word itself if it has none).

    ``docs`` needs the column text; others are ignored. Null and empty texts
    have no words; repeated rows count each time.
    """
    vocabulary = work.keep(count_words(docs, least_letters).where(F.col("n") >= least_count), "vocabulary")
    pairs = near_words(vocabulary, filter_bytes)
    both_ways = F.expr("stack(2, word, near, near_n, near, word, n) as (word, other, other_n)")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best")
    near = pairs.select(both_ways).groupBy("word").agg(F.count("*").alias("n_near"), best)
    near = vocabulary.join(near, "word", "left").withColumn("form_n", -F.col("best.order"))
    is_form = F.col("form_n") >= times * F.col("n")
    near = near.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    near = work.keep(near, "near")

    # Each form occurs at least `times` times as often as the word before, which bounds the steps to a root.
    most, steps = vocabulary.agg(F.max("n")).first()[0] or 0, 0
    while least_count * times ** (1 << steps) <= most:
        steps += 1
    roots = near.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for step in range(steps):
        onward = roots.toDF("root", "next")
        roots = work.keep(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{step}")
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
