"""Stretches of words that repeat with one period, as broken generators and templates leave them.

Every place of a text gets a name for the 1, 2, 4, 8, ... words that start
there, a dictionary of basic factors: equal names stand for equal words. In a
run of period p, the factor of the first power of two of at least p words comes
back after exactly p words, again and again. So where a factor's next
occurrence is at most twice its length away, that distance is proposed as a
period. The names then tell, in one step per power of two, how far the
repetition reaches to both sides. Numpy does this for many texts at once, in
time that grows with the number of words and not with the length of the runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimlens.llm.hashing import text_slices

_RESULT = "doc_id {}, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def name_factors(words: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Names of the factors of 1, 2, 4, ... words from every place, and the distance to each factor's next occurrence.

    ``words`` holds codes from 0 on; negative codes differ from every other
    word. Factors that occur once are named by their place, below 0, and have
    distance 0. The last level is the longest at which any factor repeats.
    """
    names, gaps, size = [], [], 1
    places = np.flatnonzero(words >= 0)
    keys = words[places].astype(np.int64)
    while len(places):
        order = np.argsort(keys, kind="stable")
        sorted_keys, places = keys[order], places[order]
        again = sorted_keys[1:] == sorted_keys[:-1]
        if not again.any():
            break
        name, gap = -1 - np.arange(len(words), dtype=np.int32), np.zeros(len(words), np.int32)
        shared = np.append(again, False) | np.append(False, again)
        name[places[shared]] = np.cumsum(np.append(True, ~again))[shared]
        gap[places[:-1][again]] = (places[1:] - places[:-1])[again]
        names.append(name)
        gaps.append(gap)
        # The next factors are made of two that repeat, one after the other.
        places = np.flatnonzero(name[:-size] >= 0) if size < len(words) else places[:0]
        places = places[name[places + size] >= 0]
        keys = name[places] * np.int64(len(words) + 1) + name[places + size]
        size *= 2
    return names, gaps


def _reach(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words from each left place on equal those from the right one on (step 1), or up to it (step -1)."""
    total = np.zeros(len(left), np.int64)
    for level in range(len(names) - 1, -1, -1):
        size, name = 1 << level, names[level]
        a, b = (left + total, right + total) if step > 0 else (left - total - size, right - total - size)
        inside = (a >= 0) & (b < len(name))
        equal = name[np.where(inside, a, 0)] == name[np.where(inside, b, 0)]
        total += size * (equal & inside)
    return total


def periodic_runs(words: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """(start, length, period) of every maximal run, by start and then period."""
    names, gaps = name_factors(words)
    found = [np.zeros((0, 3), np.int64)]
    for level, gap in enumerate(gaps):
        near = np.where(gap <= 2 << level, gap, 0)
        # Neighbouring places with one distance belong to the same run.
        place = np.flatnonzero((near > 0) & (near != np.append(0, near[:-1])))
        period = near[place].astype(np.int64)
        back = _reach(names, place, place + period, -1)
        length = back + _reach(names, place, place + period, 1) + period
        long = length >= np.maximum(least_words, least_repeats * period)
        found.append(np.stack([place - back, length, period], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array, least_words: int, least_repeats: int) -> tuple[pa.Array, pa.Array]:
    """The runs of every text, and the texts without the repeats."""
    split = [(text or b"").split() for text in texts.cast(pa.binary()).to_pylist()]
    ends = np.cumsum([len(words) + 1 for words in split])
    starts = np.append(0, ends[:-1])
    # A null after each text differs from all words, so no run crosses it.
    words = pa.array([word for words in split for word in (*words, None)], pa.binary())
    codes = words.dictionary_encode().indices.fill_null(-1).to_numpy()
    runs = periodic_runs(codes, least_words, least_repeats)
    row = np.searchsorted(ends, runs[:, 0], "right")
    depth = np.zeros(len(codes) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(depth) == 0
    changed = set(row.tolist())
    collapsed = [
        b" ".join([w for w, keep in zip(words, kept[starts[i] :].tolist()) if keep] if i in changed else words)
        for i, words in enumerate(split)
    ]
    fields = [pa.array(c) for c in (runs[:, 0] - starts[row], runs[:, 1], runs[:, 2])]
    limits = pa.array(np.searchsorted(row, np.arange(len(split) + 1)), pa.int32())
    per_text = pa.ListArray.from_arrays(limits, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return per_text, pa.array(collapsed, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """doc_id, the periodic runs of each whole text, and the text with only the first period of every run.

    A run is a stretch of words with smallest period ``period`` that holds at
    least ``least_repeats`` periods and ``least_words`` words, and that no word
    beside it continues. Words are separated by ASCII white space and compared
    as they are; ``start`` counts from 0. ``collapsed`` joins the words that
    stay with single spaces.

    ``docs`` needs columns doc_id and text; others are ignored. Null, empty
    and blank texts have no runs and an empty ``collapsed``. Repeated rows are
    each answered. Memory grows with the longest text, not with the table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                runs, collapsed = _collapse(part["text"], least_words, least_repeats)
                yield pa.record_batch([part["doc_id"], runs, collapsed], names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, _RESULT.format(kind))
