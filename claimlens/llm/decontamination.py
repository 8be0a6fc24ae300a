"""Find benchmark items in documents, even when their numbers, names and units were changed.

Texts become templates: numbers, units of measure and names turn into typed
placeholders, and several in a row into one, so that "Mary Ann" takes the place
of "Alice" and "twelve" that of "12". Capitals tell names, but a copy may have
lost them or hold nothing else, so every text also gives a second template, in
which names are ordinary words. Windows of five template tokens are joined by
hash.

Along one alignment of an item with a document, a changed value is normally
changed the same way everywhere. Where it is not, two equal values became
different ones or the match is a coincidence, so more of the item has to be found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.hashing import SubstringHasher, lower_case_table, mix, text_bytes, text_slices
from claimlens.llm.membership import bit_table, may_hold
from claimlens.llm.workspace import Workspace

WINDOW = 5
# Tokens of a window that must be plain words; windows with fewer say too little.
LEAST_WORDS = 2
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons pound pounds "
    "ounce ounces ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week "
    "weeks month months year years cent cents dollar dollars euro euros percent degrees watt watts volt volts"
).split()
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()

WORD, NUMBER, UNIT, NAME = range(4)
# The templates of a text: with names as placeholders, with names as words, and its lines as wholes.
_NAMED, _PLAIN, _WHOLE = range(3)
_WINDOWS = "key long, view int, place int, slots array<long>"

Windows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _word_hashes(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    return SubstringHasher(data, lower_case_table())(offsets[:-1], offsets[1:])


def typed_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, type, text number and line number of every token.

    Tokens are runs of letters, and numbers with their decimal or grouping marks; case is ignored in the hashes.
    """
    data, offsets = text_bytes(column)
    table = np.zeros(256, np.uint8)
    table[65:91] = table[97:123] = table[128:] = 1
    table[48:58] = 2
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = table[data]
    mark = np.zeros(len(data) + 2, bool)
    mark[1:-1] = (data == ord(".")) | (data == ord(","))
    kind[1:-1][mark[1:-1] & (kind[:-2] == 2) & (kind[2:] == 2)] = 2
    change = kind[1:] != kind[:-1]
    change[offsets] = True
    limits = np.flatnonzero(change)
    begin, end = limits[:-1], limits[1:]
    used = kind[begin + 1] > 0
    begin, end = begin[used], end[used]
    row = np.searchsorted(offsets, begin, "right") - 1
    line = row + np.searchsorted(np.flatnonzero(data == 10), begin)
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), row, line
    exact = SubstringHasher(data, lower_case_table())(begin, end)
    number = (kind[begin + 1] == 2) | np.isin(exact, _word_hashes(NUMBER_WORDS))
    first, second = data[begin], data[np.minimum(begin + 1, len(data) - 1)]
    # Capitals: A-Z, and the Latin ones from À to Þ, which UTF-8 writes as C3 80 to C3 9E.
    name = ((first >= 65) & (first < 91)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    after_number = np.zeros(len(begin), bool)
    after_number[1:] = number[:-1]
    unit = np.isin(exact, _word_hashes(UNITS)) & after_number
    return exact, np.select([number, unit, name], [NUMBER, UNIT, NAME], WORD), row, line


def template_windows(exact: np.ndarray, kind: np.ndarray, row: np.ndarray, view: int) -> Windows:
    """Key, view, text number, place and slot values of every window that says enough."""
    start = np.ones(len(kind), bool)
    start[1:] = (kind[1:] == WORD) | (kind[1:] != kind[:-1]) | (row[1:] != row[:-1])
    start = np.flatnonzero(start)
    values = np.add.reduceat(mix(exact), start) if len(start) else exact
    kind, row = kind[start], row[start]
    template = np.where(kind == WORD, values, kind.astype(np.uint64))
    place = np.arange(len(row)) - np.searchsorted(row, row)
    n = max(0, len(row) - WINDOW + 1)
    key, words = np.full(n, view, np.uint64), np.zeros(n, np.int64)
    for k in range(WINDOW):
        key = mix(key + template[k : n + k])
        words += kind[k : n + k] == WORD
    good = np.flatnonzero((row[:n] == row[WINDOW - 1 :][:n]) & (words >= LEAST_WORDS))
    slots = np.where(kind == WORD, np.uint64(0), values)
    return key[good], np.full(len(good), view), row[good], place[good], np.stack([slots[good + k] for k in range(WINDOW)], 1)


def whole_keys(exact: np.ndarray, row: np.ndarray, part: np.ndarray) -> Windows:
    """A single key, in the form of a window, for all tokens of each part (a line or a text)."""
    start = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
    place = (np.arange(len(part)) - np.searchsorted(part, part)).astype(np.uint64)
    key = mix(np.add.reduceat(mix(exact + mix(place)), start) + np.uint64(_WHOLE)) if len(start) else exact
    return key, np.full(len(start), _WHOLE), row[start], np.zeros(len(start), np.int64), np.zeros((len(start), WINDOW), np.uint64)


def _joined(parts: list[Windows]) -> Windows:
    return tuple(np.concatenate(columns) for columns in zip(*parts))


def document_windows(column: pa.Array) -> Windows:
    """All that an item could be found by: windows of both templates, every line, and every text."""
    exact, kind, row, line = typed_tokens(column)
    plain = np.where(kind == NAME, WORD, kind)
    views = [template_windows(exact, kind, row, _NAMED), template_windows(exact, plain, row, _PLAIN)]
    return _joined([*views, whole_keys(exact, row, line), whole_keys(exact, row, row)])


def item_windows(column: pa.Array) -> Windows:
    """The windows of both templates; items without any are looked for as a whole."""
    exact, kind, row, _ = typed_tokens(column)
    plain = np.where(kind == NAME, WORD, kind)
    views = _joined([template_windows(exact, kind, row, _NAMED), template_windows(exact, plain, row, _PLAIN)])
    short = ~np.isin(row, views[2])
    return _joined([views, whole_keys(exact[short], row[short], row[short])])


def _window_rows(schema: str, find, filter_table: np.ndarray | None = None):
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = find(part["text"])
                if filter_table is not None:
                    some = np.flatnonzero(may_hold(filter_table, found[0]))
                    found = tuple(column[some] for column in found)
                key, view, row, place, slots = found
                lists = pa.FixedSizeListArray.from_arrays(pa.array(slots.reshape(-1).view(np.int64)), WINDOW)
                own = [part[c].take(pa.array(row)) for c in part.schema.names if c != "text"]
                numbers = [pa.array(key.view(np.int64)), pa.array(view, pa.int32()), pa.array(place, pa.int32())]
                yield pa.record_batch([*own, *numbers, lists.cast(pa.list_(pa.int64()))], names=names)

    return run


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, work: Workspace, coverage: int = 75, inconsistent_coverage: int = 90
) -> DataFrame:
    """row_key, doc_id, item_id and covered (percent) for every document that holds a benchmark item.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; others are
    ignored. An item counts as held when at least ``coverage`` percent of its
    windows are found in alignments that change equal values equally, or
    ``inconsistent_coverage`` percent in any. Items of fewer than five template
    tokens, or without a window of two plain words, are held by texts that have
    them, but for case and punctuation, as a whole line or as the whole text.
    Null and empty texts hold and match nothing. row_key is ``xxhash64(doc_id, text)``.
    """
    schema = f"item_id long, {_WINDOWS}"
    items = work.keep(benchmark.select("item_id", "text").distinct().mapInArrow(_window_rows(schema, item_windows), schema), "items")
    table = bit_table(items, "key")
    items = items.withColumnsRenamed({"place": "item_place", "slots": "item_slots"})
    schema = f"row_key long, doc_id long, {_WINDOWS}"
    found = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    found = found.mapInArrow(_window_rows(schema, document_windows, table), schema).distinct().join(items, ["key", "view"])
    found = work.keep(found.withColumn("shift", F.col("place") - F.col("item_place")), "found")

    line = ["row_key", "item_id", "view", "shift"]
    slots = found.select(*line, F.explode(F.arrays_zip("item_slots", "slots")).alias("s")).where("s.slots <> 0").distinct()
    slots = slots.groupBy(*line, "s.item_slots").agg(F.count("*").alias("values"))
    changed = slots.where("values > 1").select(*line).distinct().withColumn("changed", F.lit(True))

    sizes = items.groupBy("item_id", "view").agg(F.countDistinct("item_place").alias("size"))
    held = found.join(changed, line, "left").groupBy("row_key", "doc_id", "item_id", "view", "item_place")
    held = held.agg(F.bool_or(F.col("changed").isNull()).alias("consistent"))
    held = held.groupBy("row_key", "doc_id", "item_id", "view").agg(F.count_if("consistent").alias("sure"), F.count("*").alias("all"))
    held = held.join(sizes, ["item_id", "view"])
    sure, either = (F.floor(F.col(c) * 100 / F.col("size")).cast("int") for c in ("sure", "all"))
    held = held.withColumn("covered", F.when(either >= inconsistent_coverage, either).otherwise(sure))
    held = held.groupBy("row_key", "doc_id", "item_id").agg(F.max("covered").alias("covered"))
    return held.where(F.col("covered") >= coverage)
