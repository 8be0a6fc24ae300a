"""Near-duplicate lines across documents, by edit distance.

Two lines within ``edits`` edits of each other must agree in one of
``edits + 1`` segments, at nearly the same place. Every line is therefore
indexed under its own segments, and looks for the segments that a line of the
same or a slightly smaller length would have. Lines that meet are compared
with a bit-parallel edit distance that follows a band around the diagonal.

Segments and distances count characters (code points), in any script.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.components import components_by_keys
from claimlens.llm.hashing import SubstringHasher, mix, text_bytes, text_slices
from claimlens.llm.membership import bit_table, may_hold
from claimlens.llm.shared_keys import shared_keys
from claimlens.llm.workspace import Workspace

EDITS = 2
# Shorter lines (headings, single words) only repeat equal ones: two edits can turn a short line into another.
LEAST_BYTES = 24
# The seed of Spark's xxhash64, so that tasks name lines as SQL does.
_SEED = 42


def within(a: str, b: str, limit: int) -> bool:
    """Whether the edit distance of a and b is at most limit."""
    if abs(len(a) - len(b)) > limit:
        return False
    start, end = 0, min(len(a), len(b))
    while start < end and a[start : start + 64] == b[start : start + 64]:
        start += 64
    start = min(start, end)
    while start < end and a[start] == b[start]:
        start += 1
    a, b = a[start:], b[start:]
    size, width = len(a), 2 * limit + 1
    places: dict[str, int] = {}
    for row, character in enumerate(a, 1):
        places[character] = places.get(character, 0) | 1 << (row + limit)
    # Bit k of a column stands for row column - limit + k; up and down tell where the distance rises or falls there.
    full = (1 << width) - 1
    up, down, distance = full << limit & full, 0, min(size, limit)
    for column, character in enumerate(b, 1):
        match = places.get(character, 0) >> column & full
        level = ((match & up) + up ^ up | match | down) & full
        right = down | ~(level | up) & full
        left = level & up
        if column + limit <= size:
            distance += not level >> (width - 1)
        else:
            row = size - column + limit
            distance += (right >> row & 1) - (left >> row & 1)
        up = (left | ~(level >> 1 | right)) & full
        down = level >> 1 & right
    return distance <= limit


def line_limits(column: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, and where the lines of at least ``least`` bytes start and end."""
    data, offsets = text_bytes(column)
    breaks = np.flatnonzero(data == 10)
    begin, end = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([offsets[1:], breaks]))
    used = end - begin >= least
    return data, begin[used], end[used]


def character_limits(data: np.ndarray) -> np.ndarray:
    """Where each character of UTF-8 bytes starts, and the end of the last one."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def _names(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    return np.fromiter((xxhash.xxh64_intdigest(view[a:b], _SEED) for a, b in zip(begin.tolist(), end.tolist())), np.uint64, len(begin))


def segment(length: np.ndarray, number: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of a segment of lines of these lengths; longer segments come last."""
    size, longer = np.divmod(length, edits + 1)
    late = np.maximum(0, number - (edits + 1 - longer))
    return number * size + late, size + (number >= edits + 1 - longer)


def line_keys(data: np.ndarray, begin: np.ndarray, end: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the lines and the positions of their lines; lines within edits of each other share one."""
    hasher, limits = SubstringHasher(data), character_limits(data)
    begin, end = np.searchsorted(limits, begin), np.searchsorted(limits, end)
    length = end - begin
    for shorter in range(edits + 1):
        for number in range(edits + 1):
            place, size = segment(length - shorter, number, edits)
            for shift in range(max(-number, shorter - edits + number), min(number, shorter + edits - number) + 1):
                start = place + shift
                fits = np.flatnonzero((start >= 0) & (start + size <= length) & (size > 0))
                first = begin[fits] + start[fits]
                label = ((length - shorter) * (edits + 1) + number).astype(np.uint64)
                yield mix(hasher(limits[first], limits[first + size[fits]]) + mix(label[fits])), fits


def _entries(edits: int, least: int):
    def run(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in text_slices(batch):
            data, begin, end = line_limits(part["text"], least)
            names, first = np.unique(_names(data, begin, end), return_index=True)
            for keys, lines in line_keys(data, begin[first], end[first], edits):
                yield keys, names[lines]

    return run


def parities(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For 64 classes of character pairs, whether a line holds an odd number of them, as bits.

    One edit replaces at most two pairs by two others, so it changes at most four bits.
    """
    limits = character_limits(data)
    starts, sizes = limits[:-1], np.diff(limits)
    codes = data[starts].astype(np.uint64)
    for i in range(1, 4):
        longer = np.flatnonzero(sizes > i)
        codes[longer] = codes[longer] << np.uint64(8) | data[starts[longer] + i]
    begin, end = np.searchsorted(limits, begin), np.searchsorted(limits, end)
    bits = np.zeros(len(codes) + 1, np.uint64)
    pairs = codes[:-1] << np.uint64(32) | codes[1:]
    bits[1:-1] = np.uint64(1) << (mix(pairs) >> np.uint64(58))
    total = np.bitwise_xor.accumulate(bits)
    return total[end - 1] ^ total[begin]


def _candidate_lines(table: np.ndarray, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, begin, end = line_limits(part["text"], least)
                names, first = np.unique(_names(data, begin, end), return_index=True)
                wanted = may_hold(table, names)
                lines = [data[begin[i] : end[i]].tobytes() for i in first[wanted]]
                bits = parities(data, begin[first[wanted]], end[first[wanted]])
                columns = [pa.array(names[wanted].view(np.int64)), pa.array(lines, pa.binary()), pa.array(bits.view(np.int64))]
                yield pa.record_batch(columns, names=["node", "line", "parities"])

    return run


@F.arrow_udf(T.BooleanType())
def _close(a: pa.Array, b: pa.Array, limit: pa.Array) -> pa.Array:
    first, second = ([x.decode(errors="surrogateescape") for x in lines.to_pylist()] for lines in (a, b))
    return pa.array([within(x, y, n) for x, y, n in zip(first, second, limit.to_pylist())], pa.bool_())


def line_groups(docs: DataFrame, work: Workspace, edits: int = EDITS, least: int = LEAST_BYTES) -> DataFrame:
    """(node, component) for the lines that have a different line within ``edits`` edits; a node is xxhash64(line)."""
    keys = work.keep(shared_keys(docs.select("text"), _entries(edits, least)).distinct(), "keys")
    table = bit_table(keys.select("node").distinct(), "node")
    lines = docs.select("text").mapInArrow(_candidate_lines(table, least), "node long, line binary, parities long")
    lines = work.keep(lines.groupBy("node").agg(F.first("line").alias("line"), F.first("parities").alias("detail")), "lines")
    keys = work.keep(keys.join(lines.select("node", "detail"), "node").select("key", "node", "detail"), "detailed-keys")

    def may_link(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b)) <= 4 * edits

    def verify(pairs: DataFrame) -> DataFrame:
        a, b = (lines.select(F.col("node").alias(x), F.col("line").alias(f"{x}_line")) for x in "ab")
        return pairs.join(a, "a").join(b, "b").where(_close("a_line", "b_line", F.lit(edits)))

    return components_by_keys(keys, verify, work, "lines", may_link)


def dedup_lines(
    docs: DataFrame, work: Workspace, edits: int = EDITS, least: int = LEAST_BYTES, column: str = "removed_lines"
) -> DataFrame:
    """docs with repeated lines removed and, as ``column``, how many each row lost.

    Of all lines that are equal or linked by steps of at most ``edits`` edits,
    the first one stays: the one of the smallest doc_id (nulls last), then the
    earliest in its text. Rows equal in doc_id and text count as one document.
    Lines shorter than ``least`` bytes are only compared for equality, and
    stay if they are blank. Null texts stay null; a text may
    become empty. A column of docs that has the name of the new one is replaced.
    """
    groups = line_groups(docs, work, edits, least)
    row_key = F.xxhash64("doc_id", "text")
    lines = docs.select("doc_id", row_key.alias("row_key"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.where((F.octet_length("line") >= least) | F.col("line").rlike(r"\S"))
    lines = work.keep(lines.select("doc_id", "row_key", "place", F.xxhash64("line").alias("node")), "places")
    labelled = lines.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "place")
    first = labelled.groupBy("component").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1")
    is_first = (F.col("row_key") == F.col("first.row_key")) & (F.col("place") == F.col("first.place"))
    extra = labelled.join(first, "component").where(~is_first)
    extra = extra.groupBy("row_key").agg(F.collect_set("place").alias("_places")).withColumnRenamed("row_key", "_row_key")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_places", i))
    marked = docs.withColumn("_row_key", row_key).join(extra, "_row_key", "left")
    text = F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == "text" else marked[c] for c in docs.columns if c != column]
    return marked.select(*columns, F.coalesce(F.size("_places"), F.lit(0)).alias(column))
