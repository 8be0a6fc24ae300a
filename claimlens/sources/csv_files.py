"""CSV files whose quoted fields may hold line breaks, read in parallel blocks.

A line that starts in the middle of a file may lie inside a quoted field, so a
reader cannot tell where its records begin. Here the double quotes of every
block of lines are counted first; their running count tells which blocks begin
within a field. Each block then joins its lines to records in one pass, in the
order of the scan and without a shuffle. Only what crosses the border of two
blocks is put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions.conform import NUMBER_PATTERN, null_missing
from claimlens.session import work_root
from claimlens.sources.tables import TableStore, digest, fingerprint

# Lines that form a block where lines come as rows of a table.
BLOCK_LINES = 100_000
# A longer record means that a quoted field was never closed.
RECORD_CHARACTERS = 64 << 20
PREVIEW_RECORDS = 5

# Pieces: a whole record, one that its block leaves open, and the rest of a record that an earlier block left open.
WHOLE, OPEN, REST = 0, 1, 2
_PIECES = "file_name string, block long, place long, piece int, record string"


def lines_of_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the CSV files at path: file_name, block (the offset of the scan's split) and line."""
    source = F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block")
    return spark.read.option("lineSep", "\n").text(path).select(*source, F.col("value").alias("line"))


def lines_in_blocks(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The same columns for files kept as rows of (file_name, line_no, line)."""
    rows = lines.select("file_name", F.expr(f"line_no div {block_lines}").alias("block"), "line_no", "line")
    rows = rows.repartition("file_name", "block").sortWithinPartitions("file_name", "block", "line_no")
    return rows.select("file_name", "block", "line")


def _blocks_within_quotes(lines: DataFrame) -> set[tuple[str, int]]:
    """The blocks that begin inside a quoted field: at most one entry for each split of the files."""
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    counted = lines.groupBy("file_name", "block").agg(F.sum(quotes).alias("quotes"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = counted.withColumn("before", F.sum("quotes").over(before)).where(F.col("before") % 2 == 1)
    return {(r.file_name, r.block) for r in inside.select("file_name", "block").toLocalIterator()}


class _Block:
    """Joins the lines of one block to records."""

    def __init__(self, file_name: str, block: int, within_quotes: bool):
        self.key = file_name, block
        self._records = 0
        self._quoted = within_quotes
        self._piece = REST if within_quotes else WHOLE
        self._held: list[str] = []
        self._held_place = -1

    def _rows(self, places: np.ndarray | list[int], pieces: list[int], texts: list[str] | pa.Array) -> pa.RecordBatch:
        file_name, block = self.key
        columns = [[file_name] * len(texts), [block] * len(texts), places, pieces, texts]
        names = [c.split()[0] for c in _PIECES.split(", ")]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.string()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        after = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + self._quoted) % 2 == 1
        before = np.append(self._quoted, after[:-1])
        blank = pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
        begins = ~before & ~blank
        places = self._records + np.cumsum(begins) - 1
        # Nearly all lines are records as they are; only those of records with line breaks are joined.
        whole = np.flatnonzero(begins & ~after)
        yield self._rows(places[whole], [WHOLE] * len(whole), lines.take(pa.array(whole)))
        joined = []
        for i in np.flatnonzero(before | after).tolist():
            if not self._held:
                self._held_place = int(places[i])
            self._held.append(lines[i].as_py())
            if not after[i]:
                joined.append((self._held_place, self._piece, "\n".join(self._held)))
                self._held, self._piece = [], WHOLE
        if joined:
            yield self._rows(*map(list, zip(*joined)))
        self._quoted, self._records = bool(after[-1]), int(places[-1]) + 1
        if sum(map(len, self._held)) > RECORD_CHARACTERS:
            raise ValueError(f"{self.key[0]}: a quoted field is not closed within {RECORD_CHARACTERS} characters")

    def end(self) -> Iterator[pa.RecordBatch]:
        if self._held:
            yield self._rows([self._held_place], [OPEN if self._piece == WHOLE else REST], ["\n".join(self._held)])


def record_pieces(lines: DataFrame) -> DataFrame:
    """Records, and pieces of those that cross blocks, from lines as :func:`lines_of_files` gives them.

    Columns: file_name, block, place (the record's number in its block), piece
    and record. Store them before use: :func:`records` reads them twice.
    """
    within_quotes = _blocks_within_quotes(lines)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            files, blocks = batch["file_name"].dictionary_encode(), batch["block"].to_numpy()
            new = np.append(True, (blocks[1:] != blocks[:-1]) | (np.diff(files.indices.to_numpy()) != 0))
            limits = [*np.flatnonzero(new[: len(blocks)]).tolist(), len(blocks)]
            for start, end in zip(limits[:-1], limits[1:]):
                key = files[start].as_py(), int(blocks[start])
                if current is None or current.key != key:
                    if current:
                        yield from current.end()
                    current = _Block(*key, key in within_quotes)
                yield from current.add(batch["line"].slice(start, end - start))
        if current:
            yield from current.end()

    return lines.mapInArrow(join, _PIECES)


def records(pieces: DataFrame) -> DataFrame:
    """file_name, block, place and record of every record that is not blank; the first of a file is its header."""
    whole = pieces.where(F.col("piece") == WHOLE).select("file_name", "block", "place", "record")
    # The rest of a record comes first in its block, and what the block leaves open comes last.
    order = F.struct("block", (F.col("piece") == OPEN).alias("last"))
    so_far = Window.partitionBy("file_name").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = pieces.where(F.col("piece") != WHOLE).withColumn("number", F.count_if(F.col("piece") == OPEN).over(so_far))
    parts = parts.groupBy("file_name", "number").agg(
        F.min("block").alias("block"),
        F.max("place").alias("place"),
        F.array_sort(F.collect_list(F.struct(order.alias("order"), "record"))).alias("parts"),
    )
    joined = parts.select("file_name", "block", "place", F.array_join("parts.record", "\n").alias("record"))
    return whole.unionByName(joined).withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def headers(found: DataFrame) -> DataFrame:
    """Each file's header record with its place: file_name, header_block and header."""
    first = found.where(F.col("place") == 0).groupBy("file_name").agg(F.min(F.struct("block", "record")).alias("first"))
    return first.select("file_name", F.col("first.block").alias("header_block"), F.col("first.record").alias("header"))


def _fields(record: Column, width: int) -> Column:
    """The first ``width`` fields of a record as an array; empty and absent fields are null."""
    schema = ", ".join(f"f{i} string" for i in range(width))
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "", "multiLine": "true"}
    parsed = F.from_csv(record, schema, options)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def _with_headers(found: DataFrame) -> tuple[DataFrame, int]:
    """The headers with their names as an array, and the number of names in the longest."""
    first = headers(found).withColumn("header", F.regexp_replace("header", "^\ufeff", ""))
    # No header has more fields than it has commas, plus one.
    commas = F.length("header") - F.length(F.replace("header", F.lit(","), F.lit("")))
    width = (first.agg(F.max(commas)).first()[0] or 0) + 1
    # A field added behind the last one tells where the header ends.
    names = _fields(F.concat("header", F.lit(",\u0001")), width + 1)
    names = F.slice(names, 1, (F.array_position(names, "\u0001") - 1).cast("int"))
    return first.withColumn("names", F.transform(names, lambda n: F.coalesce(n, F.lit("")))), width


def _data_records(found: DataFrame, first: DataFrame) -> DataFrame:
    is_header = (F.col("place") == 0) & (F.col("block") == F.col("header_block"))
    # A shuffle by file would send each file's records to a single task.
    return found.join(F.broadcast(first), "file_name").where(~is_header)


def read_table(found: DataFrame, file_column: str | None = None) -> DataFrame:
    """The data records as a table of text columns, and each row's file name in ``file_column`` if that is given.

    Columns are those of all headers, by lower-cased name; each file's fields
    are matched to them by name. Records may be shorter or longer than their
    header; missing fields are null.
    """
    first, width = _with_headers(found)
    names = first.select(F.posexplode("names").alias("at", "name")).groupBy(F.lower("name").alias("key"))
    names = names.agg(F.min(F.struct("at", "name")).alias("first")).where("key <> ''").orderBy("first").collect()
    lower = F.transform("names", lambda n: F.lower(n))
    places = F.array(*[F.array_position(lower, r.key).cast("int") for r in names])
    rows = _data_records(found, first.select("file_name", "header_block", places.alias("places")))
    rows = rows.select("file_name", "places", _fields(F.col("record"), width).alias("fields"))
    # Field 0 stands for a column that the file lacks.
    value = lambda i: F.when(F.col("places")[i] > 0, F.get("fields", F.col("places")[i] - 1))
    file_name = [F.col("file_name").alias(file_column)] if file_column else []
    return rows.select(*[value(i).alias(r["first"].name) for i, r in enumerate(names)], *file_name)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The CSV files at path as a table of text columns. Their records are stored once, until the files change."""
    store = TableStore(spark, f"{work_root(spark)}/claimlens/csv-records")
    build = lambda: record_pieces(lines_of_files(spark, path))
    return read_table(records(store.derive(digest(path), fingerprint(spark, path), build)))


def preview(found: DataFrame) -> DataFrame:
    """Per file and column: its number of records, missing values, the type that holds all values, and the first five.

    The type is bigint if all present values are whole numbers of 64 bits,
    double if they are decimal numbers, else string. Values that mean
    "missing" count as missing. Counts are combined before the shuffle, so a
    large file is summed up by all tasks that read it.
    """
    first, width = _with_headers(found)
    by_column = ["file_name", "position"]
    columns = first.select("file_name", F.posexplode("names").alias("position", "column_name"))
    data = _data_records(found, first.select("file_name", "header_block"))
    cells = data.select("file_name", "block", "place", F.posexplode(_fields(F.col("record"), width)).alias("position", "text"))
    cells = cells.withColumn("text", null_missing(F.col("text")))
    whole = F.col("text").rlike(r"^[+-]?[0-9]+\z") & F.col("text").try_cast("bigint").isNotNull()
    counts = cells.groupBy(*by_column).agg(
        F.count("*").alias("rows"),
        F.count("text").alias("present"),
        F.count_if(whole).alias("whole"),
        F.count_if(F.col("text").rlike(NUMBER_PATTERN)).alias("numbers"),
    )
    # A file's first records are among the first ones of its blocks; the header may be one of them.
    rank = F.row_number().over(Window.partitionBy(*by_column).orderBy("block", "place"))
    early = cells.where(F.col("place") <= PREVIEW_RECORDS).withColumn("rank", rank).where(F.col("rank") <= PREVIEW_RECORDS)
    # A list skips nulls, a list of structs keeps them.
    values = F.array_sort(F.collect_list(F.struct("rank", "text")))["text"]
    early = early.groupBy(*by_column).agg(values.alias("first_values"))
    kind = F.when(F.col("present") == F.col("whole"), "bigint").when(F.col("present") == F.col("numbers"), "double")
    return columns.join(counts, by_column, "left").join(early, by_column, "left").select(
        "file_name",
        (F.col("position") + 1).alias("position"),
        "column_name",
        F.coalesce(F.when(F.col("present") > 0, kind), F.lit("string")).alias("data_type"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("present", F.lit(0))).alias("missing"),
        F.coalesce("first_values", F.array().cast("array<string>")).alias("first_values"),
    )
