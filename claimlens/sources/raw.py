"""Raw claim deliveries: column matching, conforming and inspection.

A delivery's columns are matched to the 43 raw columns by lower-cased name
(never trimmed); raw columns with no match are null and extra columns are
dropped. Values are conformed with the column functions of
:mod:`claimlens.functions.conform`. Everything is one narrow projection over
the scan: no shuffle, and Parquet reads only the matched columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.conform import conform_value
from claimlens.schema import RAW_COLUMNS, RAW_NAMES
from claimlens.sources import csv_files


def match_columns(delivered: list[str]) -> dict[str, str | None]:
    """Map each raw column name to the first delivered name that lower-cases to it."""
    found: dict[str, str | None] = {name: None for name in RAW_NAMES}
    for name in delivered:
        key = name.lower()
        if key in found and found[key] is None:
            found[key] = name
    return found


def conform(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 43 conformed raw columns of a text delivery, plus ``keep`` columns unchanged."""
    matched = match_columns(df.columns)
    cols: list[Column] = []
    for name, dtype in RAW_COLUMNS:
        source = matched[name]
        if source is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(conform_value(F.col(f"`{source}`").cast(T.StringType()), dtype).alias(name))
    return df.select(*cols, *[F.col(f"`{k}`") for k in keep])


# Below this estimated size a single-split input is conformed where it is:
# spreading it would cost more than the work it shares out.
SPREAD_MIN_BYTES = 4 << 20


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread evenly over the session's parallelism when its scan yields fewer splits.

    A delivery in one unsplittable file (one Parquet row group, a compressed
    CSV) scans as a single task; conforming 43 columns per row is the heavy
    part of loading, so such input is spread before it when it is larger than
    :data:`SPREAD_MIN_BYTES`. Input that already has at least as many splits
    as cores is left as it is: no shuffle. Rows are dealt by their number in the
    scan; dealing them round-robin would sort each split whole before it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(cores, F.monotonically_increasing_id()) if size >= SPREAD_MIN_BYTES else df


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """A delivery as stored: Parquet when the name ends in .parquet (any case), else CSV files with headers, as text."""
    if path.rstrip("/").lower().endswith(".parquet"):
        return spread(spark.read.parquet(path))
    return csv_files.read_files(spark, path)


def ingest(spark: SparkSession, path: str) -> DataFrame:
    """Load a claim delivery into the typed 43-column raw layout, repeats kept."""
    return conform(read_delivery(spark, path))


def ingest_late(spark: SparkSession, path: str) -> DataFrame:
    """Load a late delivery into the raw layout, keeping its batch and receipt time."""
    df = read_delivery(spark, path)
    keep = tuple(c for c in ("received_ts", "source_batch") if c in df.columns)
    return conform(df, keep=keep)


def header_report(spark: SparkSession, delivered: list[str]) -> DataFrame:
    """One row per expected or delivered column: matched, missing or extra.

    Works on the header only (a list of names), so it costs no scan of the data.
    """
    expected = set(RAW_NAMES)
    rows: dict[str, tuple[str, str | None, str]] = {}
    for name in delivered:
        key = name.lower()
        if key in expected:
            rows.setdefault(key, (key, name, "matched"))
        else:
            rows.setdefault(key, (key, name, "extra"))
    for name in RAW_NAMES:
        rows.setdefault(name, (name, None, "missing"))
    schema = "column_name string, delivered_as string, status string"
    return spark.createDataFrame(sorted(rows.values()), schema)


def dataset_preview(df: DataFrame) -> DataFrame:
    """Each stored column's position, name and Spark type, with the dataset's row count."""
    spark = df.sparkSession
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    layout = spark.createDataFrame(fields, "position int, column_name string, data_type string")
    total = df.select(F.count(F.lit(1)).alias("rows"))
    return layout.crossJoin(F.broadcast(total))
