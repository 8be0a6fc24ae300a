"""Prepare a document table for training a language model.

``run`` applies the stages to documents.parquet of a folder. Each stage takes
(spark, docs, data_dir) and returns the documents it keeps, with the same
columns; the last one adds the token ids. Every stage's result is written and
read back, so a stopped executor never sets the run back further than a stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import decontamination, jaccard_join, line_dedup, quality, queries
from claimlens.llm.labelled import remainder
from claimlens.llm.workspace import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are more likely bad than good."""
    labels = queries.table(spark, data_dir, "labels").where(remainder(4) != 2)
    model = quality.train_quality(queries.table(spark, data_dir, "documents"), labels)
    return quality.score_quality(docs, model, "_quality").where("_quality >= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of all near-equal lines; documents that lose their whole text go."""
    cleaned = line_dedup.dedup_lines(docs, Workspace(spark, "lines"), column="_removed_lines")
    changed = F.col("_removed_lines") > 0
    cleaned = cleaned.where(~(changed & (F.trim("text") == "")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    found = jaccard_join.near_duplicates(docs, Workspace(spark, "shingles"))
    kept = found.where("keep").select(F.col("row_key").alias("_row_key")).distinct()
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    found = decontamination.find_benchmark_items(docs, queries.table(spark, data_dir, "benchmark"), Workspace(spark, "leaks"))
    leaks = found.select(F.col("row_key").alias("_row_key")).distinct()
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(leaks, "_row_key", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text, their number, and whether they decode to the text."""
    return queries.encode_and_decode(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that all stages keep, with their token ids."""
    work = Workspace(spark, "pipeline")
    docs = queries.table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
