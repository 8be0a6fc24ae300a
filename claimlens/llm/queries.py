"""The corpus operators, applied to a folder of tables.

Each function takes a session and the folder with documents.parquet,
labels.parquet, pages.parquet, benchmark.parquet and embeddings.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    quality,
    quality_rules,
    sentencepiece_codec,
    token_records,
    toxicity,
    warc,
)
from claimlens.llm.labelled import remainder
from claimlens.llm.workspace import Workspace

END_OF_TEXT = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _test_rows(modulus: int, value: int) -> Column:
    return F.coalesce(remainder(modulus) == value, F.lit(False))


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat, up to two edits, a line elsewhere."""
    docs = table(spark, data_dir, "documents")
    return line_dedup.dedup_lines(docs, Workspace(spark, "lines")).select("doc_id", "removed_lines", "text")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """docs with the piece ids of their text, their number, and whether decoding gives the text back."""
    model = sentencepiece_codec.load_model(tokenizer_path("piece_bpe_32k.model"))
    encoded = sentencepiece_codec.encode(docs, model, Workspace(docs.sparkSession, "pieces"), round_trip="round_trip")
    return encoded.withColumn("n_tokens", F.size("ids"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of all documents, and whether they decode to the same text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs).select("doc_id", "n_tokens", "round_trip", "ids")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written as binary records and read back: place, number and checksum."""
    docs = table(spark, data_dir, "documents")
    index = token_records.write_token_records(
        docs, Workspace(spark, "tokens"), tokenizer_path("byte_bpe_50k.json"), END_OF_TEXT
    )
    return token_records.token_digests(index)


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives and read back: size, digest and kind of every record."""
    work = Workspace(spark, "warc")
    records = warc.read_warc(warc.write_warc(table(spark, data_dir, "pages"), work), work)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = language_id.train_languages(docs.where(remainder(5) != 0))
    found = language_id.identify_languages(docs.select("doc_id", "text", _test_rows(5, 0).alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "ambiguous")


def _labelled_scores(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a lexicon learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", _test_rows(4, 2).alias("held_out"))
    labels = table(spark, data_dir, "labels").where(remainder(4) != 2)
    return _labelled_scores(toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)), 0.3)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by a model fitted on three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", _test_rows(4, 2).alias("held_out"))
    labels = table(spark, data_dir, "labels").where(remainder(4) != 2)
    return _labelled_scores(quality.score_quality(docs, quality.train_quality(docs, labels)), 0.7)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure of every document, and whether they keep it."""
    report = [
        quality_rules.n_words,
        quality_rules.word_chars,
        quality_rules.n_symbols,
        quality_rules.n_dup_lines,
        quality_rules.n_repeat_words,
    ]
    found = quality_rules.apply_rules(table(spark, data_dir, "documents"), report=report)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select("doc_id", *[m.__name__ for m in report], base_failed.alias("base_failed"), "kept")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and survivor of every embedding at a cosine of at least 0.95."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"), Workspace(spark, "vectors"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document that shares three quarters of its five-word shingles with another."""
    found = jaccard_join.near_duplicates(table(spark, data_dir, "documents"), Workspace(spark, "shingles"))
    return found.select("doc_id", "n_shingles", "component_id", "keep")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and the share of it that they hold."""
    docs, benchmark = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_items(docs, benchmark, Workspace(spark, "leaks")).select("doc_id", "item_id", "covered")
