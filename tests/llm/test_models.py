"""Language, toxicity and quality models on held-out rows; benchmark items in changed form."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import language_id, line_dedup, quality, queries, sentencepiece_codec, toxicity
from claimlens.llm.workspace import Workspace


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_languages_on_held_out_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    held = queries.languages(spark, folder).where("held_out").join(docs, "doc_id")
    right, total = held.select(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * total > 0


@pytest.mark.parametrize("query, label, least", [("toxic_documents", "toxic", 0.9), ("document_quality", "quality", 0.9)])
def test_labels_on_held_out_rows(spark, folder, query, label, least):
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} is not null")
    scored = getattr(queries, query)(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert scored["score"].between(0, 1).all()
    assert (scored["predicted"] == scored[label]).mean() >= least


def test_odd_texts_and_no_labels(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 34 !!", "x"), (None, "plain words", "x"), (5, "long " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    docs = docs.withColumnRenamed("score", "lang")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).where("score between 0 and 1").count() == 5
    assert quality.score_quality(docs, quality.train_quality(docs, labels)).where("score between 0 and 1").count() == 5
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, language_id.train_languages(docs)).collect()}
    assert (found[1], found[2], found[3], found[5]) == ("und", "und", "und", "x")


def test_codewords_are_apart():
    for languages in (2, 4, 9, 30):
        codes = language_id.codewords(languages)
        apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(apart) >= max(1, codes.shape[1] // 5)


def test_folding_and_exceptions():
    model = toxicity.ToxicityModel({" idiot": 3.0, " trash ": 2.0}, ("trash can",))
    automaton = model.automaton()
    # The first two words imitate letters with digits and with Cyrillic signs.
    for text in ("such an 1d10t", "such an іdіоt", "such an IDIOT"):
        assert toxicity.evidence(toxicity.fold(text), automaton) > 0
    assert toxicity.evidence(toxicity.fold("put it in the trash can now"), automaton) == 0
    assert toxicity.evidence(toxicity.fold("this is trash indeed"), automaton) > 0
    assert toxicity.evidence(toxicity.fold("idiot " + "word " * 500), automaton) < toxicity.evidence(toxicity.fold("idiot"), automaton)


def test_disguised_words_are_folded():
    # An accented letter, a Cyrillic one, a separate accent, a zero-width space and full-width letters.
    for text in ("id\u00edot", "idio\u0442", "idi\u0301ot", "idi\u200bot", "\uff49\uff44\uff49\uff4f\uff54"):
        assert toxicity.fold(text) == " idiot "


def test_columns_with_clashing_names_are_replaced(spark):
    docs = spark.createDataFrame([(1, "some plain text", "mine")], "doc_id long, text string, other string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    piece_file = sentencepiece_codec.load_model(queries.tokenizer_path("piece_bpe_32k.model"))
    named = lambda name: docs.withColumnRenamed("other", name)
    results = {
        "score": toxicity.score_toxicity(named("score"), toxicity.train_toxicity(docs, labels)),
        "lang_pred": language_id.identify_languages(
            named("lang_pred"), language_id.train_languages(docs.limit(0).withColumnRenamed("other", "lang"))
        ),
        "removed_lines": line_dedup.dedup_lines(named("removed_lines"), Workspace(spark, "test")),
        "ids": sentencepiece_codec.encode(named("ids"), piece_file, Workspace(spark, "test")),
    }
    for name, result in results.items():
        assert result.columns.count(name) == 1 and result.first()[name] != "mine"
    kept = toxicity.score_toxicity(named("evidence"), toxicity.train_toxicity(docs, labels)).first()
    assert kept.evidence == "mine"


def test_fitting_quality_takes_little_more_memory_than_its_features():
    draw = np.random.default_rng(3)
    numbers = np.concatenate([draw.choice(1 << quality.FEATURE_BITS, 5000, replace=False) for _ in range(400)])
    counts, good = np.full(400, 5000), np.arange(400) // 7 % 2
    tracemalloc.start()
    model = quality.fit(numbers, counts, good)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 * len(numbers)
    train = np.arange(400) % 5 > 0
    assert ((model.values(numbers, counts) > 0) == good)[train].all()
