"""The whole corpus pipeline: what it removes, what it keeps, and what it returns."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(3, 8))) for _ in range(400)]
    text = lambda: "\n".join(" ".join(pick.choices(vocabulary, k=14)) for _ in range(6))
    good = [text() for _ in range(40)]
    junk = [" ".join(pick.choices(["$$$", "zz9", "###", "click"], k=60)) for _ in range(40)]
    item, line = " ".join(pick.choices(vocabulary, k=25)), " ".join(pick.choices(vocabulary, k=12))
    leak, copy = f"{text()}\n{item}", good[0].replace("\n", " ")
    texts = [*good, *junk, leak, copy, f"{text()}\n{line}", f"{text()}\n{line}", None, ""]
    rows = [(i, t, "mine", "mine") for i, t in enumerate(texts)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, score string, removed_lines string"),
        "labels": spark.createDataFrame([(i, int(i < 40), 0) for i in range(80)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not set(found) & set(range(40, 81)), "junk and the leaked item go"
    assert set(range(1, 40)) <= set(found) and len(set(found) & {0, 81}) == 1
    assert (line in found[82].text) and (line not in found[83].text)
    assert all(r.round_trip and r.n_tokens == len(r.ids) and r.score == r.removed_lines == "mine" for r in found.values())
