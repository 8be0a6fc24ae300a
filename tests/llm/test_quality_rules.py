"""Quality rules: measures against plain counting, and a cascade that gives the verdict of all rules."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from claimlens.llm import quality_rules as q


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    letters = sum(c.isascii() and c.isalpha() or not c.isascii() for c in text)
    return (
        len(words),
        sum(map(len, words)),
        letters,
        sum(c in "#*$%&|<>" for c in text),
        len(lines),
        len(lines) - len(set(lines)),
        sum(a == b for a, b in zip(words, words[1:])),
        len(again),
    )


MEASURES = [q.n_words, q.word_chars, q.n_letters, q.n_symbols, q.n_lines, q.n_dup_lines, q.n_stutters, q.n_repeat_words]


def texts() -> list[str | None]:
    """Made-up texts: plain ones, and ones with repeats, symbols or hardly a letter."""
    rng = random.Random(3)
    found = [None, "", " \n\t\n ", "one", "a b c d e f g h", "a b c d e f g h " * 2, "é漢字 🙂 ß x\n" * 40, "The the " * 30]
    for _ in range(300):
        words = [rng.choice("river mountain the of | and ### 12 water über stone".split()) for _ in range(rng.randrange(80))]
        if rng.random() < 0.3:
            words += words[3:20] * rng.randrange(3)
        if rng.random() < 0.3:
            words = [w for w in words if w.isalpha()] + [f"w{i}" for i in range(30)]
        found.append("".join(w + rng.choice("    \n\t") for w in words))
    return found


def test_measures_equal_plain_counting():
    made = texts()
    column = q.Texts(pa.array(made, pa.string()))
    assert list(zip(*(column(m).tolist() for m in MEASURES))) == [plain_measures(t) for t in made]
    some = np.arange(len(made)) % 3 == 1
    assert [column.keep(some)(m).tolist() for m in MEASURES] == [column(m)[some].tolist() for m in MEASURES]
    assert [q.Texts(column.keep(some).column)(m).tolist() for m in MEASURES] == [column(m)[some].tolist() for m in MEASURES]


def test_cascade_gives_the_verdict_of_all_rules(spark):
    made = texts()
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(made)], "doc_id long, text string, kept boolean")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        for sample in (0, 30, 10_000):
            rows = q.apply_rules(docs.coalesce(1), report=[q.n_words], sample_texts=sample).collect()
            assert len(rows) == len(made)
            for row in rows:
                alone = q.Texts(pa.array([made[row.doc_id]], pa.string()))
                against = {rule.name for rule in q.RULES if rule.rejects(alone)[0]}
                assert row.kept == (not against) and (row.rejected_by in against or row.kept)
                assert row.n_words == plain_measures(made[row.doc_id])[0]
            assert 20 < sum(r.kept for r in rows) < len(rows) - 20
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert q.apply_rules(docs.limit(0)).count() == 0


def test_order_is_by_rejections_per_second():
    rejected = np.array([[1, 1, 1, 0, 0], [1, 1, 0, 0, 0], [0, 0, 0, 1, 0], [0, 0, 0, 0, 0], [0, 0, 0, 0, 0]], bool)
    assert q.cascade_order(rejected, [1, 0.5, 1, 3, 2]) == [1, 0, 2, 4, 3]
