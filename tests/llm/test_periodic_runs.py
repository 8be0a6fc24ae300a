"""Periodic runs against a search that tries every start and period."""

from __future__ import annotations

import random

import numpy as np

from claimlens.llm.periodic_runs import collapse_runs, periodic_runs


def every_run(words: list, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // least_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least_words, least_repeats * period):
                stretch = words[start : start + length]
                smaller = (all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, period))
                if not any(smaller):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_the_full_search():
    rng = random.Random(5)
    for trial in range(400):
        words = [rng.randrange(2 + trial % 4) for _ in range(rng.randrange(60))]
        for _ in range(trial % 3):
            piece = [rng.randrange(3) for _ in range(1 + rng.randrange(9))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (piece * 9)[: rng.randrange(len(piece) * 9)]
        for least_words, least_repeats in ((1, 3), (12, 3), (6, 4)):
            runs = periodic_runs(np.array(words, np.int32), least_words, least_repeats)
            assert [tuple(r) for r in runs.tolist()] == every_run(words, least_words, least_repeats)


def test_documents(spark):
    phrase = "to be or\tnot "
    texts = [
        None,
        "",
        " \n\t ",
        "one two three",
        "a " * 40,
        "before " + phrase * 8 + "after all",
        "The the " * 12,
        "é è " * 15 + "x " * 30,
        ("long period " + " ".join(f"w{i}" for i in range(500)) + " ") * 3,
        "a " * 23,
        "a " * 40,
    ]
    docs = spark.createDataFrame([(i % 10, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    rows = collapse_runs(docs.coalesce(1)).collect()
    assert [r.doc_id for r in rows] == [i % 10 for i in range(len(texts))]
    for row, text in zip(rows, texts):
        words = [w.decode() for w in (text or "").encode().split()]
        want = every_run(words, 24, 3) if len(words) < 900 else [(0, len(words), len(words) // 3)]
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == collapsed(words, want)
    assert collapse_runs(docs.limit(0)).count() == 0
