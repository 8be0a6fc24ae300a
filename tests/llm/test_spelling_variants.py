"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from claimlens.llm.spelling_variants import spelling_variants
from claimlens.llm.workspace import Workspace


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts: list[str | None], least_letters: int, times: int) -> dict[str, tuple]:
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= least_letters)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found[word] = (counts[word], len(near[word]), form[word], counts.get(form[word]), root)
    return found


def texts() -> list[str | None]:
    """Made-up words with slips, in frequencies from 2 to 600."""
    rng = random.Random(11)
    words = []
    for _ in range(40):
        word = "".join(rng.choice("aabcdeé") for _ in range(rng.randrange(5, 9)))
        count = 400
        while count >= 2:
            words += [word] * count
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abzß÷") + word[at + rng.randrange(2) :]])
            count //= rng.choice([1, 3, 10, 11])
            if rng.random() < 0.1:
                break
    rng.shuffle(words)
    joined = [rng.choice(" ,1\n").join(words[i : i + 50]) for i in range(0, len(words), 50)]
    long = "abcdefg" * 30_000
    return [*joined, None, "", "!?", "ÀÉÎ naïveté NAïVETé NAÏVETÉ", f"{long} {long} {long[1:]}", long[1:], "漢字漢字漢字漢字 " * 3]


@pytest.mark.parametrize("filter_bytes", [32 << 20, 1600])
def test_variants_equal_the_comparison_of_all_pairs(spark, filter_bytes):
    made = texts()
    docs = spark.createDataFrame([(t, 1) for t in made], "text string, n int")
    found = spelling_variants(docs, Workspace(spark, "test"), 5, 2, 3, filter_bytes).collect()
    want = brute_force(made, 5, 3)
    assert len(found) == len(want) > 100
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == want
    assert any(r.form and r.root != r.form for r in found)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("once",)], "text string")
    for empty in (docs, docs.limit(0)):
        assert spelling_variants(empty, Workspace(spark, "test")).count() == 0
