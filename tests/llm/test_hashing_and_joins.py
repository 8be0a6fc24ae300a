"""Shingle join, vector dedup and line dedup against brute force on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from claimlens.llm import embedding_dedup, jaccard_join, line_dedup
from claimlens.llm.workspace import Workspace


def components(ids, linked):
    """Smallest id reachable from each position, by plain search."""
    label = list(ids)
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    return label


def word_sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 6)))
    passage = [word() for _ in range(30)]
    out = [None, "", " \n ", "One two", "one TWO", "a b c d e", "x" * 5000]
    for _ in range(12):
        base = [word() for _ in range(draw.randint(20, 80))]
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    out += [" ".join(passage + [word() for _ in range(draw.randint(0, 14))]) for _ in range(25)]
    return out + out[-3:]


def test_shingle_join_equals_brute_force(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, component int")
    found = jaccard_join.near_duplicates(docs, Workspace(spark, "test")).orderBy("doc_id").collect()
    sets = [word_sets(t) for t in texts]
    linked = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    assert [r.n_shingles for r in found] == [len(s) for s in sets]
    assert [r.component_id for r in found] == components(range(len(sets)), linked)
    assert [r.keep for r in found] == [r.doc_id == r.component_id for r in found]


def test_index_keys_meet_for_every_linked_pair():
    draw = np.random.default_rng(5)
    universe = np.sort(draw.integers(1, 1 << 60, 400).astype(np.uint64))
    counts = np.arange(400) + 1
    for _ in range(300):
        base = draw.random(400) < draw.uniform(0.05, 0.5)
        other = base ^ (draw.random(400) < 0.06 * base.mean())
        both, either = (base & other).sum(), (base | other).sum()
        if both and 100 * both >= 75 * either:
            keys = [
                dict(zip(*(x.tolist() for x in jaccard_join.index_keys(universe[s], counts[s], int(s.sum()), 75, frequent=150))))
                for s in (base, other)
            ]
            assert any(min(keys[0][k], keys[1][k]) >= both for k in keys[0].keys() & keys[1].keys())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.near_duplicates(docs, Workspace(spark, "test")).count() == 0
    assert line_dedup.dedup_lines(docs, Workspace(spark, "test")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_duplicate_vectors(vectors, Workspace(spark, "test")).count() == 0


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 16))
    good = [(c + draw.normal(size=16) * s).tolist() for c in centres for s in (0, 0.05, 0.1, 0.3)] + [centres[0].tolist()] * 3
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0]]
    rows = [(i, v, "clash") for i, v in enumerate(good + odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, weight string")
    found = embedding_dedup.near_duplicate_vectors(vectors, Workspace(spark, "test")).orderBy("vec_id").collect()
    unit = np.array(good) / np.linalg.norm(good, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    assert [r.n_links for r in found] == near.sum(1).tolist() + [0] * len(odd)
    label = components(range(len(good)), list(zip(*np.nonzero(near))))
    assert [r.component_id for r in found] == label + list(range(len(good), len(rows)))
    assert [r.kept for r in found] == [r.component_id == r.vec_id for r in found]


def test_large_group_that_differs_in_few_directions_keeps_its_links(spark):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(1200, 256))
    vectors[:500] = vectors[0]
    vectors[:500, :8] += draw.normal(size=(500, 8)) * 1.2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(len(vectors), [1.0] * 1536)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = embedding_dedup.near_duplicate_vectors(table, Workspace(spark, "test")).orderBy("vec_id").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.95).sum(1) - 1
    assert near.sum() > 100_000
    assert sum(r.n_links for r in found) == near.sum()
    assert [r.n_links for r in found] == [*near.tolist(), 0]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def edited(draw, line, edits):
    line = list(line)
    for _ in range(edits):
        place = draw.randint(0, len(line) - 1)
        line[place : place + draw.randint(0, 1)] = draw.choice(["", "x", "b"])
    return "".join(line)


def test_banded_distance_and_shared_keys():
    draw = random.Random(2)
    for _ in range(3000):
        a = "".join(draw.choices(draw.choice(["ab c", "aé漢🙂"]), k=draw.randint(4, 14)))
        b = edited(draw, a, draw.randint(0, 4))
        limit = draw.randint(0, 3)
        assert line_dedup.within(a, b, limit) == (distance(a, b) <= limit)
        if b and distance(a, b) <= limit < min(len(a), len(b)):
            keys, bits = [], []
            for line in (a, b):
                data = np.frombuffer(line.encode(), np.uint8)
                found = line_dedup.line_keys(data, np.array([0]), np.array([len(data)]), limit)
                keys.append({k for part, _ in found for k in part.tolist()})
                bits.append(int(line_dedup.parities(data, np.array([0]), np.array([len(data)]))[0]))
            assert keys[0] & keys[1]
            assert (bits[0] ^ bits[1]).bit_count() <= 4 * limit


def test_lines_equal_brute_force(spark):
    draw = random.Random(4)
    bases = ["".join(draw.choices("abcdefgh ", k=draw.randint(26, 60))).strip() or "x" for _ in range(15)]
    bases += ["".join(draw.choices(letters, k=30)) for letters in ("éèüñçaeo ", "漢字仮名交文章行") for _ in range(5)]
    lines = lambda: [edited(draw, draw.choice(bases), draw.randint(0, 3)) for _ in range(draw.randint(1, 4))]
    texts = ["\n".join(lines() + ["short", " "]) for _ in range(25)] + [None, "", "\n\n", "short", "shore\nshort"]
    texts += ["le café du village est fermé", "le cafe du village est ferme", "一二三四五六七八九十百千", "一二三四〇六七八九〇百千"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, place string")
    found = line_dedup.dedup_lines(docs, Workspace(spark, "test"), edits=2).orderBy("doc_id").collect()
    all_lines = [(d, p, x) for d, t in enumerate(texts) for p, x in enumerate((t or "").split("\n")) if x.strip()]
    linked = lambda a, b: a == b or min(len(a.encode()), len(b.encode())) >= 24 and distance(a, b) <= 2
    close = [(i, j) for i in range(len(all_lines)) for j in range(i) if linked(all_lines[i][2], all_lines[j][2])]
    label = components(range(len(all_lines)), close)
    gone = {all_lines[i][:2] for i in range(len(label)) if label[i] != i}
    for row, text in zip(found, texts):
        kept = None if text is None else "\n".join(x for p, x in enumerate(text.split("\n")) if (row.doc_id, p) not in gone)
        assert row.text == kept
        assert row.removed_lines == sum(d == row.doc_id for d, _ in gone)
        assert row.place == "clash"
