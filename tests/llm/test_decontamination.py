"""Benchmark items in changed copies, against a plain comparison of every document with every item."""

from __future__ import annotations

import random
import re
from itertools import groupby

from claimlens.llm.decontamination import NUMBER_WORDS, UNITS, find_benchmark_items
from claimlens.llm.workspace import Workspace

QUESTION = (
    "Last summer Alice sold 12 apples for 3 euros each, then gave 12 pears to a neighbour of Alice. "
    "How much did she earn in 5 days?"
)


def found_in(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'clash' AS item_id", "0 AS view")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string").selectExpr("*", "'clash' AS doc_id")
    rows = find_benchmark_items(docs, benchmark, Workspace(spark, "test")).collect()
    return {(r.doc_id, r.item_id): r.covered for r in rows}


def test_changed_questions_are_found(spark):
    changed = [
        QUESTION,
        QUESTION.lower(),
        QUESTION.upper(),
        QUESTION.replace("Alice", "Mary Ann"),
        QUESTION.replace("12", "twelve"),
        QUESTION.replace("gave 12", "gave 17"),
        "Intro words here. " + QUESTION.replace("12", "40").replace("3 euros", "7 dollars") + " And more.",
        QUESTION,
    ]
    clean = [None, "", "How much did she earn in the garden?", "Alice sold apples last summer.", "12 12 12 12 12 12"]
    assert {doc for doc, _ in found_in(spark, changed + clean, [QUESTION, None, ""])} == set(range(len(changed)))
    assert found_in(spark, changed, []) == found_in(spark, [], [QUESTION]) == {}


def test_short_items_are_found_as_lines(spark):
    texts = ["Too short", "first line\n  TOO short!\nlast line", "this is too short a text", "12 + 5 = 17", "12 + 5 = 18"]
    assert set(found_in(spark, texts, ["Too short", "12 + 5 = 17"])) == {(0, 0), (1, 0), (3, 1)}


def template(text: str, names: bool) -> list[tuple[str, tuple]]:
    tokens = re.findall(r"[0-9]+(?:[.,][0-9]+)*|[^\W\d_]+", text)
    typed, previous = [], ""
    for token in tokens:
        low = token.lower()
        number = token[0].isdigit() or low in NUMBER_WORDS
        kind = "#number" if number else "#unit" if low in UNITS and previous == "#number" else "#name" if token[0].isupper() else low
        previous = kind
        typed.append((low if kind == "#name" and not names else kind, low))
    runs = [(kind, list(run)) for kind, run in groupby(typed, key=lambda t: t[0])]
    return [
        entry
        for kind, run in runs
        for entry in ([(kind, tuple(sorted(v for _, v in run)))] if kind[0] == "#" else [(kind, ()) for _ in run])
    ]


def share(doc: str, item: str, names: bool) -> int:
    a, b = template(doc, names), template(item, names)
    says = lambda w: sum(kind[0] != "#" for kind, _ in w) >= 2
    cut = lambda t: [(i, t[i : i + 5]) for i in range(len(t) - 4) if says(t[i : i + 5])]
    lines: dict[int, list] = {}
    for i, x in cut(b):
        for j, y in cut(a):
            if [k for k, _ in x] == [k for k, _ in y]:
                lines.setdefault(j - i, []).append((i, [(p[1], q[1]) for p, q in zip(x, y) if p[0][0] == "#"]))
    sure, either = set(), set()
    for windows in lines.values():
        pairs = {pair for _, slots in windows for pair in slots}
        places = {i for i, _ in windows}
        either |= places
        if len(pairs) == len({p for p, _ in pairs}):
            sure |= places
    size = len(cut(b)) or 1
    return len(either) * 100 // size if len(either) * 100 // size >= 90 else len(sure) * 100 // size


def test_shares_equal_a_plain_comparison(spark):
    pick = random.Random(3)
    words = "apples pears sold gave each then the of to much did Alice Bob Carl Dora 12 12 7 3.5 two five euros days km".split()
    items = [" ".join(pick.choices(words, k=pick.randint(12, 30))) for _ in range(12)]
    texts = []
    for item in items * 6:
        tokens = item.split()
        for _ in range(pick.randint(0, 4)):
            tokens[pick.randrange(len(tokens))] = pick.choice(words)
        texts.append(" ".join([*pick.choices(words, k=3), *tokens]))
    best = {(d, i): max(share(doc, item, n) for n in (True, False)) for d, doc in enumerate(texts) for i, item in enumerate(items)}
    want = {pair: covered for pair, covered in best.items() if covered >= 75}
    assert len(want) > 20 and found_in(spark, texts, items) == want
