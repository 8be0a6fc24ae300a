"""Operators checked against brute-force versions on small rows built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.operators.episodes import overlap_episodes
from claimlens.operators.percentiles import global_percentiles, grouped_percentiles
from claimlens.operators.ranking import global_row_number
from claimlens.operators.sketches import audit_sample


def brute_percentile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo = math.floor(pos)
    frac = pos - lo
    return v[lo] if frac == 0 else v[lo] + (v[lo + 1] - v[lo]) * frac


def test_grouped_percentiles_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([None, *range(-5, 40)])) for _ in range(600)]
    rows += [("hot", 7)] * 300 + [("single", 11), ("nothing", None)]
    rows += [("wide", rng.choice([-1, 1]) * rng.randrange(10 ** rng.randrange(1, 12))) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, v long")
    fractions = {"p25": 0.25, "p95": 0.95, "p50": 0.5}
    got = {r["k"]: r for r in grouped_percentiles(df, ["k"], F.col("v"), fractions).collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        for name, p in (("p25", 0.25), ("p95", 0.95), ("p50", 0.5)):
            assert got[k][name] == pytest.approx(brute_percentile(vals, p), rel=1e-12, abs=1e-9)


def test_percentile_examples(spark):
    df = spark.createDataFrame([(101,), (202,), (1003,)], "v int")
    assert grouped_percentiles(df, [], F.col("v"), {"p": 0.95}).first()["p"] == pytest.approx(922.9)
    neg = spark.createDataFrame([(-10000,), (-5000,)], "v int")
    assert grouped_percentiles(neg, [], F.col("v"), {"p": 0.95}).first()["p"] == pytest.approx(-5250)


def test_global_percentiles_match_brute_force(spark):
    rng = np.random.default_rng(5)
    values = list(rng.gamma(2.0, 3.0, 4000).round(3)) + [5.0] * 500
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    fractions = {"a": 0.0, "b": 0.5, "c": 0.99, "d": 0.999, "e": 1.0}
    got = global_percentiles(df, F.col("x"), fractions)
    for name, p in fractions.items():
        assert got[name] == pytest.approx(brute_percentile(values, p), abs=1e-9)


def test_global_percentiles_empty(spark):
    df = spark.createDataFrame([], "x double")
    assert global_percentiles(df, F.col("x"), {"a": 0.5}) == {"a": None}


def test_global_row_number_matches_a_single_sort(spark):
    rng = random.Random(11)
    ids = rng.sample(range(10**14, 10**14 + 5000), 900)
    # Two thirds of the rows share one score.
    rows = [(i, 0.5 if rng.random() < 0.67 else rng.choice([0.0, -1.5, 0.1, 0.50001, 0.9, rng.random()])) for i in ids]
    df = spark.createDataFrame(rows, "id long, score double")
    numbered = global_row_number(df, "score", "id", "rk")
    assert global_row_number(df.limit(0), "score", "id").count() == 0
    got = [(r["rk"], r["id"]) for r in numbered.orderBy("rk").collect()]
    expected = [(i + 1, r[0]) for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert got == expected


def test_overlap_episodes_brute_force(spark):
    import datetime as dt

    rng = random.Random(2)
    base = dt.date(2009, 1, 1)
    rows = []
    for i in range(300):
        start = base + dt.timedelta(days=rng.randint(0, 60))
        end = None if rng.random() < 0.1 else start + dt.timedelta(days=rng.randint(-3, 6))
        rows.append((i, rng.choice(["p", "q"]), rng.choice(["d1", "d2", None]), start, end))
    df = spark.createDataFrame(rows, "clm_id long, bene_id string, icd9_dgns_cd_1 string, clm_from_dt date, clm_thru_dt date")
    got = sorted((r["first_clm_id"], r["claims"], r["episode_start"], r["episode_end"]) for r in overlap_episodes(df).collect())

    expected = []
    groups = {}
    for clm, bene, dx, s, e in rows:
        if dx is None:
            continue
        groups.setdefault((bene, dx), []).append((s, max(s, e or s), clm))
    for items in groups.values():
        # Union-find over claims sharing at least one day.
        parent = list(range(len(items)))

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                if items[i][0] <= items[j][1] and items[j][0] <= items[i][1]:
                    parent[find(i)] = find(j)
        clusters = {}
        for i, item in enumerate(items):
            clusters.setdefault(find(i), []).append(item)
        for c in clusters.values():
            expected.append((min(x[2] for x in c), len(c), min(x[0] for x in c), max(x[1] for x in c)))
    assert got == sorted(expected)


def test_audit_sample_is_reproducible_and_near_one_percent(spark):
    df = spark.range(0, 40000).select(F.col("id").alias("clm_id"), (F.col("id") % 3).cast("string").alias("sp_state_code"))
    a = {r[0] for r in audit_sample(df, seed=9).collect()}
    b = {r[0] for r in audit_sample(df.repartition(7), seed=9).collect()}
    assert a == b
    n = 40000 / 3
    for s in range(3):
        k = sum(1 for x in a if x % 3 == s)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_overlap_rule_by_date_pairs_matches_the_claim_window(spark):
    import datetime as dt

    from claimlens.operators.rules import overlap_rule, previous_end, with_overlap

    rng = random.Random(4)
    base = dt.date(2009, 1, 1)
    rows = []
    for i in range(500):
        start = None if rng.random() < 0.05 else base + dt.timedelta(days=rng.randint(0, 30))
        end = None if rng.random() < 0.1 else base + dt.timedelta(days=rng.randint(0, 34))
        rows.append((rng.randint(0, 10**6) * 1000 + i, rng.choice(["p", "q", None]), rng.choice(["d1", None]), start, end))
    df = spark.createDataFrame(rows, "clm_id long, bene_id string, icd9_dgns_cd_1 string, clm_from_dt date, clm_thru_dt date")
    by_window = {r[0]: r[1] for r in df.select("clm_id", overlap_rule(previous_end(df)).alias("d")).collect()}
    by_pairs = {r[0]: r[1] for r in with_overlap(df).select("clm_id", "rule_dup").collect()}
    assert by_pairs == by_window
    assert any(by_window.values())
