"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimlens.functions.conform import cents
from claimlens.operators import rules, sketches
from claimlens.operators.cleaning import provider_baseline
from claimlens.operators.percentiles import global_percentiles, grouped_percentiles
from claimlens.plans.stages import extract_run


@pytest.fixture(scope="module")
def run(spark, data_root):
    return extract_run(spark, f"{data_root}/sf0.01")


def bands(df, keys, value, centre, width=0.01):
    return grouped_percentiles(df, keys, value, {"lo": centre - width, "hi": centre + width})


def test_provider_baseline_within_rank_band(run):
    clean = run.clean.where(F.col("prf_physn_npi_1").isNotNull())
    approx = {r[0]: r for r in sketches.approx_provider_baseline(clean).collect()}
    exact = {r[0] for r in provider_baseline(clean).collect()}
    assert set(approx) == exact
    pay = cents(F.col("line_nch_pmt_amt_1"))
    for name, centre in (("provider_median", 0.5), ("provider_p95", 0.95)):
        band = {r[0]: (r["lo"] / 100, r["hi"] / 100) for r in bands(clean, ["prf_physn_npi_1"], pay, centre).collect()}
        for npi, row in approx.items():
            lo, hi = band[npi]
            assert lo - 1e-9 <= row[name] <= hi + 1e-9, (npi, name)


def test_procedure_quartiles_within_rank_band(run):
    clean = run.clean.where(F.col("hcpcs_cd_1").isNotNull())
    approx = {r[0]: r for r in sketches.approx_procedure_quartiles(clean).collect()}
    assert set(approx) == {r[0] for r in rules.procedure_quartiles(clean).collect()}
    pay = cents(F.col("line_nch_pmt_amt_1"))
    for name, centre in (("q1", 0.25), ("q3", 0.75)):
        band = {r[0]: (r["lo"] / 100, r["hi"] / 100) for r in bands(clean, ["hcpcs_cd_1"], pay, centre).collect()}
        for code, row in approx.items():
            lo, hi = band[code]
            assert lo - 1e-9 <= row[name] <= hi + 1e-9, (code, name)


def test_score_cutoff_within_band_and_count_exact(run):
    scored = run.scored_wide
    row = sketches.approx_score_cutoff(scored).first()
    band = global_percentiles(scored, F.col("anomaly_score"), {"lo": 0.989, "hi": 0.991})
    assert band["lo"] - 1e-12 <= row["p_cut"] <= band["hi"] + 1e-12
    assert row["priority_claims"] == scored.where(F.col("anomaly_score") >= row["p_cut"]).count()


@pytest.mark.parametrize("column,name", [("bene_id", "beneficiaries"), ("hcpcs_cd_1", "procedures")])
def test_distinct_estimates(run, column, name):
    clean = run.clean
    est = {r[0]: r[1] for r in sketches.approx_distinct_per_provider(clean, column, name).collect()}
    exact = {
        r[0]: r[1]
        for r in clean.where(F.col("prf_physn_npi_1").isNotNull())
        .groupBy("prf_physn_npi_1")
        .agg(F.count_distinct(column))
        .collect()
    }
    assert set(est) == set(exact)
    errors = [abs(est[k] - v) / v for k, v in exact.items() if v > 0]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(est[k] >= 1 for k, v in exact.items() if v > 0)


def test_heavy_hitters(run):
    clean = run.clean
    n = clean.count()
    got = {r[0]: r for r in sketches.heavy_hitter_procedures(clean).collect()}
    exact = {r[0]: r[1] for r in clean.where(F.col("hcpcs_cd_1").isNotNull()).groupBy("hcpcs_cd_1").count().collect()}
    for code, count in exact.items():
        if count >= 0.01 * n:
            assert code in got
        if count < 0.009 * n:
            assert code not in got
    for code, row in got.items():
        assert abs(row["claims"] - exact[code]) <= 0.001 * n
        assert math.isclose(row["share"], row["claims"] / n)


def test_distinct_sketch_path_for_large_providers(spark):
    rows = spark.range(0, 60000).select(
        (F.col("id") % 3).alias("prf_physn_npi_1"),
        F.when(F.col("id") % 3 == 0, (F.col("id") % 5000).cast("string"))
        .when(F.col("id") % 3 == 1, (F.col("id") % 20000).cast("string"))
        .otherwise(F.lit("same"))
        .alias("bene_id"),
    )
    got = {r[0]: r[1] for r in sketches.approx_distinct_per_provider(rows, "bene_id", "beneficiaries").collect()}
    exact = {r[0]: r[1] for r in rows.groupBy("prf_physn_npi_1").agg(F.count_distinct("bene_id")).collect()}
    assert got[2] == 1
    for npi in (0, 1):
        assert abs(got[npi] - exact[npi]) / exact[npi] <= 0.05
