"""A hand-worked case through every stage: features, flags, provider risk and claim scores.

The expected values were worked out by hand from the scoring definitions
(percentiles and scores with exact fractions).
"""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest

from claimlens.operators import quality, rules, scoring
from claimlens.operators.cleaning import clean_claims
from claimlens.sources.raw import conform
from claimlens.sources.tables import TableStore

from .conftest import text_delivery

COLUMNS = (
    "clm_id,desynpuf_id,prf_physn_npi_1,bene_birth_dt,clm_from_dt,clm_thru_dt,plan_cvrg_mos_num,"
    "bene_hi_cvrage_tot_mons,sp_chrnkidn,icd9_dgns_cd_1,hcpcs_cd_1,line_nch_pmt_amt_1,"
    "line_bene_ptb_ddctbl_amt_1,line_coinsrnc_amt_1"
).split(",")
ROWS = """1,A,100,19400229,20090228,20090331,12,12,1,4019,99213,100,0,20
2,A,100,19400229,20090301,20090302,12,12,1,4019,99213,110,0,22
3,A,100,19400229,20090310,20090310,12,12,1,4019,99213,120,,24
4,A,100,19400229,20090310,20090312,12,12,1,4019,99213,130,0,26
5,A,100,19400229,0,20091231,12,12,1,4019,99213,1000,0,10
6,B,200,19500615,20090615,20090610,0,12,2,5856,90935,200,0,4
7,C,200,0,20090701,0,,12,,5856,dia01,200,60,40
8,D,200,19300101,20090801,20090801,,,1,5856,90937,0,10,0
9,E,300,19450505,20090901,20090901,12,12,2,2500,,,,
10,E,300,19450505,20090901,20090901,12,12,2,2500,80053,50,0,0
11,F,300,19380720,20091001,20091005,12,12,2,2500,36415,70,0,14
12,G,400,19420101,20091101,20091101,12,12,2,V700,36415,0,0,0
,H,400,19420101,20091201,20091201,12,12,2,V700,36415,999,0,0"""

# clm_id: (age, los_days, coverage_mos, pt_liability, amt_to_p95_ratio, true flags, anomaly_score)
EXPECTED = {
    1: (68, 31, 12, 20, 0.121065, set(), 0.072000),
    2: (69, 1, 12, 22, 0.133172, {"rule_dup"}, 0.142000),
    3: (69, 0, 12, 24, 0.145278, set(), 0.072000),
    4: (69, 2, 12, 26, 0.157385, {"rule_dup"}, 0.142000),
    5: (None, 0, 12, 10, 1.210654, {"rule_upcode", "rule_liability"}, 0.712000),
    6: (59, 0, 0, 4, 1.000000, {"rule_cov", "rule_mismatch"}, 0.290000),
    7: (None, 0, 12, 100, 1.000000, {"rule_mismatch"}, 0.220000),
    8: (79, 0, None, 10, 0.000000, {"rule_cov"}, 0.220000),
    9: (64, 0, 12, 0, None, set(), 0.038000),
    10: (64, 0, 12, 0, 0.724638, {"rule_dup", "rule_liability"}, 0.178000),
    11: (71, 4, 12, 14, 1.014493, set(), 0.072399),
    12: (67, 0, 12, 0, None, set(), 0.000000),
}
# provider: (claims_cnt, median, p95, flag_rate, unique_hcpcs_cnt, risk step, risk continuous)
PROVIDERS = {
    100: (5, 120, 826, 0.6, 1, 48.0, 48.0),
    200: (3, 200, 200, 1.0, 3, 100.0, 100.0),
    300: (3, 60, 69, 1 / 3, 2, 25.333333, 35.333333),
    400: (1, 0, 0, 0.0, 1, 0.0, 0.0),
}


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), abs_tol=tol)


@pytest.fixture(scope="module")
def stages(spark):
    # Each stage is written and read back, as a scoring run does.
    store = TableStore(spark, tempfile.mkdtemp(prefix="golden-"))
    rows = [dict(zip(COLUMNS, [v or None for v in line.split(",")])) for line in ROWS.splitlines()]
    raw = conform(text_delivery(spark, rows))
    accepted = store.overwrite(quality.accepted_claims(raw), "accepted")
    clean = store.overwrite(clean_claims(accepted), "clean")
    flagged = store.overwrite(rules.with_rules(clean), "flagged")
    profile = store.overwrite(scoring.provider_profile(flagged), "profile")
    risk = store.overwrite(scoring.provider_risk(profile), "risk")
    scored = store.overwrite(scoring.score_claims(scoring.score_components(flagged, risk)), "scored")
    return {"clean": clean, "flagged": flagged, "profile": profile, "risk": risk, "scored": scored}


def test_claim_features_and_flags(stages):
    flagged = {r["clm_id"]: r for r in stages["flagged"].collect()}
    assert sorted(flagged) == list(range(1, 13)), "the row without clm_id is dropped"
    for clm, (age, los, cov, liab, ratio, flags, _) in EXPECTED.items():
        r = flagged[clm]
        assert r["age"] == age, clm
        assert r["los_days"] == los, clm
        assert r["coverage_mos"] == cov, clm
        assert float(r["pt_liability"]) == liab, clm
        assert close(r["amt_to_p95_ratio"], ratio), clm
        fired = {name for name in rules.RULE_NAMES if r[name]}
        assert fired == flags, clm
        assert r["rule_count"] == len(flags)


def test_dates_parse(stages):
    r = {x["clm_id"]: x for x in stages["clean"].collect()}
    assert r[1]["clm_from_dt"] == dt.date(2009, 2, 28)
    assert r[5]["clm_from_dt"] is None
    assert r[7]["clm_thru_dt"] is None


def test_provider_risk(stages, spark):
    from dataclasses import replace

    from claimlens.config import DEFAULT_CONFIG

    risk = {r["prf_physn_npi_1"]: r for r in stages["risk"].collect()}
    cont = {
        r["prf_physn_npi_1"]: r
        for r in scoring.provider_risk(stages["profile"], replace(DEFAULT_CONFIG, variety="continuous")).collect()
    }
    base = {r["prf_physn_npi_1"]: r for r in stages["clean"].select("prf_physn_npi_1", "provider_p95").distinct().collect()}
    assert sorted(risk) == [100, 200, 300, 400]
    for npi, (cnt, median, p95, rate, uniq, step, continuous) in PROVIDERS.items():
        r = risk[npi]
        assert r["claims_cnt"] == cnt
        assert close(r["median_payment"], median)
        assert close(base[npi]["provider_p95"], p95)
        assert close(r["flag_rate"], rate)
        assert r["unique_hcpcs_cnt"] == uniq
        assert close(r["risk_score"], step)
        assert close(cont[npi]["risk_score"], continuous)


def test_scores_and_calibration(stages):
    scored = stages["scored"]
    got = {r["clm_id"]: r for r in scored.collect()}
    for clm, expected in EXPECTED.items():
        assert close(got[clm]["anomaly_score"], expected[6]), clm
        assert got[clm]["is_priority"] is False
    cut = scoring.score_cutoff(scored)
    assert close(cut, 0.665580)
    calibrated = {r["clm_id"]: r["is_priority"] for r in scoring.calibrate_priority(scored, cut).collect()}
    assert [c for c, p in calibrated.items() if p] == [5]
