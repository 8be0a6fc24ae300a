"""Physical plans stay in the JVM and never gather the claims into one partition."""

from __future__ import annotations

import re
import tempfile

import pytest

from claimlens.operators import late, quality, rules, scoring, what_if
from claimlens.operators.cleaning import clean_claims
from claimlens.plans.stages import open_run
from claimlens.sources.raw import conform, ingest, ingest_late
from claimlens.sources.tables import TableStore
from tests.conftest import text_delivery

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def frames(spark, data_root):
    # Stages are written and read back as in a scoring run, so each plan covers one stage.
    store = TableStore(spark, tempfile.mkdtemp(prefix="plans-"))
    raw = ingest(spark, f"{data_root}/sf0.001/claim_extract.parquet")
    accepted = quality.accepted_claims(store.overwrite(raw, "raw"))
    clean = clean_claims(store.overwrite(accepted, "accepted"))
    flagged = rules.with_rules(store.overwrite(clean, "clean"))
    stored = store.overwrite(flagged, "flagged")
    risk = scoring.provider_risk(scoring.provider_profile(stored))
    scored = scoring.score_claims(scoring.score_components(stored, store.overwrite(risk, "risk")))
    return {"raw": raw, "accepted": accepted, "clean": clean, "flagged": flagged, "risk": risk, "scored": scored}


@pytest.mark.parametrize("name", ["raw", "accepted", "clean", "flagged", "risk", "scored"])
def test_no_python_evaluation(frames, name):
    text = plan(frames[name])
    assert not any(node in text for node in PYTHON_NODES), text


@pytest.mark.parametrize("name", ["accepted", "clean", "flagged"])
def test_no_single_partition_exchange(frames, name):
    assert "SinglePartition" not in plan(frames[name])


def test_raw_scan_reads_only_needed_columns(spark, data_root):
    raw = ingest(spark, f"{data_root}/sf0.001/claim_extract.parquet")
    text = raw.select("clm_id", "line_nch_pmt_amt_1")._jdf.queryExecution().executedPlan().toString()
    schema_line = text[text.index("ReadSchema"):].split("\n")[0]
    assert "CLM_ID" in schema_line and "LINE_NCH_PMT_AMT_1" in schema_line
    assert "DESYNPUF_ID" not in schema_line


def test_overlap_rule_is_one_window_without_self_join(frames):
    text = plan(frames["flagged"])
    assert text.count("Window [lag(") == 1
    assert "SortMergeJoin [clm_id" not in text


def test_whole_rows_are_not_shuffled_to_find_repeats(spark, data_root):
    store = TableStore(spark, tempfile.mkdtemp(prefix="plans-"))
    raw = store.overwrite(ingest(spark, f"{data_root}/sf0.001/claim_extract.parquet"), "raw")
    assert "hashpartitioning(desynpuf_id" not in plan(quality.row_versions(raw))
    repeated = store.overwrite(quality.repeated_keys(raw), "repeated")
    assert "SortMergeJoin" not in plan(quality.accepted_claims(raw, repeated))


def test_repeats_that_differ_only_in_where_a_value_stands_disagree(spark):
    """Made-up rows: one claim twice alike, one whose value moved to the next column, one without a number."""
    rows = [{"clm_id": 1, "hcpcs_cd_1": "A"}] * 2 + [{"clm_id": 2, "hcpcs_cd_1": "A"}, {"clm_id": 2, "icd9_dgns_cd_1": "A"}, {"hcpcs_cd_1": "A"}, {"clm_id": 3}]
    raw = conform(text_delivery(spark, rows))
    assert sorted(r.clm_id for r in quality.accepted_claims(raw).collect()) == [1, 3]
    assert [tuple(r) for r in quality.quarantined_keys(raw).collect()] == [(2, 2, 2)]
    assert quality.quarantined_rows(raw).count() == 2


@pytest.fixture
def outgrown(spark):
    """Every table is past Spark's own limit for a join without a shuffle."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffled_by(df) -> list[str]:
    return re.findall(r"hashpartitioning\((.*)", plan(df))


def test_claims_are_flagged_where_they_are(spark, data_root, outgrown):
    run = open_run(spark, f"{data_root}/sf0.001/claim_extract.parquet", TableStore(spark, tempfile.mkdtemp(prefix="plans-")))
    flagged = run._flag()
    assert not any("prf_physn_npi_1" in keys or "bene_id" in keys for keys in shuffled_by(flagged))
    assert run.store.parts("claims_clean") == []
    assert run.clean.count() == run.flagged.count()
    assert run.store.parts("claims_clean") == run.store.parts("claims_flagged")
    assert run.store.read("claims_clean").columns == run.clean.columns


def test_merge_leaves_accepted_claims_where_they_are(spark, data_root, outgrown):
    store = TableStore(spark, tempfile.mkdtemp(prefix="plans-"))
    accepted = store.overwrite(quality.accepted_claims(ingest(spark, f"{data_root}/sf0.001/claim_extract.parquet")), "accepted")
    rows = ingest_late(spark, f"{data_root}/sf0.001/claim_extract_late.parquet")
    versions = store.overwrite(late.latest_late_versions(rows), "versions")
    merged = late.merge_late_claims(accepted, rows, versions)
    assert shuffled_by(merged) == []
    assert sorted(merged.collect(), key=str) == sorted(late.merge_late_claims(accepted, rows).collect(), key=str)


def test_months_are_flagged_without_columns_that_no_score_reads(spark, data_root, outgrown):
    store = TableStore(spark, tempfile.mkdtemp(prefix="plans-"))
    accepted = store.overwrite(quality.accepted_claims(ingest(spark, f"{data_root}/sf0.001/claim_extract.parquet")), "accepted")
    periods = store.overwrite(what_if.overlaps_in_months(accepted), "periods")
    flagged = what_if.flag_months(accepted, periods=periods)
    assert not any("bene_id" in keys for keys in shuffled_by(flagged))
    assert "sp_state_code" not in plan(flagged)
    assert sorted(flagged.collect(), key=str) == sorted(what_if.flag_months(accepted).collect(), key=str)
