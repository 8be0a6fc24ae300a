"""Months scored together equal months scored alone."""

from __future__ import annotations

import pytest

from claimlens.operators import scoring, what_if
from claimlens.plans import jobs
from claimlens.plans.reference_sql import ACCEPTED_CTES, stages_ctes

from .compare import duck_connection


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_month_equals_a_run_of_its_own(spark, data_root, folder):
    con = duck_connection(f"{data_root}/{folder}")
    con.execute(f"CREATE TABLE accepted_claims AS WITH {ACCEPTED_CTES} SELECT * FROM accepted")
    con.execute(f"CREATE TABLE full_run AS WITH {stages_ctes('accepted_claims')} SELECT clm_id, is_priority AS in_queue FROM calibrated")
    con.execute(f"CREATE TABLE months AS WITH {stages_ctes('accepted_claims')} SELECT clm_id, CAST(date_trunc('month', clm_from_dt) AS DATE) AS m FROM clean")
    found = {r.service_month: r for r in jobs.monthly_queue_backtest(spark, f"{data_root}/{folder}").collect()}
    months = [row[0] for row in con.sql("SELECT DISTINCT m FROM months").fetchall()]
    assert set(found) == set(months) and len(months) > 5
    for month in months:
        part = "SELECT a.* FROM accepted_claims a JOIN months USING (clm_id) WHERE m IS NOT DISTINCT FROM $m"
        claims, cut, *queue = con.execute(
            f"WITH part AS ({part}), {stages_ctes('part')} SELECT count(*), max(p_cut), count_if(is_priority), count_if(in_queue), "
            "count_if(is_priority AND in_queue) FROM calibrated JOIN full_run USING (clm_id) CROSS JOIN cutoff",
            {"m": month},
        ).fetchone()
        row = found[month]
        assert (row.claims, row.p_cut) == (claims, pytest.approx(cut, rel=1e-9))
        assert [row.priority, row.priority_full, row.priority_both] == queue


def test_no_batch_has_to_fit_one_task(spark):
    """A few batches share all claims, so a join by batch must not shuffle them."""
    scored = spark.createDataFrame([("a", 0.5, True)], "batch string, anomaly_score double, in_queue boolean")
    for joined in (scoring.with_bounds(scored, ["anomaly_score"], ["batch"]), what_if.compare_queues(scored)):
        text = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin [batch" in text and "SortMergeJoin [batch" not in text
