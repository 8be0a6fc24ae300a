"""Whole-flow jobs: a rerun gives the same tables, and a late delivery is applied once."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from claimlens.plans import jobs
from claimlens.plans.deliveries import apply_delivery
from claimlens.plans.jobs import refresh
from claimlens.plans.stages import warehouse
from claimlens.sources.tables import TableStore

from .conftest import text_delivery


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_twice_gives_the_same_tables(spark, data_root):
    extract = f"{data_root}/sf0.001/claim_extract.parquet"
    warehouse = tempfile.mkdtemp(prefix="refresh-")
    first = refresh(spark, extract, warehouse)
    before = {t: rows(first.store.read(t)) for t in ("claims_clean", "rule_flags", "provider_risk", "claims_scored")}
    second = refresh(spark, extract, warehouse)
    after = {t: rows(second.store.read(t)) for t in before}
    assert before == after
    scored = before["claims_scored"]
    assert scored and any(r[3] for r in scored), "a non-empty run has priority claims"


def test_late_delivery_is_applied_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    warehouse = tempfile.mkdtemp(prefix="delivery-")
    extract, late = f"{folder}/claim_extract.parquet", f"{folder}/claim_extract_late.parquet"
    first = rows(apply_delivery(spark, extract, late, warehouse))
    store = TableStore(spark, warehouse)
    raw_rows = store.read("claims_raw").count()
    second = rows(apply_delivery(spark, extract, late, warehouse))
    assert first == second
    assert store.read("claims_raw").count() == raw_rows
    delivered = spark.read.parquet(extract).count() + spark.read.parquet(late).count()
    assert raw_rows == delivered


CLAIM = {"desynpuf_id": "A", "prf_physn_npi_1": 100, "icd9_dgns_cd_1": "4019", "hcpcs_cd_1": "99213", "clm_from_dt": "20090301", "clm_thru_dt": "20090302"}


def claim(clm_id, paid):
    return CLAIM | {"clm_id": clm_id, "line_nch_pmt_amt_1": paid}


def late_file(spark, folder, rows, day):
    path = f"{folder}/late-{day}.parquet"
    received = F.lit(f"2011-01-{day:02d} 00:00:00").cast("timestamp")
    text_delivery(spark, rows).withColumn("received_ts", received).write.parquet(path)
    return path


def payments(store):
    return {r["clm_id"]: int(r["line_nch_pmt_amt_1"]) for r in store.read("claims_merged").collect()}


def test_deliveries_are_merged_together_in_order_of_receipt(spark):
    folder = tempfile.mkdtemp(prefix="deliveries-")
    extract = f"{folder}/extract.parquet"
    text_delivery(spark, [claim(i, 10 * i) for i in (1, 2, 3)]).write.parquet(extract)
    newer = late_file(spark, folder, [claim(1, 11), claim(4, 40)], day=20)
    older = late_file(spark, folder, [claim(1, 99), claim(2, 21)], day=10)
    warehouse = f"{folder}/warehouse"
    assert len(rows(apply_delivery(spark, extract, newer, warehouse))) == 4
    apply_delivery(spark, extract, older, warehouse)
    merged = TableStore(spark, f"{warehouse}/current")
    assert payments(merged) == {1: 11, 2: 21, 3: 30, 4: 40}, "the newer delivery's rows stay, whichever came last"
    apply_delivery(spark, extract, newer, warehouse)
    assert payments(merged) == {1: 11, 2: 21, 3: 30, 4: 40}
    assert TableStore(spark, warehouse).read("claims_raw").count() == 7


class Stopped(Exception):
    pass


def stop_before_commit(monkeypatch, number):
    """Let ``number`` tables be committed, then fail."""
    commit, done = TableStore._commit, []

    def commit_or_stop(self, name, *args):
        if len(done) == number:
            raise Stopped(name)
        done.append(name)
        commit(self, name, *args)

    monkeypatch.setattr(TableStore, "_commit", commit_or_stop)


def test_a_delivery_stopped_between_steps_is_finished_by_the_next_runs(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="stopped-")
    extract = f"{folder}/extract.parquet"
    text_delivery(spark, [claim(1, 10), claim(2, 20)]).write.parquet(extract)
    late = late_file(spark, folder, [claim(2, 25), claim(3, 30)], day=5)
    stops, result = 0, None
    while result is None:
        with monkeypatch.context() as patch:
            stop_before_commit(patch, 2)
            try:
                result = apply_delivery(spark, extract, late, f"{folder}/warehouse")
            except Stopped:
                stops += 1
                assert stops < 30, "every run gets further than the one before"
    assert stops > 5
    assert sorted(r["clm_id"] for r in result.collect()) == [1, 2, 3]
    assert TableStore(spark, f"{folder}/warehouse").read("claims_raw").count() == 4
    assert payments(TableStore(spark, f"{folder}/warehouse/current")) == {1: 10, 2: 25, 3: 30}


def test_later_jobs_read_the_stored_run_and_a_changed_extract_replaces_it(spark):
    folder = tempfile.mkdtemp(prefix="lasting-")
    text_delivery(spark, [claim(1, 10), claim(2, 20)]).write.parquet(f"{folder}/claim_extract.parquet")
    assert jobs.ingest_extract(spark, folder).count() == 2
    assert jobs.ingest_extract(spark, folder).count() == 2
    scored = jobs.full_refresh(spark, folder)
    store = TableStore(spark, warehouse(spark, f"{folder}/claim_extract.parquet"))
    assert store.read("claims_raw").count() == 2, "loading again adds no rows"
    files = scored.inputFiles()
    assert jobs.kpis(spark, folder).first()["claims"] == 2
    assert jobs.calibrate_priority(spark, folder).inputFiles() == files, "nothing was computed again"

    text_delivery(spark, [claim(3, 30)]).write.mode("append").parquet(f"{folder}/claim_extract.parquet")
    assert jobs.kpis(spark, folder).first()["claims"] == 3
    assert jobs.publish_dashboard_tables(spark, folder).first()["claims"] == 3
    assert store.read("priority_queue").count() == jobs.priority_queue(spark, folder).count()
