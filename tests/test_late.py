"""Late deliveries: latest receipt wins, ties in disagreement quarantine, re-applying changes nothing."""

from __future__ import annotations

import datetime as dt

from claimlens.operators.late import late_conflicts, late_correction_diff, merge_late_claims, priority_changes
from claimlens.schema import RAW_NAMES
from claimlens.sources.raw import conform

from .conftest import text_delivery


def late_rows(spark, rows):
    schema = ", ".join(f"`{c}` string" for c in RAW_NAMES) + ", received_ts timestamp"
    data = [tuple(None if r.get(c) is None else str(r[c]) for c in RAW_NAMES) + (r["ts"],) for r in rows]
    return conform(spark.createDataFrame(data, schema), keep=("received_ts",))


def test_merge_rules(spark):
    t1, t2 = dt.datetime(2011, 1, 5), dt.datetime(2011, 2, 5)
    accepted = conform(text_delivery(spark, [
        {"clm_id": 1, "line_nch_pmt_amt_1": "10.00"},
        {"clm_id": 2, "line_nch_pmt_amt_1": "20.00"},
        {"clm_id": 3, "line_nch_pmt_amt_1": "30.00"},
    ]))
    late = late_rows(spark, [
        {"clm_id": 1, "line_nch_pmt_amt_1": "11.00", "ts": t1},
        {"clm_id": 1, "line_nch_pmt_amt_1": "12.00", "ts": t2},
        {"clm_id": 1, "line_nch_pmt_amt_1": "12.00", "ts": t2},
        {"clm_id": 2, "line_nch_pmt_amt_1": "21.00", "ts": t2},
        {"clm_id": 2, "line_nch_pmt_amt_1": "22.00", "ts": t2},
        {"clm_id": 9, "line_nch_pmt_amt_1": "90.00", "ts": t1},
        {"clm_id": None, "line_nch_pmt_amt_1": "1.00", "ts": t1},
    ])
    merged = {r["clm_id"]: r for r in merge_late_claims(accepted, late).collect()}
    assert sorted(merged) == [1, 3, 9], "claim 2 has disagreeing latest rows and gets no row"
    assert float(merged[1]["line_nch_pmt_amt_1"]) == 12.0 and merged[1]["received_ts"] == t2
    assert merged[3]["received_ts"] is None
    assert [r["clm_id"] for r in late_conflicts(late).collect()] == [2]
    again = merge_late_claims(merge_late_claims(accepted, late).select(*RAW_NAMES), late)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merge_late_claims(accepted, late).collect())
    diff = {r["clm_id"]: r for r in late_correction_diff(accepted, merge_late_claims(accepted, late)).collect()}
    assert sorted(diff) == [1]
    assert float(diff[1]["payment_change"]) == 2.0 and diff[1]["changed_columns"] == 1


def test_priority_changes(spark):
    before = spark.createDataFrame([(1, 0.9, True), (2, 0.1, False), (3, 0.5, False)], "clm_id long, anomaly_score double, is_priority boolean")
    after = spark.createDataFrame([(1, 0.8, True), (2, 0.95, True), (4, 0.99, True)], "clm_id long, anomaly_score double, is_priority boolean")
    got = sorted(tuple(r) for r in priority_changes(before, after).collect())
    assert got == [(2, False, True, 0.1, 0.95), (3, False, None, 0.5, None), (4, None, True, None, 0.99)]
