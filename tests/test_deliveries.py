"""The ledger of claims_raw: every delivery once, whatever stops or changes, and audits and histories of what is stored."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimlens.operators.late import claim_versions, merge_late_claims, version_conflicts
from claimlens.operators.quality import audit_keys
from claimlens.plans import jobs
from claimlens.plans.stages import warehouse
from claimlens.schema import RAW_NAMES
from claimlens.sources import raw
from claimlens.sources.raw import conform
from claimlens.sources.raw_claims import delivery_accounts
from claimlens.sources.tables import TableStore

from .conftest import text_delivery
from .test_late import late_rows
from .test_refresh import Stopped, claim, rows, stop_before_commit


def write_lines(spark, folder, files, mode="error"):
    header = ",".join(n.upper() for n in RAW_NAMES)
    line = lambda clm_id: "," * RAW_NAMES.index("clm_id") + str(clm_id) + "," * (42 - RAW_NAMES.index("clm_id"))
    lines = [(f, i + 1, text) for f, ids in files.items() for i, text in enumerate([header, *map(line, ids)])]
    schema = "file_name string, line_no long, line string"
    spark.createDataFrame(lines, schema).write.mode(mode).parquet(f"{folder}/claim_csv_lines.parquet")


@pytest.fixture
def folder(spark, tmp_path):
    path = str(tmp_path)
    text_delivery(spark, [claim(1, 10), claim(2, 20), claim(2, 20)]).write.parquet(f"{path}/claim_extract.parquet")
    write_lines(spark, path, {"b.csv": [2, 3], "a.csv": [3], "none.csv": []})
    late = text_delivery(spark, [claim(1, 11), claim(4, 40)])
    late = late.withColumns({"received_ts": F.lit("2011-01-05").cast("timestamp"), "source_batch": F.lit("L1")})
    late.write.parquet(f"{path}/claim_extract_late.parquet")
    return path


ACCOUNTS = [
    ("claim_csv_lines", "a.csv", 1, 1, 1, None),
    ("claim_csv_lines", "b.csv", 2, 2, 0, None),
    ("claim_csv_lines", "none.csv", 0, 0, 0, None),
    ("claim_extract", "claim_extract", 3, 2, 2, 50),
    ("claim_extract_late", "L1", 2, 2, 1, 51),
]


def test_deliveries_are_loaded_once_after_any_stop(spark, folder, monkeypatch):
    stops, found = 0, None
    while found is None:
        with monkeypatch.context() as patch:
            stop_before_commit(patch, 1)
            patch.setattr(TableStore, "add", stop_every_other(TableStore.add, stops))
            try:
                found = jobs.load_deliveries(spark, folder)
            except Stopped:
                stops += 1
                assert stops < 20
    assert stops > 3 and rows(found) == ACCOUNTS
    store = TableStore(spark, warehouse(spark, f"{folder}/claim_extract.parquet"))
    assert store.read("claims_raw").columns == list(RAW_NAMES) and store.read("claims_raw").count() == 8

    # A new file is added to the table, the others are not loaded again; a full refresh leaves all of them.
    write_lines(spark, folder, {"c.csv": [9]}, "append")
    assert jobs.ingest_csv_delivery(spark, folder).count() == 4
    jobs.full_refresh(spark, folder)
    assert sorted(r.clm_id for r in store.read("claims_raw").collect()) == [1, 1, 2, 2, 2, 3, 3, 4, 9]

    # A changed extract takes the place of its earlier rows only.
    text_delivery(spark, [claim(7, 70)]).write.mode("append").parquet(f"{folder}/claim_extract.parquet")
    assert jobs.ingest_extract(spark, folder).count() == 4
    assert store.read("claims_raw").count() == 10


def stop_every_other(add, turn):
    """Fail before the rows of a load are written, or right after they were committed."""

    def stopping(self, *args, **kwargs):
        if turn % 2 == 0:
            raise Stopped("before")
        add(self, *args, **kwargs)
        raise Stopped("after")

    return stopping if turn < 6 else add


def test_lost_and_doubled_keys_are_reported(spark):
    clean = spark.createDataFrame([(1, 100), (2, 100), (3, None), (4, 200)], "clm_id long, npi long")
    raw = clean.select("clm_id").union(spark.createDataFrame([(None,), (4,), (5,)], "clm_id long"))
    flags = clean.where("clm_id <> 2").select("clm_id")
    risk = spark.createDataFrame([(100,), (100,), (300,)], "npi long")
    found = audit_keys(
        {
            "raw": (raw, "clm_id", None),
            "clean": (clean, "clm_id", "raw"),
            "flags": (flags, "clm_id", "clean"),
            "risk": (risk, "npi", "clean"),
            "empty": (flags.limit(0), "clm_id", "clean"),
        }
    )
    assert rows(found) == [
        ("clean", 4, 0, 0, 1, 0),
        ("empty", 0, 0, 0, 4, 0),
        ("flags", 3, 0, 0, 1, 0),
        ("raw", 7, 1, 1, 0, 0),
        ("risk", 3, 0, 1, 1, 1),
    ]


def test_versions_follow_each_other(spark):
    day = lambda n: dt.datetime(2011, 1, n)
    paid = lambda clm_id, amount, **more: {"clm_id": clm_id, "line_nch_pmt_amt_1": amount, **more}
    accepted = conform(text_delivery(spark, [paid(1, 10, bene_esrd_ind="Y"), paid(2, 20), paid(3, 30)]))
    late = late_rows(
        spark,
        [
            paid(1, 10, ts=day(2)), paid(1, 12, ts=day(3)), paid(1, 12, ts=day(3)), paid(1, 12, ts=day(4)), paid(1, 10, ts=day(5)),
            paid(2, 21, ts=day(2)), paid(2, 22, ts=day(2)), paid(2, 23, ts=day(9)),
            paid(8, None, ts=day(7)), paid(None, 5, ts=day(1)),
        ],
    )
    versions = claim_versions(accepted, late)
    found = versions.select("clm_id", "version", "valid_from", "valid_to", F.col("line_nch_pmt_amt_1").cast("int"), "is_current")
    assert sorted(found.collect(), key=lambda r: r[:2]) == [
        (1, 1, None, day(3), 10, False),
        (1, 2, day(3), day(5), 12, False),
        (1, 3, day(5), None, 10, True),
        (3, 1, None, None, 30, True),
        (8, 1, day(7), None, None, True),
    ]
    assert {r.clm_id for r in version_conflicts(late).collect()} == {2}
    compared = [c for c in RAW_NAMES if c != "bene_esrd_ind"]
    merged = merge_late_claims(accepted, late).where("clm_id <> 2").select(compared)
    assert sorted(map(str, versions.where("is_current").select(compared).collect())) == sorted(map(str, merged.collect()))


def test_no_delivery_has_to_fit_one_task(spark):
    rows = spark.createDataFrame([("s", "d", 1, 2.0)], "source string, delivery string, clm_id long, line_nch_pmt_amt_1 double")
    accounts = delivery_accounts(rows, [("s", "d")])
    assert "SortMergeJoin [source" not in accounts._jdf.queryExecution().executedPlan().toString()
    assert [r.claims for r in accounts.collect()] == [1]


def test_a_delivery_is_spread_without_sorting_it(spark, monkeypatch):
    monkeypatch.setattr(raw, "SPREAD_MIN_BYTES", 0)
    rows = spark.range(100).coalesce(1)
    spread = raw.spread(rows)
    assert "RoundRobinPartitioning" not in spread._jdf.queryExecution().executedPlan().toString()
    sizes = [len(part) for part in spread.rdd.glom().collect()]
    assert sum(sizes) == 100 and min(sizes) > 10 and spread.columns == ["id"]
