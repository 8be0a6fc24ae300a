"""Conforming delivered text: missing markers, whole numbers, money, dates and header matching."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.config import MISSING_MARKERS
from claimlens.functions.conform import parse_yyyymmdd, to_money, to_whole
from claimlens.functions.features import completed_years
from claimlens.schema import RAW_NAMES
from claimlens.sources import csv_files
from claimlens.sources.raw import conform, header_report


def values(spark, texts, expr):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_whole_numbers(spark):
    texts = ["12", "12.0", "1e1", "1E+1", "x", "12.5", "1.00452074596639E+14", "100452074596639.0", None, "NA", "1,2", "-3"]
    got = values(spark, texts, lambda c: to_whole(c, T.LongType()))
    assert got == [12, 12, 10, 10, None, None, 100452074596639, 100452074596639, None, None, None, -3]


def test_int_range(spark):
    assert values(spark, ["3000000000", "12"], lambda c: to_whole(c, T.IntegerType())) == [None, 12]


def test_money_rounds_half_away_from_zero(spark):
    texts = ["1450.00", "12.345", "-12.345", "12.347", "1.2340E+2", "$12.00", "1,234.00", "nan", "-33.00"]
    got = values(spark, texts, to_money)
    expected = ["1450.00", "12.35", "-12.35", "12.35", "123.40", None, None, None, "-33.00"]
    assert got == [None if e is None else Decimal(e) for e in expected]


def test_every_marker_is_missing_in_text_columns(spark):
    raw = spark.createDataFrame([(m,) for m in MISSING_MARKERS] + [("007",), ('x"y',)], "DESYNPUF_ID string")
    got = [r[0] for r in conform(raw).select("desynpuf_id").collect()]
    assert got == [None] * len(MISSING_MARKERS) + ["007", 'x"y']


def test_dates(spark):
    texts = ["20090228", "0", "nan", "20090230", "2009011", " 20090304", "20080229", "00000000", "200903041"]
    got = values(spark, texts, parse_yyyymmdd)
    assert got == [dt.date(2009, 2, 28), None, None, None, None, None, dt.date(2008, 2, 29), None, None]


def test_age_is_completed_years_in_any_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame(
            [(dt.date(2017, 10, 15), dt.date(2018, 10, 15)), (dt.date(1940, 2, 29), dt.date(2009, 2, 28)),
             (dt.date(2010, 5, 1), dt.date(2009, 5, 2))],
            "b date, f date",
        )
        got = [r[0] for r in df.select(completed_years(F.col("b"), F.col("f"))).collect()]
        assert got == [1, 68, -1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_header_matching_by_lower_case_name(spark):
    cols = [c.upper() for c in RAW_NAMES if c != "bene_esrd_ind"][::-1] + ["source_batch", " CLM_ID"]
    df = spark.createDataFrame([tuple("1" for _ in cols)], ", ".join(f"`{c}` string" for c in cols))
    out = conform(df)
    assert out.columns == list(RAW_NAMES)
    row = out.first()
    assert row["bene_esrd_ind"] is None and row["clm_id"] == 1
    report = {r["column_name"]: r for r in header_report(spark, cols).collect()}
    assert report["bene_esrd_ind"]["status"] == "missing"
    assert report["source_batch"]["status"] == "extra"
    assert report[" clm_id"]["status"] == "extra"
    assert report["clm_id"]["delivered_as"] == "CLM_ID"


def parse_csv_lines(lines):
    return conform(csv_files.read_table(csv_files.records(csv_files.record_pieces(csv_files.lines_in_blocks(lines)))))


def test_csv_lines(spark):
    header = ",".join(n.upper() for n in RAW_NAMES)
    full = ["A1"] + [""] * 31 + ["5"] + [""] * 8 + ['"rebill, see ""prior"" claim"', "V70"]
    line = ",".join(full)
    short = ",".join(["B2"] + ["1"] * 37)
    # Lines made up for the test: a quoted field with a comma and doubled quotes, a blank line, a short line.
    lines = [("f1.csv", 1, header), ("f1.csv", 2, line), ("f1.csv", 3, ""), ("f1.csv", 4, short)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rows = {r["desynpuf_id"]: r for r in parse_csv_lines(df).collect()}
    assert set(rows) == {"A1", "B2"}
    assert rows["A1"]["line_prcsg_ind_cd_1"] == 'rebill, see "prior" claim'
    assert rows["A1"]["clm_id"] == 5
    assert rows["B2"]["prf_physn_npi_1"] == 1 and rows["B2"]["hcpcs_cd_1"] == "1"
    assert rows["B2"]["line_nch_pmt_amt_1"] is None and rows["B2"]["line_icd9_dgns_cd_1"] is None


def test_wide_csv_files_keep_all_columns(spark):
    extra = [f"note_{i}" for i in range(30)]
    names = extra + list(RAW_NAMES)
    # Values made up for the test: the last raw column stands in field 73.
    lines = [("w.csv", 1, ",".join(names)), ("w.csv", 2, ",".join(["n"] * 30 + ["7"] * len(RAW_NAMES)))]
    row = parse_csv_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string")).first()
    assert all(row[c] is not None for c in ("clm_id", "prf_physn_npi_1", "line_nch_pmt_amt_1", "line_icd9_dgns_cd_1"))


def test_whole_numbers_are_exact(spark):
    want = {
        "12.0": 12, "1e1": 10, "1.5E+1": 15, "1200e-2": 12, ".0": 0, "-3.": -3, "12.00000000000000000000": 12,
        "5000000000000e-12": 5, "-1000000000000000000000e-20": -10, "0e-20": 0, "0.00e7": 0, ".0012e4": 12, "92233720368547758070e-1": 2**63 - 1,
        "1e-20": None, "1e19": None, "1e400": None, "120e-2": None, "12.0000000000000000001": None, "12\n": None, "1.25e1": None, " 12": None,
    }
    df = spark.createDataFrame([(t,) for t in want], "t string")
    assert {r.t: r.n for r in df.select("t", to_whole(F.col("t"), T.LongType()).alias("n")).collect()} == want
