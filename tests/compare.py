"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("claim_extract", "claim_extract_late", "claim_csv_lines")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalised_rows(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6)
    return x == y


def _rows_close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    """True when both sides hold the same rows (same column names, floats rounded)."""
    spark_rows = [tuple(r) for r in spark_df.collect()]
    duck = con.sql(sql)
    duck_cols = [c.lower() for c in duck.columns]
    duck_rows = duck.fetchall()
    if [c.lower() for c in spark_df.columns] != duck_cols:
        return False, f"columns differ: {spark_df.columns} vs {duck_cols}"
    a, b = normalised_rows(spark_rows, digits), normalised_rows(duck_rows, digits)
    exact_a, exact_b = normalised_rows(spark_rows, 15), normalised_rows(duck_rows, 15)
    if len(a) == len(b) and all(_rows_close(x, y) for x, y in zip(exact_a, exact_b)):
        return True, f"{len(a)} rows equal"
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not _rows_close(x, y)]
    if diffs:
        return False, f"{len(diffs)} rows differ, e.g. spark {diffs[0][0]} duckdb {diffs[0][1]}"
    return True, f"{len(a)} rows equal"
