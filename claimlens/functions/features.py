"""Claim features derived from conformed raw columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.config import DIALYSIS_CODES, DIALYSIS_PREFIX


def zero_money() -> Column:
    return F.lit(0).cast(T.DecimalType(18, 2))


def coverage_months(plan: Column, hospital: Column) -> Column:
    """Plan coverage months, or hospital months when the plan value is null (a plan 0 wins)."""
    return F.coalesce(plan, hospital).cast(T.IntegerType())


def patient_liability(deductible: Column, coinsurance: Column) -> Column:
    """Deductible plus coinsurance, a missing amount counting as 0; never null."""
    return (F.coalesce(deductible, zero_money()) + F.coalesce(coinsurance, zero_money())).cast(
        T.DecimalType(18, 2)
    )


def total_reimbursement(car: Column, op: Column, ip: Column) -> Column:
    """First non-null yearly reimbursement of carrier, outpatient, inpatient; not a sum."""
    return F.coalesce(car, op, ip)


def length_of_stay(start: Column, end: Column) -> Column:
    """Days from start to end; 0 when negative or unknown."""
    return F.greatest(F.lit(0), F.coalesce(F.datediff(end, start), F.lit(0))).cast(T.IntegerType())


def _ymd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def completed_years(birth: Column, on: Column) -> Column:
    """Completed calendar years from ``birth`` to ``on``; null when either is null.

    Works on the yyyymmdd integers, so it is independent of time zones and counts a
    29 February birthday as reached on 1 March in common years.
    """
    return F.floor((_ymd(on) - _ymd(birth)) / F.lit(10000)).cast(T.IntegerType())


def is_dialysis(hcpcs: Column) -> Column:
    """Procedure code starts with DIA in any case, or is one of the dialysis codes (no trimming)."""
    prefix = F.lower(F.substring(hcpcs, 1, len(DIALYSIS_PREFIX))) == F.lit(DIALYSIS_PREFIX)
    return F.coalesce(prefix | hcpcs.isin(*DIALYSIS_CODES), F.lit(False))


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")
