"""Turn delivered text into typed values, entirely with built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.config import MISSING_MARKERS

# A plain or exponent decimal number written with ASCII digits, e.g. 12, -3.5, .5, 1.2E+2.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An ASCII integer, optionally followed by a decimal point and zeros, e.g. 12, -3, 12.0.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
# Exactly eight ASCII digits, the only accepted date text (yyyyMMdd).
DATE_PATTERN = r"^[0-9]{8}\z"


def is_missing(c: Column) -> Column:
    """True when the text is null or one of the missing markers."""
    return c.isNull() | c.isin(*MISSING_MARKERS)


def null_missing(c: Column) -> Column:
    """The text itself, or null when it is a missing marker."""
    return F.when(~c.isin(*MISSING_MARKERS), c)


def _exact_whole(v: Column, dtype: T.DataType) -> Column:
    """The value of decimal or exponent text if it is whole, from the digits themselves, so that nothing is rounded."""
    mantissa = F.substring_index(F.lower(v), "e", 1)
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    decimals = F.length(F.regexp_extract(mantissa, r"\.(.*)", 1))
    exponent = F.coalesce(F.regexp_extract(v, "[eE](.*)", 1).try_cast("int"), F.lit(0))
    kept = F.rtrim(digits, F.lit("0"))
    # The number is kept, followed by this many zeros; below 0 it has a fraction.
    zeros = F.length(digits) - F.length(kept) - decimals + exponent
    text = F.concat(kept, F.repeat(F.lit("0"), F.least(zeros, F.lit(20))))
    return F.when(kept.isin("", "+", "-"), F.lit(0).cast(dtype)).when(zeros >= 0, text.try_cast(dtype))


def to_whole(c: Column, dtype: T.DataType) -> Column:
    """Exact whole-number value of the text in the range of ``dtype``, else null.

    ``'12.0'`` is 12, ``'1e1'`` is 10 and ``'5000e-3'`` is 5; ``'12.5'``, ``'1e-20'``, ``'x'`` and out-of-range values are null.
    """
    v = null_missing(c)
    plain = F.substring_index(v, ".", 1).try_cast(dtype)
    return F.when(v.rlike(PLAIN_INTEGER_PATTERN), plain).when(v.rlike(NUMBER_PATTERN), _exact_whole(v, dtype))


def to_money(c: Column) -> Column:
    """Exact decimal value of the text rounded half away from zero to cents, else null."""
    return F.when(null_missing(c).rlike(NUMBER_PATTERN), c.try_cast(T.DecimalType(18, 2)))


def parse_yyyymmdd(c: Column) -> Column:
    """A date from exactly eight digits forming a real calendar date, else null."""
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def date_state(c: Column) -> Column:
    """'missing' for null or '0', 'valid' for a real yyyyMMdd date, else 'invalid'."""
    return (
        F.when(c.isNull() | (c == "0"), F.lit("missing"))
        .when(parse_yyyymmdd(c).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def conform_value(c: Column, dtype: T.DataType) -> Column:
    """Conform one raw text column to its target type."""
    if isinstance(dtype, T.DecimalType):
        return to_money(c)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return to_whole(c, dtype)
    return null_missing(c)


def cents(c: Column) -> Column:
    """Whole cents of a decimal(18,2) amount, as a long."""
    return (c * F.lit(100)).cast(T.LongType())
