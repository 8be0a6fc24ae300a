"""The five fraud rules, as boolean columns of one frame.

Rules that look only at the claim itself are plain expressions. The overlap
rule compares each claim with its predecessor within (patient, diagnosis);
the upcoding rule compares the payment with its procedure's quartiles. All
five are columns of a single projection, so the claims are never joined back
to themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.config import DEFAULT_CONFIG, ScoringConfig
from claimlens.functions.conform import cents
from claimlens.functions.features import is_dialysis
from claimlens.operators.percentiles import grouped_percentiles
from claimlens.schema import FLAG_NAMES, RULE_NAMES
from claimlens.sources.tables import lookup


def procedure_quartiles_cents(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """q1 and q3 of each procedure's payments in whole cents (exact quarter-cent values)."""
    return grouped_percentiles(
        clean.where(F.col("hcpcs_cd_1").isNotNull()),
        [*by, "hcpcs_cd_1"],
        cents(F.col("line_nch_pmt_amt_1")),
        {"q1_c": 0.25, "q3_c": 0.75},
    )


def procedure_quartiles(clean: DataFrame) -> DataFrame:
    """Exact first and third quartiles of line payments per procedure code."""
    q = procedure_quartiles_cents(clean)
    return q.select("hcpcs_cd_1", (F.col("q1_c") / 100.0).alias("q1"), (F.col("q3_c") / 100.0).alias("q3"))


def previous_end(df: DataFrame) -> Column:
    """clm_thru_dt of the preceding claim within (bene_id, icd9_dgns_cd_1).

    Claims are ordered by start date and then end date, undated last, with
    clm_id breaking ties. A null patient or diagnosis forms its own group.
    """
    order = Window.partitionBy("bene_id", "icd9_dgns_cd_1").orderBy(
        F.col("clm_from_dt").asc_nulls_last(),
        F.col("clm_thru_dt").asc_nulls_last(),
        F.col("clm_id").asc(),
    )
    return F.lag("clm_thru_dt").over(order)


def overlap_periods(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The (patient, diagnosis, start, end) whose claims the overlap rule flags: few beside all claims.

    Within a (patient, diagnosis) group, claims sharing a (start, end) pair are
    adjacent in the claim order and sorted by clm_id. A claim's predecessor is
    therefore either the previous claim of the same pair (whose end is the
    pair's own end) or, for the pair's smallest clm_id, the last claim of the
    previous pair (whose end is that pair's end). ``first`` is that smallest
    clm_id, ``first_overlaps`` its flag and ``others_overlap`` that of the rest.
    The order only needs ranking over the distinct pairs of a group, which the
    calendar bounds, so no group has to fit one task. Claims without a start
    date sort last, are never flagged and precede only each other.
    """
    group = [*by, "bene_id", "icd9_dgns_cd_1"]
    keys = [*group, "clm_from_dt", "clm_thru_dt"]
    dated = clean.where(F.col("clm_from_dt").isNotNull())
    pairs = dated.groupBy(*keys).agg(F.min("clm_id").alias("first"), F.count(F.lit(1)).alias("claims"))
    order = Window.partitionBy(*group).orderBy(
        F.col("clm_from_dt").asc(), F.col("clm_thru_dt").asc_nulls_last()
    )
    pairs = pairs.withColumn("previous_thru", F.lag("clm_thru_dt").over(order))
    several = F.col("claims") > 1
    flagged = pairs.select(
        *keys,
        "first",
        overlap_rule(F.col("previous_thru")).alias("first_overlaps"),
        (several & overlap_rule(F.col("clm_thru_dt"))).alias("others_overlap"),
    )
    return flagged.where("first_overlaps or others_overlap")


def with_overlap(clean: DataFrame, by: Sequence[str] = (), periods: DataFrame | None = None) -> DataFrame:
    """``clean`` plus rule_dup; ``periods`` is :func:`overlap_periods` of ``clean`` when the caller has it stored."""
    periods = lookup(periods if periods is not None else overlap_periods(clean, by))
    keys = [*by, "bene_id", "icd9_dgns_cd_1", "clm_from_dt", "clm_thru_dt"]
    periods = periods.withColumnsRenamed({k: f"_p_{k}" for k in keys})
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in keys))
    flag = F.when(F.col("clm_id") == F.col("first"), F.col("first_overlaps")).otherwise(F.col("others_overlap"))
    joined = clean.join(periods, same, "left")
    return joined.withColumn("rule_dup", F.coalesce(flag, F.lit(False))).select(*clean.columns, "rule_dup")


def overlap_rule(prev_thru: Column) -> Column:
    """The claim starts on or before its predecessor's end (touching dates count)."""
    return F.coalesce(F.col("clm_from_dt") <= prev_thru, F.lit(False))


def coverage_rule() -> Column:
    """No coverage months: null, zero or negative."""
    return F.coalesce(F.col("coverage_mos"), F.lit(0)) <= 0


def mismatch_rule() -> Column:
    """A dialysis procedure for a patient not recorded with chronic kidney disease."""
    return is_dialysis(F.col("hcpcs_cd_1")) & ~F.col("chronic_ckd").eqNullSafe(F.lit(1))


def upcoding_rule(q1_cents: Column, q3_cents: Column, k: int = 3) -> Column:
    """Payment strictly above q3 + k * (q3 - q1) of its procedure; false when q3 = q1 or unknown.

    Compared in cents: the quartiles of whole cents are multiples of a quarter
    cent, exact in floating point, so the comparison is exact.
    """
    pay = cents(F.col("line_nch_pmt_amt_1")).cast(T.DoubleType())
    fence = q3_cents + F.lit(float(k)) * (q3_cents - q1_cents)
    return F.coalesce((q3_cents > q1_cents) & (pay > fence), F.lit(False))


def liability_rule(low: str = "0.02", high: str = "0.50") -> Column:
    """Liability share of the payment strictly outside [low, high]; false for a null or zero payment.

    Exact: the ratio is never formed. With s the sign of the payment,
    liability / payment < low exactly when liability * s < low * |payment|.
    """
    pay = F.col("line_nch_pmt_amt_1")
    liab = F.coalesce(F.col("pt_liability"), F.lit(0).cast(T.DecimalType(18, 2)))
    sign = F.when(pay < 0, F.lit(-1)).otherwise(F.lit(1))
    magnitude = F.abs(pay)
    lo = F.lit(low).cast(T.DecimalType(4, 2))
    hi = F.lit(high).cast(T.DecimalType(4, 2))
    outside = (liab * sign < lo * magnitude) | (liab * sign > hi * magnitude)
    return F.coalesce(pay.isNotNull() & (pay != 0) & outside, F.lit(False))


def with_rules(
    clean: DataFrame, config: ScoringConfig = DEFAULT_CONFIG, by: Sequence[str] = (), periods: DataFrame | None = None
) -> DataFrame:
    """``clean`` plus the five rule flags and rule_count.

    ``periods`` is :func:`overlap_periods` of ``clean`` when the caller has it stored.
    """
    quartiles = procedure_quartiles_cents(clean, by)
    # The code list has some thousand procedures; a shuffle by procedure would move every claim again.
    df = with_overlap(clean, by, periods).join(F.broadcast(quartiles), [*by, "hcpcs_cd_1"], "left")
    df = df.withColumns(
        {
            "rule_cov": coverage_rule(),
            "rule_mismatch": mismatch_rule(),
            "rule_upcode": upcoding_rule(F.col("q1_c"), F.col("q3_c"), config.upcoding_iqr_multiple),
            "rule_liability": liability_rule(config.liability_low, config.liability_high),
        }
    )
    count = sum((F.col(r).cast(T.IntegerType()) for r in RULE_NAMES), F.lit(0))
    return df.withColumn("rule_count", count.cast(T.IntegerType())).drop("q1_c", "q3_c")


def flag_claims(clean: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rule_flags table: five flags and their count per claim."""
    return with_rules(clean, config).select(*FLAG_NAMES)
