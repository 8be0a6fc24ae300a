"""The cleaned claim table: typed dates, patient and payment features, provider baselines.

Here and in the rules and scores, ``by`` names columns, never null, that split
the claims into batches. Each batch is then treated as if no other claims
existed, all of them in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.conform import cents, parse_yyyymmdd
from claimlens.functions.features import (
    completed_years,
    coverage_months,
    length_of_stay,
    patient_liability,
    total_reimbursement,
)
from claimlens.operators.percentiles import grouped_percentiles
from claimlens.schema import CLEAN_NAMES
from claimlens.sources.tables import lookup


def provider_baseline(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact median and 95th percentile of line payments per provider, or per provider and batch.

    One row per non-null provider with at least one non-null payment. The
    percentiles are taken on whole cents, which keeps them exact, and returned
    in currency units.
    """
    paid = claims.where(F.col("prf_physn_npi_1").isNotNull())
    stats = grouped_percentiles(
        paid,
        [*by, "prf_physn_npi_1"],
        cents(F.col("line_nch_pmt_amt_1")),
        {"median_c": 0.5, "p95_c": 0.95},
    )
    return stats.select(
        *by,
        "prf_physn_npi_1",
        (F.col("median_c") / 100.0).alias("provider_median"),
        (F.col("p95_c") / 100.0).alias("provider_p95"),
    )


def claim_features(accepted: DataFrame) -> DataFrame:
    """Per accepted claim: renamed columns, typed dates and derived features (no baselines)."""
    frm = parse_yyyymmdd(F.col("clm_from_dt"))
    thru = parse_yyyymmdd(F.col("clm_thru_dt"))
    birth = parse_yyyymmdd(F.col("bene_birth_dt"))
    return accepted.select(
        "clm_id",
        F.col("desynpuf_id").alias("bene_id"),
        "prf_physn_npi_1",
        "sp_state_code",
        "bene_county_cd",
        completed_years(birth, frm).alias("age"),
        F.col("bene_sex_ident_cd").alias("sex"),
        F.col("bene_race_cd").alias("race"),
        coverage_months(F.col("plan_cvrg_mos_num"), F.col("bene_hi_cvrage_tot_mons")).alias(
            "coverage_mos"
        ),
        F.col("sp_chrnkidn").cast(T.IntegerType()).alias("chronic_ckd"),
        frm.alias("clm_from_dt"),
        thru.alias("clm_thru_dt"),
        length_of_stay(frm, thru).alias("los_days"),
        "icd9_dgns_cd_1",
        "hcpcs_cd_1",
        "line_nch_pmt_amt_1",
        patient_liability(F.col("line_bene_ptb_ddctbl_amt_1"), F.col("line_coinsrnc_amt_1")).alias(
            "pt_liability"
        ),
        total_reimbursement(F.col("medreimb_car"), F.col("medreimb_op"), F.col("medreimb_ip")).alias(
            "total_reimb"
        ),
    )


def attach_baseline(features: DataFrame, baseline: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach provider_median and provider_p95 and the payment-to-p95 ratio."""
    joined = features.join(lookup(baseline), [*by, "prf_physn_npi_1"], "left")
    p95 = F.col("provider_p95")
    ratio = F.when(p95 > 0, F.col("line_nch_pmt_amt_1").cast(T.DoubleType()) / p95)
    return joined.withColumn("amt_to_p95_ratio", ratio).select(*by, *CLEAN_NAMES)


def clean_claims(accepted: DataFrame) -> DataFrame:
    """The cleaned claim table, one row per accepted claim."""
    features = claim_features(accepted)
    return attach_baseline(features, provider_baseline(features))
