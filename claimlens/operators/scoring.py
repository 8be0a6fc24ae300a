"""Provider risk, claim scores and priority calibration.

Whole-table bounds (min and max for scaling) are computed as a one-row
aggregate and attached with a broadcast cross join: the one-row side has a
fixed size, and the claims never gather into a single partition as they
would under an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.config import DEFAULT_CONFIG, ScoringConfig
from claimlens.operators.percentiles import global_percentiles
from claimlens.schema import RISK_NAMES, SCORED_NAMES
from claimlens.sources.tables import lookup


def with_bounds(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``df`` plus ``_min_<c>`` and ``_max_<c>`` over all rows, or those of a batch, for each column.

    Batches are few, so their bounds are broadcast: a shuffle by batch would
    send each one's rows to a single task.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    bounds = F.broadcast(df.groupBy(*by).agg(*aggs))
    return df.join(bounds, list(by)) if by else df.crossJoin(bounds)


def scaled(c: str) -> Column:
    """(x - min) / (max - min); null when x is null or the range is zero."""
    x = F.col(c).cast(T.DoubleType())
    lo, hi = F.col(f"_min_{c}").cast(T.DoubleType()), F.col(f"_max_{c}").cast(T.DoubleType())
    return F.when(hi != lo, (x - lo) / (hi - lo))


def provider_profile(flagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per non-null provider: claims, median payment, flag rate, distinct procedures.

    ``flagged`` is the clean claims with their rule_count. They carry their
    provider's median already; the distinct procedures come from a (provider,
    procedure) aggregation, so a provider holding a large share of all claims
    is split across tasks before it is combined.
    """
    provider = [*by, "prf_physn_npi_1"]
    claims = flagged.where(F.col("prf_physn_npi_1").isNotNull())
    volume = claims.groupBy(*provider).agg(
        F.count(F.lit(1)).cast(T.IntegerType()).alias("claims_cnt"),
        F.avg(F.when(F.col("rule_count") > 0, 1.0).otherwise(0.0)).alias("flag_rate"),
        F.max("provider_median").alias("median_payment"),
    )
    variety = (
        claims.where(F.col("hcpcs_cd_1").isNotNull())
        .groupBy(*provider, "hcpcs_cd_1")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*provider)
        .agg(F.count(F.lit(1)).cast(T.IntegerType()).alias("unique_hcpcs_cnt"))
    )
    return (
        volume.join(variety, provider, "left")
        .select(
            *provider,
            "claims_cnt",
            "median_payment",
            "flag_rate",
            F.coalesce("unique_hcpcs_cnt", F.lit(0)).cast(T.IntegerType()).alias("unique_hcpcs_cnt"),
        )
    )


PROFILE_MEASURES = ("median_payment", "flag_rate", "unique_hcpcs_cnt")


def provider_scaled_features(profile: DataFrame) -> DataFrame:
    """Min-max scaled median payment, flag rate and procedure variety per provider."""
    b = with_bounds(profile, PROFILE_MEASURES)
    return b.select(
        "prf_physn_npi_1",
        scaled("median_payment").alias("s_median"),
        scaled("flag_rate").alias("s_flagrate"),
        scaled("unique_hcpcs_cnt").alias("s_unique"),
    )


def provider_risk(profile: DataFrame, config: ScoringConfig = DEFAULT_CONFIG, by: Sequence[str] = ()) -> DataFrame:
    """Provider risk 0-100 from scaled median payment, flag rate and procedure variety.

    With ``variety="step"`` (the default, where the scaled variety is a whole
    number quotient) the variety term is 1 for the providers with the most
    procedures when the maximum exceeds the minimum, else 0; with
    ``"continuous"`` it is the fractional scaled value.
    """
    b = with_bounds(profile, PROFILE_MEASURES, by)
    if config.variety == "step":
        lo, hi = F.col("_min_unique_hcpcs_cnt"), F.col("_max_unique_hcpcs_cnt")
        s_unique = F.when((hi > lo) & (F.col("unique_hcpcs_cnt") == hi), 1.0).otherwise(0.0)
    elif config.variety == "continuous":
        s_unique = scaled("unique_hcpcs_cnt")
    else:
        raise ValueError(f"unknown variety scaling {config.variety!r}")
    risk = F.lit(100.0) * (
        F.lit(config.risk_weight_median) * F.coalesce(scaled("median_payment"), F.lit(0.0))
        + F.lit(config.risk_weight_flag_rate) * F.coalesce(scaled("flag_rate"), F.lit(0.0))
        + F.lit(config.risk_weight_variety) * F.coalesce(s_unique, F.lit(0.0))
    )
    return b.withColumn("risk_score", risk).select(*by, *RISK_NAMES)


def residual_ratio() -> Column:
    """max(0, payment - p95) / p95; null when p95 is null or 0, 0 for a null payment."""
    p95 = F.col("provider_p95")
    excess = F.greatest(
        F.lit(0.0), F.col("line_nch_pmt_amt_1").cast(T.DoubleType()) - F.coalesce(p95, F.lit(0.0))
    )
    return F.when(p95 != 0, excess / p95)


def claim_residuals(clean: DataFrame) -> DataFrame:
    """Each claim's payment excess over its provider's 95th percentile, relative to it."""
    return clean.select("clm_id", residual_ratio().alias("resid_ratio"))


def score_components(
    flagged: DataFrame,
    risk: DataFrame,
    config: ScoringConfig = DEFAULT_CONFIG,
    keep: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """s_resid, s_rules and s_prisk per claim (plus rule_count for scoring).

    ``flagged`` is the clean claims with rule_count; ``risk`` the provider
    risk table. ``keep`` names further columns of ``flagged`` to carry along,
    so callers that want the scores beside the claim details need no join.
    """
    extra = [*by, *(c for c in keep if c not in ("clm_id", "prf_physn_npi_1", "rule_count", *by))]
    base = flagged.select("clm_id", "prf_physn_npi_1", "rule_count", residual_ratio().alias("resid_ratio"), *extra)
    provider = [*by, "prf_physn_npi_1"]
    b = with_bounds(base, ["resid_ratio"], by).join(lookup(risk.select(*provider, "risk_score")), provider, "left")
    cap = config.rule_count_cap
    return b.select(
        *extra,
        "prf_physn_npi_1",
        "clm_id",
        scaled("resid_ratio").alias("s_resid"),
        (F.least(F.coalesce(F.col("rule_count"), F.lit(0)), F.lit(cap)) / F.lit(float(cap))).alias("s_rules"),
        (F.coalesce(F.col("risk_score"), F.lit(0.0)) / F.lit(100.0)).alias("s_prisk"),
        F.coalesce(F.col("rule_count"), F.lit(0)).cast(T.IntegerType()).alias("rule_count"),
    )


def score_claims(components: DataFrame, config: ScoringConfig = DEFAULT_CONFIG, keep: Sequence[str] = ()) -> DataFrame:
    """Anomaly score in [0, 1] per claim with the fixed-threshold priority flag (plus ``keep`` columns)."""
    score = (
        F.lit(config.score_weight_residual) * F.coalesce(F.col("s_resid"), F.lit(0.0))
        + F.lit(config.score_weight_rules) * F.coalesce(F.col("s_rules"), F.lit(0.0))
        + F.lit(config.score_weight_provider) * F.coalesce(F.col("s_prisk"), F.lit(0.0))
    )
    return components.select(
        *[c for c in keep if c not in ("clm_id", "rule_count")],
        "clm_id",
        score.alias("anomaly_score"),
        "rule_count",
        (score >= F.lit(config.fixed_priority_threshold)).alias("is_priority"),
    )


def score_cutoff(scored: DataFrame, q: float = 0.99) -> float | None:
    """The exact, interpolated q-th percentile of all anomaly scores (None without claims)."""
    return global_percentiles(scored, F.col("anomaly_score"), {"p_cut": q})["p_cut"]


def calibrate_priority(scored: DataFrame, p_cut: float | None) -> DataFrame:
    """Replace is_priority on every claim by anomaly_score >= p_cut (ties included)."""
    cut = F.lit(p_cut).cast(T.DoubleType())
    return scored.select(
        "clm_id", "anomaly_score", "rule_count", F.coalesce(F.col("anomaly_score") >= cut, F.lit(False)).alias("is_priority")
    ).select(*SCORED_NAMES)
