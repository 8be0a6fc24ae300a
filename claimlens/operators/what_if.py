"""Score the claims in other ways and compare the review queues with the one in use.

Each way is a batch of its own within one plan: every month alone, or all
claims once for each rule that is switched off. The rules and scores take the
batch as a further key, so baselines, bounds and cutoffs are those of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_CONFIG, ScoringConfig
from claimlens.operators import rules, scoring
from claimlens.operators.cleaning import attach_baseline, claim_features, provider_baseline
from claimlens.operators.percentiles import grouped_percentiles
from claimlens.schema import RULE_NAMES

_BY = ["batch"]


def monthly_features(accepted: DataFrame) -> DataFrame:
    """The features of accepted claims with ``batch``, the first day of service's month, or '' if unknown."""
    features = claim_features(accepted)
    month = F.date_format(F.trunc("clm_from_dt", "month"), "yyyy-MM-dd")
    return features.withColumn("batch", F.coalesce(month, F.lit("")))


def overlaps_in_months(accepted: DataFrame) -> DataFrame:
    """The periods whose claims overlap an earlier one of their month."""
    return rules.overlap_periods(monthly_features(accepted), _BY)


def flag_months(accepted: DataFrame, config: ScoringConfig = DEFAULT_CONFIG, periods: DataFrame | None = None) -> DataFrame:
    """Accepted claims cleaned and flagged month by month, with the columns that :func:`score_months` reads.

    ``periods`` is :func:`overlaps_in_months` when the caller has it stored.
    """
    features = monthly_features(accepted)
    cleaned = attach_baseline(features, provider_baseline(features, _BY), _BY)
    flagged = rules.with_rules(cleaned, config, _BY, periods)
    scored_by = ["prf_physn_npi_1", "hcpcs_cd_1", "line_nch_pmt_amt_1", "provider_median", "provider_p95"]
    return flagged.select(*_BY, "clm_id", *scored_by, *RULE_NAMES, "rule_count")


def score_months(flagged: DataFrame, queue: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The scores of :func:`flag_months`' claims within their month, with in_queue from the full run's ``queue`` (clm_id, is_priority)."""
    risk = scoring.provider_risk(scoring.provider_profile(flagged, _BY), config, _BY)
    scored = scoring.score_claims(scoring.score_components(flagged, risk, config, by=_BY), config, keep=_BY)
    return scored.join(queue.select("clm_id", F.col("is_priority").alias("in_queue")), "clm_id", "left")


def score_without_rules(claims: DataFrame, profile: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Five scores per claim, each without the rule that ``batch`` names; ``fired`` tells whether that rule had fired.

    ``claims`` are flagged claims with is_priority, ``profile`` their provider
    profile. Only the share of flagged claims changes in a provider's profile.
    """
    off = F.explode(F.array(*[F.struct(F.lit(r).alias("batch"), F.col(r).alias("fired")) for r in RULE_NAMES]))
    variants = claims.withColumn("off", off).withColumns({"batch": F.col("off.batch"), "fired": F.col("off.fired")})
    variants = variants.withColumn("rule_count", F.col("rule_count") - F.col("fired").cast("int"))
    variants = variants.withColumnRenamed("is_priority", "in_queue")
    flagged = F.avg(F.when(F.col("rule_count") > 0, 1.0).otherwise(0.0)).alias("flag_rate")
    rates = variants.groupBy(*_BY, "prf_physn_npi_1").agg(flagged)
    risk = scoring.provider_risk(profile.drop("flag_rate").join(rates, "prf_physn_npi_1"), config, _BY)
    keep = ["fired", "in_queue"]
    components = scoring.score_components(variants, risk, config, keep, _BY)
    # The components carry what is kept; scoring adds the score.
    return scoring.score_claims(components, config, keep=[*_BY, *keep])


def compare_queues(scored: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per batch: claims, its own cutoff, its queue (priority), those in the queue in use (priority_full), and in both."""
    cuts = grouped_percentiles(scored, _BY, F.col("anomaly_score"), {"p_cut": config.priority_quantile})
    queued, in_queue = F.col("anomaly_score") >= F.col("p_cut"), F.coalesce("in_queue", F.lit(False))
    return scored.join(F.broadcast(cuts), _BY).groupBy(*_BY).agg(
        F.count("*").alias("claims"),
        F.max("p_cut").alias("p_cut"),
        F.count_if(queued).alias("priority"),
        F.count_if(in_queue).alias("priority_full"),
        F.count_if(queued & in_queue).alias("priority_both"),
    )


def rule_impact(scored: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per rule, from :func:`score_without_rules`: claims it fires on, and how the queue changes without it."""
    names = scored.sparkSession.createDataFrame([(r,) for r in RULE_NAMES], "batch string")
    fired = scored.groupBy(*_BY).agg(F.count_if("fired").alias("flagged"))
    found = names.join(fired, _BY, "left").join(compare_queues(scored, config), _BY, "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return found.select(
        F.col("batch").alias("rule"),
        count(F.col("flagged")).alias("flagged"),
        "p_cut",
        count(F.col("priority")).alias("priority"),
        count(F.col("priority_full") - F.col("priority_both")).alias("left_queue"),
        count(F.col("priority") - F.col("priority_both")).alias("entered_queue"),
    )
