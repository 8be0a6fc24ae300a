"""Report tables over one scored run.

``claims`` below is the wide scored claim frame: the clean columns, the five
rule flags, rule_count, anomaly_score and the calibrated is_priority, so each
report is a single scan with map-side combined aggregation and no join back
to other stage tables.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.conform import cents
from claimlens.functions.features import is_dialysis, month_start
from claimlens.operators.percentiles import global_percentiles, grouped_percentiles
from claimlens.operators.ranking import global_row_number
from claimlens.schema import MONEY_TOTAL, RULE_NAMES


def _n(cond) -> F.Column:
    return F.count(F.when(cond, 1)).cast(T.LongType())


def _paid_total():
    return F.sum("line_nch_pmt_amt_1").cast(MONEY_TOTAL)


def flagged() -> F.Column:
    return F.col("rule_count") > 0


def kpis(scored: DataFrame) -> DataFrame:
    """Claims scored, flagged by any rule, and prioritised, with their shares."""
    totals = scored.agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("claims"),
        _n(flagged()).alias("flagged"),
        _n(F.col("is_priority")).alias("priority"),
    )

    def share(c: str):
        return F.when(F.col("claims") > 0, F.col(c) / F.col("claims"))

    return totals.select(
        "claims",
        "flagged",
        share("flagged").alias("flagged_share"),
        "priority",
        share("priority").alias("priority_share"),
    )


def top_providers(risk: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-risk providers, ties by smaller provider number, ranked 1..k."""
    order = [F.col("risk_score").desc_nulls_last(), F.col("prf_physn_npi_1").asc()]
    top = risk.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("rank"),
        "prf_physn_npi_1",
        "risk_score",
        "claims_cnt",
        "flag_rate",
    )


def state_trends(claims: DataFrame) -> DataFrame:
    """Per state and service month: claims, payments, flag rate and priority claims."""
    return (
        claims.groupBy("sp_state_code", month_start(F.col("clm_from_dt")).alias("service_month"))
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("claims"),
            _paid_total().alias("paid_total"),
            F.avg(F.when(flagged(), 1.0).otherwise(0.0)).alias("flag_rate"),
            _n(F.col("is_priority")).alias("priority_claims"),
        )
    )


QUEUE_COLUMNS = (
    "queue_rank",
    "clm_id",
    "prf_physn_npi_1",
    "bene_id",
    "hcpcs_cd_1",
    "line_nch_pmt_amt_1",
    "anomaly_score",
) + RULE_NAMES + ("rule_count",)


def priority_queue(claims: DataFrame) -> DataFrame:
    """Every priority claim with details and fired rules, numbered by score, then clm_id."""
    queue = claims.where(F.col("is_priority"))
    numbered = global_row_number(queue, "anomaly_score", "clm_id", "queue_rank")
    return numbered.select(*QUEUE_COLUMNS)


def high_flag_providers(risk: DataFrame, min_rate: float = 0.90) -> DataFrame:
    """Providers with flag_rate strictly above ``min_rate``."""
    return risk.where(F.col("flag_rate") > F.lit(min_rate)).select(
        "prf_physn_npi_1", "claims_cnt", "flag_rate", "risk_score"
    )


def rule_cooccurrence(flags: DataFrame) -> DataFrame:
    """Claims on which each pair of rules (a rule with itself included) fires together."""
    pairs = list(combinations_with_replacement(RULE_NAMES, 2))
    counts = flags.agg(*[_n(F.col(a) & F.col(b)).alias(f"c{i}") for i, (a, b) in enumerate(pairs)])
    stack = ", ".join(f"'{a}', '{b}', c{i}" for i, (a, b) in enumerate(pairs))
    return counts.selectExpr(f"stack({len(pairs)}, {stack}) as (rule_a, rule_b, claims)").select(
        "rule_a", "rule_b", F.col("claims").cast(T.LongType())
    )


def provider_rule_breakdown(claims: DataFrame) -> DataFrame:
    """Per provider: claims and how many each rule flags."""
    return (
        claims.where(F.col("prf_physn_npi_1").isNotNull())
        .groupBy("prf_physn_npi_1")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("claims"),
            *[_n(F.col(r)).alias(r.removeprefix("rule_")) for r in RULE_NAMES],
        )
    )


def procedure_upcoding_summary(claims: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Per procedure with quartiles: paid claims, q1, q3, the upcoding fence and upcoded claims."""
    counts = (
        claims.where(F.col("hcpcs_cd_1").isNotNull())
        .groupBy("hcpcs_cd_1")
        .agg(
            _n(F.col("line_nch_pmt_amt_1").isNotNull()).alias("paid_claims"),
            _n(F.col("rule_upcode")).alias("upcoded"),
        )
    )
    return quartiles.join(counts, "hcpcs_cd_1", "left").select(
        "hcpcs_cd_1",
        F.coalesce("paid_claims", F.lit(0)).cast(T.LongType()).alias("paid_claims"),
        "q1",
        "q3",
        (F.col("q3") + F.lit(3.0) * (F.col("q3") - F.col("q1"))).alias("fence"),
        F.coalesce("upcoded", F.lit(0)).cast(T.LongType()).alias("upcoded"),
    )


def beneficiary_risk_summary(claims: DataFrame) -> DataFrame:
    """Per patient: claims, flagged and priority claims, total paid and highest score."""
    return (
        claims.where(F.col("bene_id").isNotNull())
        .groupBy("bene_id")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("claims"),
            _n(flagged()).alias("flagged_claims"),
            _n(F.col("is_priority")).alias("priority_claims"),
            _paid_total().alias("paid_total"),
            F.max("anomaly_score").alias("max_score"),
        )
    )


def provider_month_trend(claims: DataFrame) -> DataFrame:
    """Per provider and service month: claims, flagged claims and total paid."""
    return (
        claims.where(F.col("prf_physn_npi_1").isNotNull())
        .groupBy("prf_physn_npi_1", month_start(F.col("clm_from_dt")).alias("service_month"))
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("claims"),
            _n(flagged()).alias("flagged_claims"),
            _paid_total().alias("paid_total"),
        )
    )


def state_top_providers(claims: DataFrame, k: int = 3) -> DataFrame:
    """Per state, the k providers with the most priority claims (ties by smaller number)."""
    counts = (
        claims.where(
            F.col("is_priority") & F.col("sp_state_code").isNotNull() & F.col("prf_physn_npi_1").isNotNull()
        )
        .groupBy("sp_state_code", "prf_physn_npi_1")
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias("priority_claims"))
    )
    w = Window.partitionBy("sp_state_code").orderBy(F.col("priority_claims").desc(), F.col("prf_physn_npi_1"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))
        .where(F.col("rank") <= k)
        .select("sp_state_code", "rank", "prf_physn_npi_1", "priority_claims")
    )


def score_deciles(scored: DataFrame) -> DataFrame:
    """Exact anomaly-score percentile at each tenth, with the claims at or above it."""
    spark = scored.sparkSession
    cuts = global_percentiles(scored, F.col("anomaly_score"), {f"d{d}": d / 10 for d in range(11)})
    if cuts["d0"] is None:
        return spark.createDataFrame([], "decile int, score double, claims_at_or_above bigint")
    counts = scored.agg(*[_n(F.col("anomaly_score") >= F.lit(cuts[f"d{d}"])).alias(f"n{d}") for d in range(11)]).first()
    rows = [(d, float(cuts[f"d{d}"]), int(counts[f"n{d}"])) for d in range(11)]
    return spark.createDataFrame(rows, "decile int, score double, claims_at_or_above bigint")


def priority_sweep(scored: DataFrame) -> DataFrame:
    """Queue size and share under percentile cutoffs 0.90-0.999 and the fixed 0.85."""
    spark = scored.sparkSession
    fractions = {"p0.90": 0.90, "p0.95": 0.95, "p0.99": 0.99, "p0.999": 0.999}
    cuts: dict[str, float | None] = dict(global_percentiles(scored, F.col("anomaly_score"), fractions))
    cuts["fixed0.85"] = 0.85
    names = list(cuts)
    aggs = [F.count(F.lit(1)).alias("all")]
    for i, name in enumerate(names):
        cut = cuts[name]
        aggs.append(_n(F.col("anomaly_score") >= F.lit(cut)).alias(f"n{i}") if cut is not None else F.lit(0).alias(f"n{i}"))
    counts = scored.agg(*aggs).first()
    total = counts["all"]
    rows = [
        (name, cuts[name], int(counts[f"n{i}"]), (counts[f"n{i}"] / total) if total else None)
        for i, name in enumerate(names)
    ]
    return spark.createDataFrame(rows, "rule string, cutoff double, priority_claims bigint, priority_share double")


def dialysis_ckd_summary(claims: DataFrame) -> DataFrame:
    """Dialysis claims per kidney-disease flag, with the mismatch rule's count."""
    return (
        claims.where(is_dialysis(F.col("hcpcs_cd_1")))
        .groupBy("chronic_ckd")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("claims"),
            _paid_total().alias("paid_total"),
            _n(F.col("rule_mismatch")).alias("mismatched"),
        )
    )


def county_payment_baseline(clean: DataFrame) -> DataFrame:
    """Exact payment median and 95th percentile per state and county."""
    located = clean.where(F.col("sp_state_code").isNotNull() & F.col("bene_county_cd").isNotNull())
    keys = ["sp_state_code", "bene_county_cd"]
    counts = located.groupBy(*keys).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("claims"),
        F.count("line_nch_pmt_amt_1").cast(T.LongType()).alias("paid_claims"),
    )
    pct = grouped_percentiles(
        located, keys, cents(F.col("line_nch_pmt_amt_1")), {"m": 0.5, "p": 0.95}
    )
    return counts.join(pct, keys, "left").select(
        *keys,
        "claims",
        "paid_claims",
        (F.col("m") / 100.0).alias("median_payment"),
        (F.col("p") / 100.0).alias("p95_payment"),
    )


def provider_procedure_mix(clean: DataFrame) -> DataFrame:
    """Per provider and procedure: claims, share of the provider's claims, total paid."""
    pairs = (
        clean.where(F.col("prf_physn_npi_1").isNotNull())
        .groupBy("prf_physn_npi_1", "hcpcs_cd_1")
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias("claims"), _paid_total().alias("paid_total"))
    )
    total = F.sum("claims").over(Window.partitionBy("prf_physn_npi_1"))
    return (
        pairs.withColumn("share", F.col("claims") / total)
        .where(F.col("hcpcs_cd_1").isNotNull())
        .select("prf_physn_npi_1", "hcpcs_cd_1", "claims", "share", "paid_total")
    )


def liability_ratio_profile(clean: DataFrame, low: str = "0.02", high: str = "0.50") -> DataFrame:
    """Per procedure: rated claims, shares below and above the liability band, median ratio."""
    pay = F.col("line_nch_pmt_amt_1")
    liab = F.col("pt_liability")
    rated = clean.where(F.col("hcpcs_cd_1").isNotNull() & pay.isNotNull() & (pay != 0))
    sign = F.when(pay < 0, F.lit(-1)).otherwise(F.lit(1))
    lo = F.lit(low).cast(T.DecimalType(4, 2))
    hi = F.lit(high).cast(T.DecimalType(4, 2))
    shares = rated.groupBy("hcpcs_cd_1").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rated_claims"),
        F.avg(F.when(liab * sign < lo * F.abs(pay), 1.0).otherwise(0.0)).alias("below_share"),
        F.avg(F.when(liab * sign > hi * F.abs(pay), 1.0).otherwise(0.0)).alias("above_share"),
    )
    ratio = liab.cast(T.DoubleType()) / pay.cast(T.DoubleType())
    median = grouped_percentiles(rated, ["hcpcs_cd_1"], ratio, {"median_ratio": 0.5})
    return shares.join(median, "hcpcs_cd_1", "left").select(
        "hcpcs_cd_1", "rated_claims", "below_share", "above_share", "median_ratio"
    )


def coverage_gap_by_state(clean: DataFrame) -> DataFrame:
    """Per state: claims with no coverage months recorded, and with zero or fewer."""
    cov = F.col("coverage_mos")
    return (
        clean.groupBy("sp_state_code")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("claims"),
            _n(cov.isNull()).alias("missing_coverage"),
            _n(cov <= 0).alias("zero_or_less"),
        )
        .withColumn("uncovered_share", (F.col("missing_coverage") + F.col("zero_or_less")) / F.col("claims"))
    )


def queue_by_provider(claims: DataFrame) -> DataFrame:
    """Per provider with priority claims: how many, their share of its claims, paid and top score."""
    return (
        claims.where(F.col("prf_physn_npi_1").isNotNull())
        .groupBy("prf_physn_npi_1")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("claims"),
            _n(F.col("is_priority")).alias("priority_claims"),
            F.sum(F.when(F.col("is_priority"), F.col("line_nch_pmt_amt_1"))).cast(MONEY_TOTAL).alias("priority_paid"),
            F.max(F.when(F.col("is_priority"), F.col("anomaly_score"))).alias("max_score"),
        )
        .where(F.col("priority_claims") > 0)
        .withColumn("priority_share", F.col("priority_claims") / F.col("claims"))
        .select("prf_physn_npi_1", "claims", "priority_claims", "priority_share", "priority_paid", "max_score")
    )


def duplicate_billing(clean: DataFrame) -> DataFrame:
    """Services billed under several claim numbers: same patient, procedure and start date, and what the repeats cost.

    repeat_cost is what was paid beyond the highest payment of the group;
    payments of zero or less don't count. Claims are summed up per provider
    first, so that distinct providers are counted without a list of them.
    """
    service = ["bene_id", "hcpcs_cd_1", "clm_from_dt"]
    paid = F.when(F.col("line_nch_pmt_amt_1") > 0, F.col("line_nch_pmt_amt_1"))
    claims = clean.dropna(subset=service).groupBy(*service, "prf_physn_npi_1")
    claims = claims.agg(F.count("*").alias("n"), F.min("clm_id").alias("first"), F.sum(paid).alias("paid"), F.max(paid).alias("most"))
    found = claims.groupBy(*service).agg(
        F.sum("n").alias("claims"),
        F.count("prf_physn_npi_1").alias("providers"),
        F.min("first").alias("first_clm_id"),
        F.coalesce(F.sum("paid") - F.max("most"), F.lit(0)).cast(MONEY_TOTAL).alias("repeat_cost"),
    )
    return found.where(F.col("claims") > 1)
