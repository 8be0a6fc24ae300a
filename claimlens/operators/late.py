"""Late deliveries: upsert by latest receipt, correction diffs and queue changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.schema import RAW_NAMES
from claimlens.sources.tables import lookup


def latest_late_versions(late: DataFrame) -> DataFrame:
    """Per clm_id of a late delivery: its rows at the latest received_ts, and how many differ.

    ``late`` holds the 43 conformed columns and received_ts. Identical rows
    count once; rows without clm_id are dropped. Aggregates combined map-side
    and joins on clm_id (split by adaptive execution when one claim is hot)
    replace a per-claim window, so no claim's rows must fit one task.
    """
    distinct = late.where(F.col("clm_id").isNotNull()).select(*RAW_NAMES, "received_ts").distinct()
    latest = distinct.groupBy("clm_id").agg(F.max("received_ts").alias("received_ts"))
    at_latest = distinct.join(latest, ["clm_id", "received_ts"], "left_semi")
    versions = at_latest.groupBy("clm_id").agg(F.count(F.lit(1)).alias("versions"))
    return at_latest.join(versions, "clm_id")


def late_conflicts(late: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Late clm_ids whose rows at the latest receipt disagree: they get no merged row.

    Here and in the merge, ``versions`` is :func:`latest_late_versions` of ``late`` when the caller has it stored.
    """
    versions = versions if versions is not None else latest_late_versions(late)
    return (
        versions.where(F.col("versions") > 1)
        .groupBy("clm_id")
        .agg(F.max("received_ts").alias("received_ts"), F.max("versions").cast(T.LongType()).alias("versions"))
    )


def merge_late_claims(accepted: DataFrame, late: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Accepted claims with a late delivery upserted: per claim the latest received row wins.

    A late winner also replaces an extract key conflict; a late key whose
    latest rows disagree gets no row. Untouched claims keep their row with a
    null received_ts. Applying the same delivery again gives the same rows.
    """
    versions = versions if versions is not None else latest_late_versions(late)
    winners = versions.where(F.col("versions") == 1).select(*RAW_NAMES, "received_ts")
    kept = accepted.join(lookup(versions.select("clm_id")), "clm_id", "left_anti").select(
        *RAW_NAMES, F.lit(None).cast(T.TimestampType()).alias("received_ts")
    )
    return kept.unionByName(winners)


def version_conflicts(late: DataFrame) -> DataFrame:
    """The different late rows that one claim has at the same received_ts: none of them can be said to follow the other."""
    rows = late.where(F.col("clm_id").isNotNull()).select(*RAW_NAMES, "received_ts").distinct()
    several = rows.groupBy("clm_id", "received_ts").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(several, ["clm_id", "received_ts"], "left_semi").select(*RAW_NAMES, "received_ts")


def claim_versions(accepted: DataFrame, late: DataFrame) -> DataFrame:
    """Every version of each claim with the time it was in force: the raw columns, version, valid_from, valid_to, is_current.

    The accepted row comes first, valid from null on; late rows follow by
    received_ts. A row that changes nothing but bene_esrd_ind, which late
    deliveries lack, makes no new version. Claims with
    :func:`version_conflicts` have no rows. Only claims that a late delivery
    touches are put in order; all others have the one version they came with.
    """
    rows = late.where(F.col("clm_id").isNotNull()).select(*RAW_NAMES, "received_ts").distinct()
    touched, unclear = rows.select("clm_id").distinct(), version_conflicts(late).select("clm_id").distinct()
    first = accepted.select(*RAW_NAMES, F.lit(None).cast(T.TimestampType()).alias("received_ts"))
    changed = first.join(touched, "clm_id", "left_semi").unionByName(rows).join(unclear, "clm_id", "left_anti")

    order = Window.partitionBy("clm_id").orderBy(F.col("received_ts").asc_nulls_first())
    content = F.struct(*[c for c in RAW_NAMES if c != "bene_esrd_ind"])
    repeats = content.eqNullSafe(F.lag(content).over(order))
    versions = changed.withColumn("repeats", repeats).where(~F.col("repeats"))
    versions = versions.select(
        *RAW_NAMES,
        F.row_number().over(order).alias("version"),
        F.col("received_ts").alias("valid_from"),
        F.lead("received_ts").over(order).alias("valid_to"),
    )
    never = F.lit(None).cast(T.TimestampType())
    single = accepted.join(touched, "clm_id", "left_anti")
    single = single.select(*RAW_NAMES, F.lit(1).alias("version"), never.alias("valid_from"), never.alias("valid_to"))
    return versions.unionByName(single).withColumn("is_current", F.col("valid_to").isNull())


def late_correction_diff(accepted: DataFrame, merged: DataFrame) -> DataFrame:
    """For each accepted claim replaced by a late row: old and new payment and changed columns."""
    compared = [c for c in RAW_NAMES if c != "bene_esrd_ind"]
    late_rows = merged.where(F.col("received_ts").isNotNull())
    old = accepted.select(*[F.col(c).alias(f"old_{c}") for c in RAW_NAMES])
    joined = late_rows.join(old, late_rows["clm_id"] == old["old_clm_id"], "inner")
    changed = sum(
        (F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), 1).otherwise(0) for c in compared), F.lit(0)
    )
    old_pay, new_pay = F.col("old_line_nch_pmt_amt_1"), F.col("line_nch_pmt_amt_1")
    return joined.select(
        "clm_id",
        "received_ts",
        old_pay.alias("old_payment"),
        new_pay.alias("new_payment"),
        (new_pay - old_pay).cast(T.DecimalType(19, 2)).alias("payment_change"),
        changed.cast(T.IntegerType()).alias("changed_columns"),
    )


def priority_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Claims whose is_priority differs between two calibrated runs, or present in only one."""
    b = before.select("clm_id", F.col("is_priority").alias("before"), F.col("anomaly_score").alias("score_before"))
    a = after.select("clm_id", F.col("is_priority").alias("after"), F.col("anomaly_score").alias("score_after"))
    joined = b.join(a, "clm_id", "full_outer")
    return joined.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "clm_id", "before", "after", "score_before", "score_after"
    )


def risk_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per provider in either provider-risk table: risk before and after, and the change."""
    b = before.select("prf_physn_npi_1", F.col("risk_score").alias("risk_before"), F.col("claims_cnt").alias("claims_before"))
    a = after.select("prf_physn_npi_1", F.col("risk_score").alias("risk_after"), F.col("claims_cnt").alias("claims_after"))
    return b.join(a, "prf_physn_npi_1", "full_outer").select(
        "prf_physn_npi_1",
        "claims_before",
        "claims_after",
        "risk_before",
        "risk_after",
        (F.col("risk_after") - F.col("risk_before")).alias("risk_change"),
    )
