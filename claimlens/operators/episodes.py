"""Episodes of care: each patient's overlapping claims for one diagnosis merged into one.

A gaps-and-islands pass: within (patient, diagnosis), day ranges are ordered
by start; a range opens a new episode when it starts after the latest end of
every range before it. Claims are first counted per distinct (start, end)
range, combined map-side, so the windows rank only distinct ranges, which
the calendar bounds however many claims a patient or an unknown patient has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def overlap_episodes(clean: DataFrame) -> DataFrame:
    """One row per episode: patient, diagnosis, first claim, start, end and claim count."""
    keys = ["bene_id", "icd9_dgns_cd_1"]
    claims = clean.where(
        F.col("bene_id").isNotNull() & F.col("icd9_dgns_cd_1").isNotNull() & F.col("clm_from_dt").isNotNull()
    ).select(
        *keys,
        "clm_id",
        F.col("clm_from_dt").alias("start"),
        F.greatest(F.col("clm_from_dt"), F.coalesce(F.col("clm_thru_dt"), F.col("clm_from_dt"))).alias("end"),
    )
    ranges = claims.groupBy(*keys, "start", "end").agg(
        F.min("clm_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    order = Window.partitionBy(*keys).orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = ranges.withColumn("_reach", F.max("end").over(before)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("start") > F.col("_reach")), 1).otherwise(0)
    )
    numbered = marked.withColumn("_episode", F.sum("_new").over(upto))
    return (
        numbered.groupBy(*keys, "_episode")
        .agg(
            F.min("_first").alias("first_clm_id"),
            F.min("start").alias("episode_start"),
            F.max("end").alias("episode_end"),
            F.sum("_n").cast(T.LongType()).alias("claims"),
        )
        .select(*keys, "first_clm_id", "episode_start", "episode_end", "claims")
    )
