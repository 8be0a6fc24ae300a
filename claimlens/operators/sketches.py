"""Approximate statistics with stated error bounds, and the audit sample.

Sketches keep a fixed-size summary per group (quantile summaries,
HyperLogLog++), so memory does not grow with the group however skewed the
data is. Small groups, where an un-interpolated sample value could miss an
interpolation band, are answered exactly from their few values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.conform import cents
from claimlens.operators.percentiles import global_percentiles, grouped_percentiles

# Groups with fewer values than this are answered exactly; above it the rank
# error of a quantile summary with accuracy 10000 (at most n / 10000) stays
# well inside a +-0.01 band of fractions.
EXACT_GROUP_LIMIT = 1000
SKETCH_ACCURACY = 10_000


def approx_grouped_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, fractions: Mapping[str, float]
) -> DataFrame:
    """Per group, a value within the rank band around each fraction.

    Large groups use Spark's quantile summary (``percentile_approx``); groups
    under :data:`EXACT_GROUP_LIMIT` values are ranked exactly.
    """
    values = df.select(*keys, value.cast(T.DoubleType()).alias("_x")).where(F.col("_x").isNotNull())
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    sized = values.join(sizes, list(keys))
    small = sized.where(F.col("_n") < EXACT_GROUP_LIMIT)
    large = sized.where(F.col("_n") >= EXACT_GROUP_LIMIT)
    exact = grouped_percentiles(small, keys, F.col("_x"), fractions)
    names = list(fractions)
    sketch = large.groupBy(*keys).agg(
        F.percentile_approx("_x", [fractions[n] for n in names], SKETCH_ACCURACY).alias("_q")
    )
    sketch = sketch.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    return exact.unionByName(sketch)


def approx_provider_baseline(clean: DataFrame) -> DataFrame:
    """Approximate per-provider median and 95th-percentile payment (rank error under 1%)."""
    stats = approx_grouped_percentiles(
        clean.where(F.col("prf_physn_npi_1").isNotNull()),
        ["prf_physn_npi_1"],
        cents(F.col("line_nch_pmt_amt_1")),
        {"m": 0.5, "p": 0.95},
    )
    return stats.select(
        "prf_physn_npi_1",
        (F.col("m") / 100.0).alias("provider_median"),
        (F.col("p") / 100.0).alias("provider_p95"),
    )


def approx_procedure_quartiles(clean: DataFrame) -> DataFrame:
    """Approximate per-procedure payment quartiles (rank error under 1%)."""
    stats = approx_grouped_percentiles(
        clean.where(F.col("hcpcs_cd_1").isNotNull()),
        ["hcpcs_cd_1"],
        cents(F.col("line_nch_pmt_amt_1")),
        {"a": 0.25, "b": 0.75},
    )
    return stats.select("hcpcs_cd_1", (F.col("a") / 100.0).alias("q1"), (F.col("b") / 100.0).alias("q3"))


def approx_score_cutoff(scored: DataFrame, q: float = 0.99) -> DataFrame:
    """An approximate q-th percentile score and the exact number of claims at or above it."""
    spark = scored.sparkSession
    n = scored.count()
    if n < EXACT_GROUP_LIMIT:
        cut = global_percentiles(scored, F.col("anomaly_score"), {"p": q})["p"]
    else:
        cut = scored.agg(F.percentile_approx("anomaly_score", q, SKETCH_ACCURACY)).first()[0]
    if cut is None:
        return spark.createDataFrame([(None, 0)], "p_cut double, priority_claims bigint")
    return scored.agg(
        F.lit(float(cut)).alias("p_cut"),
        F.count(F.when(F.col("anomaly_score") >= F.lit(cut), 1)).cast(T.LongType()).alias("priority_claims"),
    )


DISTINCT_RSD = 0.01
# Below this estimate a group's distinct values are counted exactly: at small
# cardinalities one register collision in the sketch is already a large
# relative error, while the exact count there is cheap.
EXACT_DISTINCT_BELOW = 2000


def approx_distinct_per_provider(clean: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct non-null ``column`` values per provider: HyperLogLog++ for large, exact for small.

    Every provider gets a sketch estimate (a fixed-size buffer per provider,
    merged map-side). Providers estimated under :data:`EXACT_DISTINCT_BELOW`
    are recounted exactly from their (provider, value) pairs, which are
    pre-aggregated before the shuffle.
    """
    claims = clean.where(F.col("prf_physn_npi_1").isNotNull())
    estimates = claims.groupBy("prf_physn_npi_1").agg(F.approx_count_distinct(column, DISTINCT_RSD).alias("_e"))
    small = estimates.where(F.col("_e") < EXACT_DISTINCT_BELOW).select("prf_physn_npi_1")
    exact = (
        claims.where(F.col(column).isNotNull())
        .join(small, "prf_physn_npi_1", "left_semi")
        .groupBy("prf_physn_npi_1", column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("prf_physn_npi_1")
        .agg(F.count(F.lit(1)).alias("_x"))
    )
    return estimates.join(exact, "prf_physn_npi_1", "left").select(
        "prf_physn_npi_1",
        F.when(F.col("_e") < EXACT_DISTINCT_BELOW, F.coalesce(F.col("_x"), F.lit(0)))
        .otherwise(F.col("_e"))
        .cast(T.LongType())
        .alias(name),
    )


def heavy_hitter_procedures(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Procedures with at least ``min_share`` of all claims, with their counts and shares.

    Counts are combined map-side per task before the shuffle, so only one
    partial count per procedure and task crosses the network.
    """
    total = clean.agg(F.count(F.lit(1)).alias("_all"))
    counts = clean.where(F.col("hcpcs_cd_1").isNotNull()).groupBy("hcpcs_cd_1").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("claims")
    )
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("claims") >= F.lit(min_share) * F.col("_all"))
        .select("hcpcs_cd_1", "claims", (F.col("claims") / F.col("_all")).alias("share"))
    )


def audit_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Each claim kept independently with probability ``fraction``, stratified by state.

    The draw is a hash of the seed and clm_id, so it does not depend on how
    the data is partitioned and the same seed gives the same sample.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("clm_id")), F.lit(scale))
    return clean.where(draw < F.lit(int(fraction * scale))).select("clm_id", "sp_state_code")
