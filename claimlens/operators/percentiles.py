"""Exact, linearly interpolated percentiles that scale with skewed groups.

The percentile at fraction p of n sorted values is taken at zero-based
position p * (n - 1), interpolating between the two neighbouring values. The
position is computed in integer arithmetic (p in millionths), so the rank is
exact.

The values of each group are counted first, combined map-side, so a hot group
is spread over many tasks. Counts per value bucket then tell in which buckets
the wanted ranks lie, for all fractions at once, and only the values of those
buckets are sorted. It is one plan for groups of any size: nothing runs while
it is built.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICRO = 1_000_000
# Buckets per e-fold of the values: a cutoff score shares its bucket with values at most 1/8192 away.
_BUCKETS = 8192


def _micro(p: float) -> int:
    value = round(p * MICRO)
    if not 0 <= value <= MICRO:
        raise ValueError(f"fraction {p} is outside [0, 1]")
    return value


def value_bucket(value: Column) -> Column:
    """A whole number that never falls as the value grows; a few hundred thousand cover all usual amounts."""
    size = F.floor(F.log1p(F.abs(value)) * F.lit(_BUCKETS))
    return F.when(value < 0, -size).otherwise(size)


def _join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` with null equal to null (a null group is a group), keeping left's key columns."""
    renamed = right.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys))
    return left.join(renamed, same).drop(*[f"_k_{k}" for k in keys])


def _rank(p: float) -> tuple[Column, Column]:
    """The position of the value below the percentile among ``_n``, and how far the percentile lies above it, 0 to 1."""
    position = (F.col("_n") - 1) * F.lit(_micro(p)).cast(T.LongType())
    return F.call_function("div", position, F.lit(MICRO)), (position % MICRO) / F.lit(float(MICRO))


def grouped_percentiles(df: DataFrame, keys: Sequence[str], value: Column, fractions: Mapping[str, float]) -> DataFrame:
    """One row per group with a non-null value: keys plus one double per named fraction.

    Without keys, the whole table is one group, and an empty one gives a row of nulls.
    """
    grouped = list(keys) or ["_all"]
    values = df.select(*(keys or [F.lit(0).alias("_all")]), value.cast(T.DoubleType()).alias("_v"))
    counts = values.where(F.col("_v").isNotNull()).groupBy(*grouped, "_v").agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_b", value_bucket(F.col("_v")))

    group = Window.partitionBy(*grouped)
    upto = lambda window: window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = counts.groupBy(*grouped, "_b").agg(F.sum("_c").alias("_size"))
    buckets = buckets.withColumn("_until", F.sum("_size").over(upto(group.orderBy("_b"))))
    buckets = buckets.withColumn("_n", F.sum("_size").over(group)).withColumn("_before", F.col("_until") - F.col("_size"))
    holds = lambda rank: (F.col("_before") <= rank) & (rank < F.col("_until"))
    lower = [_rank(p)[0] for p in fractions.values()]
    wanted = buckets.where(reduce(or_, (holds(r) | holds(r + 1) for r in lower)))

    inside = _join_groups(counts, wanted.select(*grouped, "_b", "_before", "_n"), [*grouped, "_b"])
    running = upto(Window.partitionBy(*grouped, "_b").orderBy("_v"))
    ranked = inside.withColumn("_until", F.col("_before") + F.sum("_c").over(running))
    ranked = ranked.withColumn("_before", F.col("_until") - F.col("_c"))
    found = []
    for name, p in fractions.items():
        rank, above = _rank(p)
        low, high = F.max(F.when(holds(rank), F.col("_v"))), F.max(F.when(holds(rank + 1), F.col("_v")))
        part = F.max(above)
        found.append(F.when(part == 0, low).otherwise(low + (high - low) * part).alias(name))
    return ranked.groupBy(*keys).agg(*found)


def global_percentiles(df: DataFrame, value: Column, fractions: Mapping[str, float]) -> dict[str, float | None]:
    """Exact percentiles of a whole column, returned to the caller as numbers (null without values)."""
    return grouped_percentiles(df, [], value, fractions).first().asDict()
