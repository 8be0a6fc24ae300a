"""Global row numbering without gathering all rows into one partition.

A plain ``row_number()`` over an unpartitioned window sends every row to one
task. Here rows with one score are cut into slices by the second sort key, and
the slices are counted. Running sums, first within buckets of scores and then
over the buckets, tell how many rows come before each slice, whose rows are
then numbered on their own. A score that most rows share is spread over all of
its slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators.percentiles import value_bucket

SLICES = 4096


def global_row_number(df: DataFrame, score: str, tiebreak: str, name: str = "row_number") -> DataFrame:
    """``df`` plus ``name`` = 1, 2, ... from the highest score down, equal scores by ascending ``tiebreak``.

    ``score`` is a double without nulls and ``tiebreak`` a whole number without
    nulls; rows that share both are numbered in any order.
    """
    limits = df.agg(F.min(tiebreak).cast("double").alias("_low"), F.max(tiebreak).cast("double").alias("_high"))
    place = (F.col(tiebreak).cast("double") - F.col("_low")) / (F.col("_high") - F.col("_low") + 1)
    sliced = df.crossJoin(F.broadcast(limits)).withColumn("_slice", F.floor(place * SLICES)).drop("_low", "_high")

    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy(score, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.withColumn("_bucket", value_bucket(F.col(score)))
    # One row per bucket of scores, of which there are a few thousand at most.
    buckets = sizes.groupBy("_bucket").agg(F.sum("_size").alias("_rows"))
    buckets = buckets.select("_bucket", F.sum("_rows").over(before(Window.orderBy(F.desc("_bucket")))).alias("_above"))
    in_bucket = Window.partitionBy("_bucket").orderBy(F.desc(score), "_slice")
    sizes = sizes.withColumn("_earlier", F.sum("_size").over(before(in_bucket))).join(buckets, "_bucket")
    offset = F.coalesce("_earlier", F.lit(0)) + F.coalesce("_above", F.lit(0))
    offsets = sizes.select(score, "_slice", offset.alias("_offset"))

    within = F.row_number().over(Window.partitionBy(score, "_slice").orderBy(tiebreak))
    numbered = sliced.join(offsets, [score, "_slice"]).withColumn(name, (F.col("_offset") + within).cast(T.LongType()))
    return numbered.select(*df.columns, name)
