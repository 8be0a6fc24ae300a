"""The overlap rule over claims that arrive in any order.

A new claim can change the flag of the claim that follows it in service order,
and a second, different row for a known claim number sets that claim aside, so
its successor changes too. Both need only the claims of the same patient and
diagnosis, which are kept filed by bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.conform import parse_yyyymmdd
from claimlens.operators.rules import with_overlap
from claimlens.schema import RAW_NAMES
from claimlens.sources.buckets import BucketedTable
from claimlens.sources.tables import TableStore

GROUP = ("bene_id", "icd9_dgns_cd_1")
CLAIM = ("clm_id", *GROUP, "clm_from_dt", "clm_thru_dt")
_CLAIM_COLUMNS = "clm_id long, bene_id string, icd9_dgns_cd_1 string, clm_from_dt date, clm_thru_dt date"


def claim_versions(rows: DataFrame) -> DataFrame:
    """The distinct conformed rows of numbered claims: what the rule needs, and a hash over all columns."""
    return (
        rows.where(F.col("clm_id").isNotNull())
        .select(
            "clm_id",
            F.col("desynpuf_id").alias("bene_id"),
            "icd9_dgns_cd_1",
            parse_yyyymmdd(F.col("clm_from_dt")).alias("clm_from_dt"),
            parse_yyyymmdd(F.col("clm_thru_dt")).alias("clm_thru_dt"),
            F.unhex(F.sha2(F.to_json(F.struct(*RAW_NAMES)), 256)).alias("version"),
        )
        .distinct()
    )


class OverlapState:
    """Everything the overlap rule remembers between micro-batches, in three tables of a store.

    ``versions`` holds the different rows of each claim number, ``moves`` the
    claims that joined or left a patient's claims for a diagnosis, and
    ``changes`` the flags that a batch changed. Each batch adds to all three
    under its own number, so one that runs again after a stop continues where
    it was and gives the same result.
    """

    def __init__(self, store: TableStore, buckets: int = 64):
        self.versions = BucketedTable(store, "versions", f"{_CLAIM_COLUMNS}, version binary", ("clm_id",), buckets)
        self.moves = BucketedTable(store, "moves", f"{_CLAIM_COLUMNS}, joined boolean", GROUP, buckets)
        self.changes = BucketedTable(store, "changes", "clm_id long, rule_dup boolean, batch long", ("clm_id",), buckets)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of conformed rows."""
        source = f"batch-{batch_id}"
        rows = claim_versions(batch)
        known = self.versions.before(source, rows)
        fresh = self.versions.add(rows.join(known, ["clm_id", "version"], "left_anti"), source)
        moves = self.moves.add(_moves(known, fresh), source)
        members = self.moves.before(source, moves)
        self.changes.add(_changes(members, moves).withColumn("batch", F.lit(batch_id).cast("long")), source)

    def flags(self) -> DataFrame:
        """clm_id and rule_dup of every claim whose rows all agree."""
        latest = self.changes.all_rows().groupBy("clm_id").agg(F.max_by("rule_dup", "batch").alias("rule_dup"))
        return latest.where(F.col("rule_dup").isNotNull())


def _moves(known: DataFrame, fresh: DataFrame) -> DataFrame:
    """Claims accepted now (their first version came) and claims set aside now (their second came)."""
    before = known.join(fresh.select("clm_id").distinct(), "clm_id", "left_semi").withColumn("old", F.lit(True))
    both = before.unionByName(fresh.withColumn("old", F.lit(False)))
    claim = F.struct(*CLAIM)
    counted = both.groupBy("clm_id").agg(
        F.count_if("old").alias("before"),
        F.count("*").alias("after"),
        F.coalesce(F.max(F.when(F.col("old"), claim)), F.max(claim)).alias("claim"),
    )
    joined = F.col("before") == 0
    moved = counted.where((joined & (F.col("after") == 1)) | ((F.col("before") == 1) & (F.col("after") > 1)))
    return moved.select("claim.*", joined.alias("joined"))


def _changes(members: DataFrame, moves: DataFrame) -> DataFrame:
    """The flags that the moves change: clm_id and its new rule_dup, null for a claim that was set aside."""
    groups = moves.select(*[F.col(c).alias(f"_{c}") for c in GROUP]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    members = members.join(groups, same, "left_semi")
    both = members.withColumn("new", F.lit(False)).unionByName(moves.withColumn("new", F.lit(True)))
    # A claim joins once and leaves at most once, so it is present while nothing but its joining is known.
    present = both.groupBy(*CLAIM).agg(
        F.bool_and(F.when(~F.col("new"), F.col("joined"))).alias("before"), F.bool_and("joined").alias("after")
    )
    times = F.array_compact(F.array(F.when(F.col("before"), F.lit(False)), F.when(F.col("after"), F.lit(True))))
    flagged = with_overlap(present.select(*CLAIM, F.explode(times).alias("after")), by=["after"])
    compared = flagged.groupBy("clm_id").agg(
        F.bool_or(F.when(~F.col("after"), F.col("rule_dup"))).alias("was"),
        F.bool_or(F.when(F.col("after"), F.col("rule_dup"))).alias("rule_dup"),
    )
    return compared.where(~F.col("was").eqNullSafe(F.col("rule_dup"))).select("clm_id", "rule_dup")
