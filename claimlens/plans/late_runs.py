"""Runs that merge late deliveries into the accepted claims and rescore them."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_CONFIG, ScoringConfig
from claimlens.operators import late as late_ops
from claimlens.plans.stages import LATE, LATE_SOURCE, ScoringRun, extract_run, table_path
from claimlens.schema import RAW_NAMES
from claimlens.sources import raw as raw_source
from claimlens.sources.raw_claims import RawClaims
from claimlens.sources.tables import TableStore, digest, fingerprint

# Conformed rows of every late delivery so far, with received_ts.
LATE_ROWS = "late_rows"


def load_late_rows(spark: SparkSession, store: TableStore, late_path: str) -> str:
    """Add a delivery's conformed rows to the late rows, once; returns the delivery's id."""
    delivery = fingerprint(spark, late_path)
    if delivery not in store.sources(LATE_ROWS):
        store.append(raw_source.ingest_late(spark, late_path), LATE_ROWS, delivery)
    return delivery


def load_late_batches(store: TableStore, late_path: str) -> DataFrame:
    """Add a late delivery's batches to claims_raw, each once; returns the raw claims of all late batches.

    Rows that name no batch belong to one that is called as the file is.
    """
    rows = raw_source.ingest_late(store.spark, late_path)
    batch = F.lit(late_path.rstrip("/").rpartition("/")[2])
    if "source_batch" in rows.columns:
        batch = F.coalesce("source_batch", batch)
    return RawClaims(store).load_new(rows, LATE_SOURCE, batch, rows.select(batch))


class LateMerge:
    """Loaded late deliveries merged into a scoring run's accepted claims, and the rescored run.

    All deliveries are merged together: the latest received row of a claim
    wins, in whatever order they arrived. The tables go to ``folder`` beside
    the tables of the base run.
    """

    def __init__(self, base: ScoringRun, deliveries: list[str], folder: str):
        self.base = base
        self.late = reduce(DataFrame.unionByName, (base.store.read(LATE_ROWS, d) for d in deliveries))
        self.source = digest(base.source, *sorted(deliveries))
        self.store = TableStore(base.spark, f"{base.store.root}/{folder}")

    @cached_property
    def merged(self) -> DataFrame:
        """One row per clm_id after the upsert, with received_ts (null for extract rows)."""
        latest = self.store.derive("late_versions", self.source, lambda: late_ops.latest_late_versions(self.late))
        self.store.derive("late_quarantine", self.source, lambda: late_ops.late_conflicts(self.late, latest))
        build = lambda: late_ops.merge_late_claims(self.base.accepted, self.late, latest)
        return self.store.derive("claims_merged", self.source, build)

    @cached_property
    def history(self) -> DataFrame:
        """Every version of each claim with all raw columns; rows whose order is unclear are set aside."""
        self.store.derive("version_quarantine", self.source, lambda: late_ops.version_conflicts(self.late))
        build = lambda: late_ops.claim_versions(self.base.accepted, self.late)
        return self.store.derive("claim_versions", self.source, build)

    @cached_property
    def rescored(self) -> ScoringRun:
        """The scoring stages recomputed over the merged claims, in their own tables."""
        return ScoringRun(self.merged.select(*RAW_NAMES), self.store, self.base.config, self.source)


def late_merge(spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> LateMerge:
    """What a folder's late delivery alone does to its extract's claims."""
    base = extract_run(spark, data_dir, config)
    delivery = load_late_rows(spark, base.store, table_path(data_dir, LATE))
    return LateMerge(base, [delivery], f"delivery-{delivery}")
