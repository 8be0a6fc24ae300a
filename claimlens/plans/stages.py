"""One scoring run: the stage tables computed once, stored, and read by every later job.

The stages read their inputs more than once (an aggregate and then a join
back, whole-table bounds, the cutoff), so a single lazy plan would recompute
the cleaning and rules several times. A run writes each stage to a table in
the shared work folder and reads it back: later stages start from those
files, lineage stays short, and a lost executor only costs the current stage.

The wide tables are internal: ``claims_flagged`` holds the clean columns
with the rule flags, ``claims_scored_wide`` adds the anomaly score, so every
report is one scan without joining stage tables by clm_id. The public stage
tables (claims_clean, rule_flags, provider_risk, claims_scored) are
projections of them, written on request.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_CONFIG, ScoringConfig
from claimlens.operators import quality, reports, rules, scoring
from claimlens.operators.cleaning import attach_baseline, claim_features, provider_baseline
from claimlens.schema import CLEAN_NAMES, FLAG_NAMES, RULE_NAMES, SCORED_NAMES, STAGE_TABLES
from claimlens.session import work_root
from claimlens.sources import raw as raw_source
from claimlens.sources.raw_claims import RawClaims
from claimlens.sources.tables import TableStore, digest, fingerprint

EXTRACT = "claim_extract.parquet"
LATE = "claim_extract_late.parquet"
CSV_LINES = "claim_csv_lines.parquet"
# What the ledger of claims_raw calls the extract, CSV files and late batches.
EXTRACT_SOURCE, CSV_SOURCE, LATE_SOURCE = "claim_extract", "claim_csv_lines", "claim_extract_late"

# Raised when stored tables of an earlier release no longer fit.
LAYOUT_VERSION = "5"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}"


def warehouse(spark: SparkSession, extract_path: str) -> str:
    """The lasting folder of an extract's tables: the same in every session, whatever the extract holds by now."""
    return f"{work_root(spark)}/claimlens/warehouse-v{LAYOUT_VERSION}-{digest(extract_path)}"


class ScoringRun:
    """The scoring stages over one set of accepted claims (43 raw columns, one row per clm_id).

    ``source`` names what the accepted claims came from. A stage table that was
    built from the same source and settings is read, any other is replaced, so
    a new session goes on where an earlier one stopped. Without a source, every
    table is built anew.
    """

    def __init__(
        self, accepted: DataFrame, store: TableStore, config: ScoringConfig = DEFAULT_CONFIG, source: str | None = None
    ):
        self.accepted = accepted
        self.store = store
        self.config = config
        self.spark = accepted.sparkSession
        self.source = digest(source or uuid.uuid4(), config)
        self.raw: DataFrame | None = None
        self.versions: DataFrame | None = None
        self.repeated: DataFrame | None = None

    def _flag(self) -> DataFrame:
        """Clean and flag the claims in one pass, with the provider baselines and overlapping claims looked up."""
        features = claim_features(self.accepted)
        baseline = self.store.derive("provider_baseline", self.source, lambda: provider_baseline(features))
        periods = self.store.derive("overlap_periods", self.source, lambda: rules.overlap_periods(features))
        flagged = rules.with_rules(attach_baseline(features, baseline), self.config, periods=periods)
        return flagged.select(*CLEAN_NAMES, *RULE_NAMES, "rule_count")

    @cached_property
    def flagged(self) -> DataFrame:
        """Clean claims with the five rule flags and rule_count (internal wide table); its files are those of claims_clean too."""
        flagged = self.store.derive("claims_flagged", self.source, self._flag)
        self.store.publish("claims_flagged", "claims_clean", STAGE_TABLES["claims_clean"])
        return flagged

    @property
    def clean(self) -> DataFrame:
        """The claims_clean table (features and provider baselines)."""
        return self.flagged.select(*CLEAN_NAMES)

    @property
    def flags(self) -> DataFrame:
        return self.flagged.select(*FLAG_NAMES)

    @cached_property
    def profile(self) -> DataFrame:
        return self.store.derive("provider_profile", self.source, lambda: scoring.provider_profile(self.flagged))

    @cached_property
    def risk(self) -> DataFrame:
        return self.store.derive("provider_risk", self.source, lambda: scoring.provider_risk(self.profile, self.config))

    def _score(self) -> DataFrame:
        columns = self.flagged.columns
        components = scoring.score_components(self.flagged, self.risk, self.config, keep=columns)
        scored = scoring.score_claims(components, self.config, keep=columns)
        return scored.select(*columns, "anomaly_score", "is_priority")

    @cached_property
    def scored_wide(self) -> DataFrame:
        """Flagged claims with anomaly_score and the fixed-threshold flag (internal wide table)."""
        return self.store.derive("claims_scored_wide", self.source, self._score)

    @property
    def scored(self) -> DataFrame:
        """The claims_scored rows with the fixed 0.85 priority threshold."""
        return self.scored_wide.select(*SCORED_NAMES)

    def _cutoff(self) -> DataFrame:
        cut = scoring.score_cutoff(self.scored_wide, self.config.priority_quantile)
        return self.spark.createDataFrame([(cut,)], "p_cut double")

    @cached_property
    def p_cut(self) -> float | None:
        return self.store.derive("score_cutoff", self.source, self._cutoff).first()["p_cut"]

    @property
    def claims(self) -> DataFrame:
        """The wide scored claims with calibrated is_priority (the input of every report)."""
        cut = F.lit(self.p_cut).cast("double")
        return self.scored_wide.withColumn(
            "is_priority", F.coalesce(F.col("anomaly_score") >= cut, F.lit(False))
        )

    @property
    def calibrated(self) -> DataFrame:
        return scoring.calibrate_priority(self.scored_wide, self.p_cut)

    # Public stage tables -------------------------------------------------

    def publish_clean(self) -> DataFrame:
        return self.clean

    def publish_flags(self) -> DataFrame:
        return self.store.derive("rule_flags", self.source, lambda: self.flags)

    def publish_scored(self, calibrated: bool = True) -> DataFrame:
        """The claims_scored table, with priority at the calibrated cutoff or at the fixed threshold."""
        source = digest(self.source, "calibrated" if calibrated else "fixed")
        return self.store.derive("claims_scored", source, lambda: self.calibrated if calibrated else self.scored)

    def publish_all(self) -> DataFrame:
        """Write claims_clean, rule_flags, provider_risk and calibrated claims_scored."""
        self.publish_clean()
        self.publish_flags()
        self.risk
        return self.publish_scored(calibrated=True)

    def publish_reports(self, high_flag_min_rate: float = 0.90) -> DataFrame:
        """Write the dashboard tables of this run; returns the kpis table.

        The set "dashboard" names all of them in one commit: who reads it never sees tables of two runs.
        """
        claims = self.claims
        tables = {
            "top_providers": reports.top_providers(self.risk),
            "state_trends": reports.state_trends(claims),
            "priority_queue": reports.priority_queue(claims),
            "high_flag_providers": reports.high_flag_providers(self.risk, high_flag_min_rate),
            "kpis": reports.kpis(claims),
        }
        self.store.overwrite_all(tables, self.source)
        self.store.keep_set("dashboard", dict.fromkeys(tables), self.source)
        return self.store.read_set("dashboard", self.source)["kpis"]


def load_extract(spark: SparkSession, path: str, store: TableStore | None = None, again: bool = False) -> DataFrame:
    """Load an extract, a Parquet table or CSV files, into claims_raw in place of its earlier version; returns its rows.

    An extract that is loaded already is only loaded ``again`` on request.
    """
    claims = RawClaims(store or TableStore(spark, warehouse(spark, path)))
    return claims.load_whole(lambda: raw_source.ingest(spark, path), EXTRACT_SOURCE, fingerprint(spark, path), again)


def open_run(spark: SparkSession, extract_path: str, store: TableStore, config: ScoringConfig = DEFAULT_CONFIG) -> ScoringRun:
    """The scoring run over an extract with its tables in ``store``.

    Tables already built from the extract as it is now are read. A changed
    extract replaces them, and its own rows in claims_raw; rows of other
    deliveries stay there.
    """
    source = fingerprint(spark, extract_path)
    raw = load_extract(spark, extract_path, store, again=store.rebuild)
    versions = store.derive("raw_versions", source, lambda: quality.row_versions(raw))
    repeated = store.derive("repeated_keys", source, lambda: quality.repeated_keys(raw, versions))
    accepted = store.derive("claims_accepted", source, lambda: quality.accepted_claims(raw, repeated))
    run = ScoringRun(accepted, store, config, source)
    run.raw, run.versions, run.repeated = raw, versions, repeated
    return run


def extract_run(spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> ScoringRun:
    """The scoring run over a folder's claim extract, shared by all jobs and sessions."""
    path = table_path(data_dir, EXTRACT)
    return open_run(spark, path, TableStore(spark, warehouse(spark, path)), config)
