"""Runnable jobs: each takes a SparkSession and the folder holding the delivered tables.

The folder holds ``claim_extract.parquet`` (the claim extract),
``claim_extract_late.parquet`` (a later delivery with a drifted header) and
``claim_csv_lines.parquet`` (CSV files kept as text lines). Jobs that score
claims share one :class:`~claimlens.plans.stages.ScoringRun` per extract: its
tables last in the shared folder named by ``spark.checkpoint.dir``, so a new
session's reports read the stored run instead of repeating it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import cleaning, episodes, late, models, quality, reports, rules, scoring, sketches, what_if
from claimlens.plans.late_runs import late_merge, load_late_batches
from claimlens.plans.stages import (
    CSV_LINES,
    CSV_SOURCE,
    EXTRACT,
    EXTRACT_SOURCE,
    LATE,
    LATE_SOURCE,
    ScoringRun,
    extract_run,
    load_extract,
    open_run,
    table_path,
    warehouse,
)
from claimlens.schema import STAGE_TABLES
from claimlens.sources import csv_files
from claimlens.sources import raw as raw_source
from claimlens.sources.raw_claims import RawClaims, delivery_accounts
from claimlens.sources.tables import TableStore, create_tables, digest, fingerprint

# The set of stage tables that the last full refresh left.
REFRESHED = "last_refresh"


# Loading ------------------------------------------------------------------


def _warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, warehouse(spark, table_path(data_dir, EXTRACT)))


def ingest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the claim extract into the typed 43-column claims_raw table, repeats kept; returns its rows."""
    return load_extract(spark, table_path(data_dir, EXTRACT))


def _csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of CSV files kept as text lines, stored once."""
    path = table_path(data_dir, CSV_LINES)
    build = lambda: csv_files.record_pieces(csv_files.lines_in_blocks(spark.read.parquet(path)))
    return csv_files.records(_warehouse(spark, data_dir).derive("csv_records", fingerprint(spark, path), build))


def csv_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of delivered CSV files: records, missing values, inferred type and first five values."""
    return csv_files.preview(_csv_records(spark, data_dir))


def ingest_csv_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files kept as text lines into claims_raw, each file once; returns their typed rows."""
    store, found = _warehouse(spark, data_dir), _csv_records(spark, data_dir)
    rows = raw_source.conform(csv_files.read_table(found, "csv_file"), keep=("csv_file",))
    files = spark.read.parquet(table_path(data_dir, CSV_LINES)).select("file_name")
    loaded = RawClaims(store).load_new(rows, CSV_SOURCE, F.col("csv_file"), files)
    counts = lambda: RawClaims(store).with_origin().where(F.col("source") == CSV_SOURCE).groupBy("delivery").count()
    store.derive("csv_file_rows", digest(*RawClaims(store).deliveries(CSV_SOURCE)), counts)
    return loaded


def ingest_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batches of a late delivery with a drifted header into claims_raw, each once; returns their rows."""
    return load_late_batches(_warehouse(spark, data_dir), table_path(data_dir, LATE))


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery so far into claims_raw, each exactly once, and account for each."""
    ingest_extract(spark, data_dir)
    ingest_csv_delivery(spark, data_dir)
    ingest_late_delivery(spark, data_dir)
    claims = RawClaims(_warehouse(spark, data_dir))
    order = [EXTRACT_SOURCE, CSV_SOURCE, LATE_SOURCE]
    received = sorted(claims.deliveries(), key=lambda d: (order.index(d[0]), d[1]))
    return delivery_accounts(claims.with_origin(), received)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a late delivery's header with the 43 expected raw columns."""
    delivered = spark.read.parquet(table_path(data_dir, LATE)).columns
    return raw_source.header_report(spark, delivered)


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored column of the extract with its type, and the extract's row count."""
    return raw_source.dataset_preview(spark.read.parquet(table_path(data_dir, EXTRACT)))


# Raw quality ----------------------------------------------------------------


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """clm_id values that are null or carried by more than one raw row."""
    run = extract_run(spark, data_dir)
    return quality.key_audit(run.raw, run.versions)


def quarantine_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflicting clm_ids set aside (versions and raw rows); accepted claims are written too."""
    run = extract_run(spark, data_dir)
    run.store.overwrite(quality.quarantined_rows(run.raw, run.repeated), "claims_quarantine")
    return quality.quarantined_keys(run.raw, run.versions)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored column: missing, unconformable and distinct values."""
    return quality.raw_quality_report(raw_source.spread(spark.read.parquet(table_path(data_dir, EXTRACT))))


def date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, invalid and inconsistent dates among accepted claims."""
    return quality.date_anomalies(extract_run(spark, data_dir).accepted)


def beneficiary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beneficiaries whose repeated demographic attributes disagree."""
    return quality.beneficiary_conflicts(extract_run(spark, data_dir).raw)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered more than once."""
    run = extract_run(spark, data_dir)
    return quality.exact_duplicate_rows(run.raw, run.versions)


# Cleaning and rules ---------------------------------------------------------


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claims_clean table over the accepted claims."""
    return extract_run(spark, data_dir).publish_clean()


def provider_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 95th percentile payment per provider."""
    return cleaning.provider_baseline(extract_run(spark, data_dir).clean)


def procedure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact payment quartiles per procedure code."""
    return rules.procedure_quartiles(extract_run(spark, data_dir).clean)


def _rule(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return extract_run(spark, data_dir).flags.select("clm_id", name)


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims starting on or before the end of the patient's previous claim for the diagnosis."""
    return _rule(spark, data_dir, "rule_dup")


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims of patients without coverage months."""
    return _rule(spark, data_dir, "rule_cov")


def rule_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dialysis billed for patients without recorded chronic kidney disease."""
    return _rule(spark, data_dir, "rule_mismatch")


def rule_upcoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments above the procedure's q3 + 3 * IQR fence."""
    return _rule(spark, data_dir, "rule_upcode")


def rule_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient liability share outside the 2%-50% band."""
    return _rule(spark, data_dir, "rule_liability")


def flag_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule_flags table: five flags and their count per claim."""
    return extract_run(spark, data_dir).publish_flags()


# Scoring --------------------------------------------------------------------


def provider_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-provider volume, median payment, flag rate and procedure variety."""
    return extract_run(spark, data_dir).profile


def provider_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled provider profile measures."""
    return scoring.provider_scaled_features(extract_run(spark, data_dir).profile)


def provider_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider risk 0-100 (step-scaled procedure variety)."""
    return extract_run(spark, data_dir).risk


def provider_risk_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider risk with procedure variety scaled continuously."""
    run = extract_run(spark, data_dir)
    return scoring.provider_risk(run.profile, replace(run.config, variety="continuous"))


def claim_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim's payment excess over its provider's 95th percentile, relative to it."""
    return scoring.claim_residuals(extract_run(spark, data_dir).clean)


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three normalised ingredients of each claim's anomaly score."""
    run = extract_run(spark, data_dir)
    return scoring.score_components(run.flagged, run.risk, run.config).select("clm_id", "s_resid", "s_rules", "s_prisk")


def score_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """claims_scored with the fixed 0.85 priority threshold."""
    return extract_run(spark, data_dir).publish_scored(calibrated=False)


def score_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact 99th percentile of all anomaly scores."""
    run = extract_run(spark, data_dir)
    return spark.createDataFrame([(run.p_cut,)], "p_cut double")


def calibrate_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """claims_scored with priority re-marked at the 99th-percentile cutoff."""
    return extract_run(spark, data_dir).publish_scored(calibrated=True)


def refresh(spark: SparkSession, extract_path: str, root: str) -> ScoringRun:
    """Run the whole flow from a raw extract into the folder ``root``, replacing every stage table.

    Each table is replaced atomically, so a reader sees a stage's previous or
    new complete contents; after a stop, running again finishes with the same
    tables.
    """
    store = TableStore(spark, root, rebuild=True)
    create_tables(store, STAGE_TABLES)
    run = open_run(spark, extract_path, store)
    store.overwrite(quality.key_audit(run.raw, run.versions), "key_audit")
    store.overwrite(quality.quarantined_rows(run.raw, run.repeated), "claims_quarantine")
    run.publish_all()
    # Other deliveries in claims_raw take no part in a refresh.
    tables = dict.fromkeys(STAGE_TABLES) | {"claims_raw": EXTRACT_SOURCE}
    store.keep_set(REFRESHED, tables, fingerprint(spark, extract_path))
    return run


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole scoring flow over the extract; returns the calibrated claims_scored table."""
    path = table_path(data_dir, EXTRACT)
    return refresh(spark, path, warehouse(spark, path)).store.read("claims_scored")


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stage tables as the last full refresh left them: their keys, and what was lost or added between stages."""
    path = table_path(data_dir, EXTRACT)
    store, source = _warehouse(spark, data_dir), fingerprint(spark, path)
    if store.read_set(REFRESHED, source) is None:
        refresh(spark, path, store.root)
    tables = store.read_set(REFRESHED, source)
    return quality.audit_keys(
        {
            "claims_raw": (tables["claims_raw"], "clm_id", None),
            "claims_clean": (tables["claims_clean"], "clm_id", "claims_raw"),
            "rule_flags": (tables["rule_flags"], "clm_id", "claims_clean"),
            "provider_risk": (tables["provider_risk"], "prf_physn_npi_1", "claims_clean"),
            "claims_scored": (tables["claims_scored"], "clm_id", "claims_clean"),
        }
    )


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five dashboard tables from the stored scoring run; returns the kpis table."""
    return extract_run(spark, data_dir).publish_reports()


# Reports --------------------------------------------------------------------


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims scored, flagged and prioritised, with shares."""
    return reports.kpis(extract_run(spark, data_dir).claims)


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest-risk providers."""
    return reports.top_providers(extract_run(spark, data_dir).risk)


def state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly claims, payments, flag rate and priority claims per state."""
    return reports.state_trends(extract_run(spark, data_dir).claims)


def priority_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every priority claim, highest score first."""
    return reports.priority_queue(extract_run(spark, data_dir).claims)


def high_flag_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers with a flag rate above 90%."""
    return reports.high_flag_providers(extract_run(spark, data_dir).risk)


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of rules fires on the same claim."""
    return reports.rule_cooccurrence(extract_run(spark, data_dir).flags)


def provider_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider, claims flagged by each rule."""
    return reports.provider_rule_breakdown(extract_run(spark, data_dir).flagged)


def procedure_upcoding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure: quartiles, upcoding fence and claims above it."""
    run = extract_run(spark, data_dir)
    return reports.procedure_upcoding_summary(run.flagged, rules.procedure_quartiles(run.clean))


def beneficiary_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: claims, flagged and priority claims, total paid, highest score."""
    return reports.beneficiary_risk_summary(extract_run(spark, data_dir).claims)


def provider_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and service month: claims, flagged claims, total paid."""
    return reports.provider_month_trend(extract_run(spark, data_dir).flagged)


def state_top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the three providers with the most priority claims."""
    return reports.state_top_providers(extract_run(spark, data_dir).claims)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact anomaly-score deciles with the claims at or above each."""
    return reports.score_deciles(extract_run(spark, data_dir).scored_wide)


def priority_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-queue sizes under several cutoff rules."""
    return reports.priority_sweep(extract_run(spark, data_dir).scored_wide)


def monthly_queue_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's claims scored as a batch of their own, and its review queue compared with the full run's."""
    run = extract_run(spark, data_dir)
    periods = run.store.derive("monthly_overlaps", run.source, lambda: what_if.overlaps_in_months(run.accepted))
    flag = lambda: what_if.flag_months(run.accepted, run.config, periods)
    flagged = run.store.derive("monthly_flagged", run.source, flag)
    build = lambda: what_if.score_months(flagged, run.claims, run.config)
    found = what_if.compare_queues(run.store.derive("monthly_scored", run.source, build), run.config)
    month = F.when(F.col("batch") != "", F.to_date("batch")).alias("service_month")
    return found.select(month, "claims", "p_cut", "priority", "priority_full", "priority_both")


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each fraud rule does to the review queue: claims that leave or enter it when the rule is switched off."""
    run = extract_run(spark, data_dir)
    build = lambda: what_if.score_without_rules(run.claims, run.profile, run.config)
    return what_if.rule_impact(run.store.derive("scored_without_rules", run.source, build), run.config)


def queue_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which providers the review queue draws on, with shares of their claims."""
    return reports.queue_by_provider(extract_run(spark, data_dir).claims)


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services billed more than once under different claim numbers, and what the repeats cost."""
    return reports.duplicate_billing(extract_run(spark, data_dir).clean)


def overlap_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's overlapping claims for one diagnosis merged into episodes."""
    return episodes.overlap_episodes(extract_run(spark, data_dir).clean)


def dialysis_ckd_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dialysis claims by kidney-disease flag, with mismatches."""
    return reports.dialysis_ckd_summary(extract_run(spark, data_dir).flagged)


def county_payment_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact payment median and 95th percentile per state and county."""
    return reports.county_payment_baseline(extract_run(spark, data_dir).clean)


def provider_procedure_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's claims and payments per procedure, with shares."""
    return reports.provider_procedure_mix(extract_run(spark, data_dir).clean)


def liability_ratio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure: liability-to-payment ratios and the share outside the band."""
    return reports.liability_ratio_profile(extract_run(spark, data_dir).clean)


def coverage_gap_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: claims with no coverage months recorded, and with zero or fewer."""
    return reports.coverage_gap_by_state(extract_run(spark, data_dir).clean)


# Late deliveries ------------------------------------------------------------


def merge_late_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted claims with the late delivery upserted by latest receipt."""
    return late_merge(spark, data_dir).merged


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each claim across the extract and late corrections, with the time it was in force."""
    history = late_merge(spark, data_dir).history
    payment = F.col("line_nch_pmt_amt_1").alias("payment")
    return history.select("clm_id", "version", "valid_from", "valid_to", payment, "is_current")


def late_correction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each late correction changed in an accepted claim."""
    merge = late_merge(spark, data_dir)
    return late.late_correction_diff(merge.base.accepted, merge.merged)


def rescore_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages recomputed over the merged claims; calibrated claims_scored."""
    return late_merge(spark, data_dir).rescored.publish_all()


def priority_change_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims that entered or left the review queue because of the late delivery."""
    merge = late_merge(spark, data_dir)
    return late.priority_changes(merge.base.calibrated, merge.rescored.calibrated)


def provider_risk_change_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the late delivery moves each provider's risk score."""
    merge = late_merge(spark, data_dir)
    return late.risk_changes(merge.base.risk, merge.rescored.risk)


def process_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, load, merge and rescore a late delivery; applying it again changes nothing."""
    from claimlens.plans.deliveries import apply_delivery

    return apply_delivery(spark, table_path(data_dir, EXTRACT), table_path(data_dir, LATE))


# Approximate statistics, sampling and models --------------------------------


def approx_provider_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-provider median and 95th percentile payment."""
    return sketches.approx_provider_baseline(extract_run(spark, data_dir).clean)


def approx_procedure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-procedure payment quartiles."""
    return sketches.approx_procedure_quartiles(extract_run(spark, data_dir).clean)


def approx_score_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 99th-percentile cutoff and the exact queue size it gives."""
    return sketches.approx_score_cutoff(extract_run(spark, data_dir).scored_wide)


def approx_distinct_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per provider."""
    return sketches.approx_distinct_per_provider(extract_run(spark, data_dir).clean, "bene_id", "beneficiaries")


def approx_unique_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct procedures per provider."""
    return sketches.approx_distinct_per_provider(extract_run(spark, data_dir).clean, "hcpcs_cd_1", "procedures")


def heavy_hitter_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedures with at least 1% of all claims."""
    return sketches.heavy_hitter_procedures(extract_run(spark, data_dir).clean)


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% audit sample of claims, stratified by state."""
    return sketches.audit_sample(extract_run(spark, data_dir).clean)


def provider_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers grouped into peer clusters, each scored against its peers."""
    return models.provider_peer_clusters(extract_run(spark, data_dir).profile)


def claim_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim's departure from a learned model of normal payments."""
    return models.claim_outlier_scores(extract_run(spark, data_dir).clean)
