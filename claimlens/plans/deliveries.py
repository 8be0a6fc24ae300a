"""Scheduled processing of late deliveries against a warehouse of stage tables.

Every table names the deliveries that its rows came from, committed together
with the rows. A restart after a stop therefore skips the steps already done,
a delivery is never loaded twice, and running the job again returns the same
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans import stages
from claimlens.plans.late_runs import LATE_ROWS, LateMerge, load_late_batches, load_late_rows
from claimlens.sources import raw as raw_source
from claimlens.sources.tables import TableStore, fingerprint


def apply_delivery(spark: SparkSession, extract_path: str, late_path: str, warehouse: str | None = None) -> DataFrame:
    """Header check, load, merge and rescore of a late delivery; returns calibrated claims_scored.

    The claims are those of the extract with all deliveries applied so far. A
    claim's latest received row counts, so an older delivery may arrive last.
    """
    store = TableStore(spark, warehouse or stages.warehouse(spark, extract_path))
    base = stages.open_run(spark, extract_path, store)
    delivered = raw_source.read_delivery(spark, late_path)
    delivery = fingerprint(spark, late_path)
    store.append(raw_source.header_report(spark, delivered.columns), "header_checks", delivery)
    load_late_rows(spark, store, late_path)
    load_late_batches(store, late_path)

    merge = LateMerge(base, store.sources(LATE_ROWS), "current")
    result = merge.rescored.publish_all()
    merge.store.mark(f"applied-{delivery}", {"delivery": late_path})
    return result
