"""Structured Streaming jobs over claim deliveries.

Each job reads a delivery as a file stream (a folder where delivery files
arrive, or one file), conforms rows as the batch load does, and writes to a
sink whose progress is recorded in a checkpoint under the shared work folder.
A restart resumes from the last committed micro-batch: file sinks and
per-batch folders are written idempotently, so no row is lost or written
twice. The jobs here run with an available-now trigger (process what has
arrived, then stop), which is how a scheduled loader runs; the same queries
run continuously with a processing-time trigger.

Running totals and daily intake are kept as a log of per-batch updates keyed by
batch id; the current result is the latest update per key, read with one
grouped pass.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.features import coverage_months, patient_liability
from claimlens.operators import rules
from claimlens.operators.scoring import residual_ratio
from claimlens.plans.stages import EXTRACT, LATE, extract_run, table_path
from claimlens.session import bounded_state, small_functions, work_root
from claimlens.sources import raw as raw_source
from claimlens.sources.tables import FileSystem, TableStore, digest, fingerprint
from claimlens.streaming.overlap import OverlapState

STREAM_VERSION = "4"
# What one micro-batch reads of the files that have arrived.
BATCH_BYTES = 1 << 30


def stream_location(spark: SparkSession, job: str, *inputs: str) -> str:
    """The stable folder of a stream job over given inputs: checkpoint and sink live here.

    A landing folder (or pattern) keeps its place however many files arrive in
    it. A single file that was replaced is another delivery, with a place of its own.
    """
    fs = FileSystem(spark)
    key = digest(*(fingerprint(spark, path) if fs.is_file(path) else path for path in inputs))
    return f"{work_root(spark)}/claimlens/streams/{job}-v{STREAM_VERSION}-{key}"


def read_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream over a delivery folder, or over one delivered Parquet file.

    A single file is addressed through a glob that matches only it, because a
    file stream needs a folder or a pattern. A micro-batch takes files up to
    ``batch_bytes``, and one at least: each has fixed costs (its commit, the
    state of every partition), which are paid per volume and not per file.
    """
    schema = spark.read.parquet(path).schema
    source = f"{path[:-1]}[{path[-1]}]" if FileSystem(spark).is_file(path) else path
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def run_to_sink(df: DataFrame, location: str, stateful: bool = False) -> DataFrame:
    """Append a stream to a Parquet sink until the arrived input is consumed; read the sink.

    The file sink commits each micro-batch in its metadata log, so a reader
    sees only committed files and a restarted stream never appends twice.
    ``stateful`` says that the stream remembers rows from batch to batch.
    """
    spark = df.sparkSession
    writer = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", f"{location}/checkpoint")
        .option("path", f"{location}/sink")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with small_functions(spark), bounded_state(spark) if stateful else nullcontext():
        query = writer.start()
    query.awaitTermination()
    return spark.read.schema(df.schema).parquet(f"{location}/sink")


def run_batches(
    df: DataFrame, location: str, handle: Callable[[DataFrame, int], None], mode: str = "update", stateful: bool = False
) -> None:
    """Run a stream with a per-batch handler until the arrived input is consumed; for stateful see :func:`run_to_sink`."""
    spark = df.sparkSession
    writer = (
        df.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{location}/checkpoint")
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    with small_functions(spark), bounded_state(spark) if stateful else nullcontext():
        query = writer.start()
    query.awaitTermination()


def write_batch(df: DataFrame, store: TableStore, name: str, batch_id: int) -> None:
    """Add one micro-batch's rows to a log; a batch that runs again after a stop is not added twice."""
    store.append(df.withColumn("_batch", F.lit(batch_id).cast(T.LongType())), name, f"batch-{batch_id}")


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each key's latest batch in an update log."""
    latest = F.max("_batch").over(Window.partitionBy(*keys))
    return log.withColumn("_latest", latest).where(F.col("_batch") == F.col("_latest")).drop("_latest", "_batch")


def read_log(store: TableStore, name: str, schema: T.StructType) -> DataFrame:
    """All rows of a log so far; none before its first batch."""
    if store.exists(name):
        return store.read(name)
    return store.spark.createDataFrame([], T.StructType([*schema, T.StructField("_batch", T.LongType())]))


# Loading --------------------------------------------------------------------


def stream_ingest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load claim rows as delivery files arrive; the sink equals the batch load as a multiset."""
    path = table_path(data_dir, EXTRACT)
    location = stream_location(spark, "ingest", path)
    return run_to_sink(raw_source.conform(read_stream(spark, path)), location)


def restartable_load(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Load deliveries into ``claims_raw`` so that the job can be stopped and restarted at any point.

    Micro-batches collect in a staging table, each committed with its number; a
    restart resumes after the last one. When all that has arrived is loaded,
    the staged rows become claims_raw in one commit, so a reader never sees a
    partial load. Files that arrive later are added by the next run.
    """
    store = TableStore(spark, root)
    conformed = raw_source.conform(read_stream(spark, path))

    def load(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, "raw_load", f"batch-{batch_id}")

    run_batches(conformed, f"{root}/raw_load_progress", load, mode="append")
    return store.publish("raw_load", "claims_raw")


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restartable raw load of the claim extract (see :func:`restartable_load`)."""
    path = table_path(data_dir, EXTRACT)
    return restartable_load(spark, path, stream_location(spark, "restartable", path))


# Row-level screening ----------------------------------------------------------


def row_rules(conformed: DataFrame) -> DataFrame:
    """Coverage, dialysis-mismatch and liability flags of conformed rows (no other claims needed)."""
    df = conformed.select(
        "clm_id",
        "hcpcs_cd_1",
        "line_nch_pmt_amt_1",
        coverage_months(F.col("plan_cvrg_mos_num"), F.col("bene_hi_cvrage_tot_mons")).alias("coverage_mos"),
        F.col("sp_chrnkidn").alias("chronic_ckd"),
        patient_liability(F.col("line_bene_ptb_ddctbl_amt_1"), F.col("line_coinsrnc_amt_1")).alias("pt_liability"),
    )
    return df.select(
        "clm_id",
        rules.coverage_rule().alias("rule_cov"),
        rules.mismatch_rule().alias("rule_mismatch"),
        rules.liability_rule().alias("rule_liability"),
    )


def stream_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag arriving rows with the rules that need no other claims, each row once."""
    path = table_path(data_dir, EXTRACT)
    conformed = raw_source.conform(read_stream(spark, path)).where(F.col("clm_id").isNotNull())
    return run_to_sink(row_rules(conformed), stream_location(spark, "row_rules", path))


def stream_score_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen arriving late rows against payment baselines frozen from the last full run.

    The baselines are taken from the batch run's tables when the stream first
    starts and joined to it as static tables; they do not move as late rows
    arrive, nor when the stream is restarted.
    """
    late_path = table_path(data_dir, LATE)
    location = stream_location(spark, "screen", late_path, table_path(data_dir, EXTRACT))
    store = TableStore(spark, f"{location}/baselines")

    def provider_baseline() -> DataFrame:
        claims = extract_run(spark, data_dir).clean
        return claims.select("prf_physn_npi_1", "provider_p95").where(F.col("prf_physn_npi_1").isNotNull()).distinct()

    def procedure_quartiles() -> DataFrame:
        return rules.procedure_quartiles_cents(extract_run(spark, data_dir).clean)

    providers = store.derive("provider_baseline", "frozen", provider_baseline)
    quartiles = store.derive("procedure_quartiles", "frozen", procedure_quartiles)
    conformed = raw_source.conform(read_stream(spark, late_path), keep=("received_ts",))
    rows = conformed.where(F.col("clm_id").isNotNull()).withColumns(
        {
            "coverage_mos": coverage_months(F.col("plan_cvrg_mos_num"), F.col("bene_hi_cvrage_tot_mons")),
            "chronic_ckd": F.col("sp_chrnkidn"),
            "pt_liability": patient_liability(F.col("line_bene_ptb_ddctbl_amt_1"), F.col("line_coinsrnc_amt_1")),
        }
    )
    joined = rows.join(providers, "prf_physn_npi_1", "left").join(quartiles, "hcpcs_cd_1", "left")
    screened = joined.select(
        "clm_id",
        "received_ts",
        rules.upcoding_rule(F.col("q1_c"), F.col("q3_c")).alias("rule_upcode"),
        residual_ratio().alias("resid_ratio"),
        rules.coverage_rule().alias("rule_cov"),
        rules.mismatch_rule().alias("rule_mismatch"),
        rules.liability_rule().alias("rule_liability"),
    )
    return run_to_sink(screened, location)


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows identical in every delivered column to a row already seen; keep the first arrival.

    The seen rows are the streaming deduplication state, kept in the
    checkpoint and partitioned across executors by the row's columns.
    """
    path = table_path(data_dir, LATE)
    arriving = read_stream(spark, path)
    distinct = arriving.dropDuplicates(arriving.columns)
    conformed = raw_source.conform(distinct, keep=("source_batch", "received_ts"))
    return run_to_sink(conformed, stream_location(spark, "dedup", path), stateful=True)


# Stateful aggregation ---------------------------------------------------------

PROVIDER_TOTALS = T.StructType(
    [
        T.StructField("prf_physn_npi_1", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("paid_rows", T.LongType()),
        T.StructField("paid_total", T.DecimalType(28, 2)),
    ]
)


def stream_provider_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running row counts and payments per provider, updated as rows arrive."""
    path = table_path(data_dir, EXTRACT)
    location = stream_location(spark, "provider_totals", path)
    totals = (
        raw_source.conform(read_stream(spark, path))
        .where(F.col("prf_physn_npi_1").isNotNull())
        .groupBy("prf_physn_npi_1")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
            F.count("line_nch_pmt_amt_1").cast(T.LongType()).alias("paid_rows"),
            F.sum("line_nch_pmt_amt_1").cast(T.DecimalType(28, 2)).alias("paid_total"),
        )
    )
    store = TableStore(spark, location)
    run_batches(totals, location, lambda batch, batch_id: write_batch(batch, store, "updates", batch_id), stateful=True)
    return latest_per_key(read_log(store, "updates", PROVIDER_TOTALS), ["prf_physn_npi_1"])


DAILY_CLAIMS = T.StructType(
    [
        T.StructField("received_day", T.DateType()),
        T.StructField("clm_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("paid_total", T.DecimalType(28, 2)),
    ]
)


def stream_received_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily intake of a late delivery by UTC day received, however late rows arrive.

    Rows are counted in event-time windows of one day per (day, claim), with
    no watermark, so no row is dropped as late; a day's figures are the sum
    over its claims of their latest running totals.
    """
    path = table_path(data_dir, LATE)
    location = stream_location(spark, "received_daily", path)
    rows = raw_source.conform(read_stream(spark, path), keep=("received_ts",))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / F.lit(86400)).cast("int"))
    per_claim = (
        rows.groupBy(F.window("received_ts", "1 day"), "clm_id")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
            F.sum("line_nch_pmt_amt_1").cast(T.DecimalType(28, 2)).alias("paid_total"),
        )
        .select(day.alias("received_day"), "clm_id", "rows", "paid_total")
    )
    store = TableStore(spark, location)
    run_batches(per_claim, location, lambda batch, batch_id: write_batch(batch, store, "updates", batch_id), stateful=True)
    current = latest_per_key(read_log(store, "updates", DAILY_CLAIMS), ["received_day", "clm_id"])
    return current.groupBy("received_day").agg(
        F.sum("rows").cast(T.LongType()).alias("rows"),
        F.count("clm_id").cast(T.LongType()).alias("distinct_claims"),
        F.sum("paid_total").cast(T.DecimalType(28, 2)).alias("paid_total"),
    )


# Overlap flags kept current -----------------------------------------------------


def stream_overlap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the overlapping-claim flag current per claim as claims arrive in any order.

    The claims seen so far are filed by bucket (see :class:`OverlapState`), so
    the cost of a micro-batch follows the patients it touches.
    """
    path = table_path(data_dir, EXTRACT)
    location = stream_location(spark, "overlap", path)
    state = OverlapState(TableStore(spark, location))
    run_batches(raw_source.conform(read_stream(spark, path)), location, state.update, mode="append")
    return state.flags()
