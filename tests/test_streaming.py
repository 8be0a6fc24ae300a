"""Stream jobs resume after a stop without losing or repeating rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimlens import session
from claimlens.sources import raw as raw_source
from claimlens.streaming import jobs
from claimlens.streaming.jobs import read_stream, restartable_load, run_to_sink


def split_delivery(spark, source: str, parts: int) -> tuple[str, list]:
    """Write a delivery as several files in a landing folder; returns the folder and the parts."""
    landing = tempfile.mkdtemp(prefix="landing-")
    df = spark.read.parquet(source).withColumn("_part", F.abs(F.xxhash64(*spark.read.parquet(source).columns)) % parts)
    pieces = [df.where(F.col("_part") == i).drop("_part") for i in range(parts)]
    return landing, pieces


def test_restartable_load_resumes_and_publishes_once(spark, data_root):
    source = f"{data_root}/sf0.001/claim_extract.parquet"
    landing, pieces = split_delivery(spark, source, 3)
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    pieces[0].write.parquet(f"{landing}/part-0")

    # First run sees only the first file, as if the job had stopped after it.
    staged = run_to_sink(raw_source.conform(read_stream(spark, f"{landing}/*")), f"{warehouse}/raw_load")
    first = staged.count()
    for i in (1, 2):
        pieces[i].write.parquet(f"{landing}/part-{i}")
    table = restartable_load(spark, f"{landing}/*", warehouse)
    expected = raw_source.conform(spark.read.parquet(source))
    assert table.count() == expected.count() > first
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0
    again = restartable_load(spark, f"{landing}/*", warehouse)
    assert again.count() == expected.count()


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_go_on_when_files_arrive(spark, data_root):
    """Three files, the last of them after a restart: every stream ends like one run over all rows."""
    folder, whole = tempfile.mkdtemp(prefix="arriving-"), tempfile.mkdtemp(prefix="whole-")
    names = ("claim_extract.parquet", "claim_extract_late.parquet")
    pieces = {name: split_delivery(spark, f"{data_root}/sf0.001/{name}", 3)[1] for name in names}
    streams = [
        jobs.ingest_restart,
        jobs.stream_ingest_extract,
        jobs.stream_rule_flags,
        jobs.stream_provider_totals,
        jobs.stream_received_daily,
        jobs.stream_dedup_deliveries,
        jobs.stream_overlap_alerts,
    ]
    for name in names:
        for piece in pieces[name][:2]:
            piece.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        spark.read.parquet(f"{data_root}/sf0.001/{name}").coalesce(1).write.parquet(f"{whole}/{name}")
    for stream in streams:
        stream(spark, folder)
    screened = jobs.stream_score_against_baseline(spark, folder).collect()
    for name in names:
        pieces[name][2].coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
    for stream in streams:
        assert same_rows(stream(spark, folder), stream(spark, whole)), stream.__name__
    again = jobs.stream_score_against_baseline(spark, folder).collect()
    assert not set(screened) - set(again), "baselines stay frozen, so earlier rows keep their results"
    assert len(again) > len(screened)


def test_a_micro_batch_takes_files_by_volume(spark, data_root):
    landing, pieces = split_delivery(spark, f"{data_root}/sf0.001/claim_extract.parquet", 3)
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(f"{landing}/claims")

    def batches(**limits) -> list[int]:
        seen = []
        stream = read_stream(spark, f"{landing}/claims", **limits)
        jobs.run_batches(stream, tempfile.mkdtemp(prefix="batches-"), lambda batch, number: seen.append(batch.count()), "append")
        return seen

    whole, single = batches(), batches(batch_bytes=1)
    assert len(whole) == 1 and len(single) == 3 and sum(single) == whole[0]


def test_loads_run_as_functions_that_the_jvm_compiles(spark, data_root, monkeypatch):
    limits = []
    key = "spark.sql.codegen.hugeMethodLimit"

    def watch(writer, name):
        run = getattr(writer, name)

        def watched(self, *args, **kwargs):
            limits.append(self._spark.conf.get(key))
            return run(self, *args, **kwargs)

        monkeypatch.setattr(writer, name, watched)

    watch(DataStreamWriter, "start")
    watch(DataFrameWriter, "parquet")
    source, before = f"{data_root}/sf0.001/claim_extract.parquet", spark.conf.get(key)
    restartable_load(spark, source, tempfile.mkdtemp(prefix="warehouse-"))
    assert limits == ["8000", "8000"] and spark.conf.get(key) == before
    run_to_sink(raw_source.conform(read_stream(spark, source)), tempfile.mkdtemp(prefix="sink-"))
    assert limits == ["8000"] * 3 and spark.conf.get(key) == before


@pytest.mark.parametrize(
    "job, name, source",
    [
        (jobs.stream_provider_totals, "provider_totals", "claim_extract.parquet"),
        (jobs.stream_received_daily, "received_daily", "claim_extract_late.parquet"),
        (jobs.stream_dedup_deliveries, "dedup", "claim_extract_late.parquet"),
    ],
)
def test_state_is_dealt_over_a_bounded_number_of_partitions(spark, data_root, monkeypatch, tmp_path, job, name, source):
    monkeypatch.setattr(session, "STATE_PARTITIONS", 3)
    spark.read.parquet(f"{data_root}/sf0.001/{source}").limit(20).write.parquet(f"{tmp_path}/{source}")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert job(spark, str(tmp_path)).count() > 0
    location = jobs.stream_location(spark, name, f"{tmp_path}/{source}")
    assert len([x for x in os.listdir(f"{location}/checkpoint/state/0") if x.isdigit()]) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
