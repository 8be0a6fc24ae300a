"""The overlap flags of a stream against those of all claims at once."""

from __future__ import annotations

import random
import tempfile

import pytest

from claimlens.operators.cleaning import claim_features
from claimlens.operators.quality import accepted_claims
from claimlens.operators.rules import with_overlap
from claimlens.sources import buckets, raw
from claimlens.sources.tables import TableStore
from claimlens.streaming.overlap import OverlapState
from tests.conftest import text_delivery


def claims(seed: int, n: int) -> list[dict]:
    """Made-up claims of a few patients, with repeats, second versions of a claim, and missing values."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        start = pick.randint(1, 25)
        rows.append(
            {
                "clm_id": pick.choice([i, i, i, pick.randrange(n), None]),
                "desynpuf_id": pick.choice(["A", "A", "B", None]),
                "icd9_dgns_cd_1": pick.choice(["401", "V10", None]),
                "clm_from_dt": pick.choice([f"200901{start:02d}"] * 9 + ["0"]),
                "clm_thru_dt": f"200901{start + pick.randint(0, 5):02d}",
            }
        )
    return rows + pick.sample(rows, n // 5)


def batch_flags(rows) -> set:
    whole = with_overlap(claim_features(accepted_claims(rows))).select("clm_id", "rule_dup")
    return set(map(tuple, whole.collect()))


def test_flags_follow_arrivals_in_any_order_and_survive_stops(spark, monkeypatch):
    monkeypatch.setattr(buckets, "MERGE_WIDTH", 2)
    store = TableStore(spark, tempfile.mkdtemp(prefix="overlap-"))
    rows = claims(7, 60)
    arrived = None
    for number in range(3):
        batch = raw.conform(text_delivery(spark, rows[number::3]))
        arrived = batch if arrived is None else arrived.unionByName(batch)
        state = OverlapState(store, buckets=3)
        if number % 2:
            # Stop after the second of the three writes, then run the batch again.
            with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
                stopped.setattr(state.changes, "add", lambda *_: (_ for _ in ()).throw(InterruptedError()))
                state.update(batch, number)
        state.update(batch, number)
        found = [tuple(r) for r in state.flags().collect()]
        assert len(found) == len(set(found)) and set(found) == batch_flags(arrived)
    state.update(batch, number)
    assert set(map(tuple, state.flags().collect())) == set(found)
    assert len(store.parts("versions")) == 2


def test_a_batch_reads_only_the_buckets_it_touches(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="overlap-"))
    state = OverlapState(store)
    people = [{"clm_id": i, "desynpuf_id": f"P{i}", "clm_from_dt": "20090101", "clm_thru_dt": "20090102"} for i in range(200)]
    state.update(raw.conform(text_delivery(spark, people)), 0)
    known = state.versions.before("batch-1", spark.createDataFrame([(5,)], "clm_id long"))
    assert len({f.rsplit("/", 2)[1] for f in known.inputFiles()}) == 1
    assert known.where("clm_id = 5").count() == 1 and known.count() < 20


def test_no_rows(spark):
    state = OverlapState(TableStore(spark, tempfile.mkdtemp(prefix="overlap-")))
    state.update(raw.conform(text_delivery(spark, [])), 0)
    assert state.flags().count() == 0
