"""Stage tables change atomically: a failed write leaves the previous contents readable."""

from __future__ import annotations

import tempfile

import pytest

from claimlens.sources.tables import TableStore


def test_overwrite_append_and_failed_write(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    first = spark.createDataFrame([(1,), (2,)], "x int")
    assert sorted(r[0] for r in store.overwrite(first, "t").collect()) == [1, 2]
    store.append(spark.createDataFrame([(3,)], "x int"), "t")
    assert sorted(r[0] for r in store.read("t").collect()) == [1, 2, 3]

    failing = spark.range(5).selectExpr("raise_error('stopped') AS x")
    with pytest.raises(Exception):
        store.overwrite(failing, "t")
    assert sorted(r[0] for r in store.read("t").collect()) == [1, 2, 3]

    store.overwrite(spark.createDataFrame([(7,)], "x int"), "t")
    assert [r[0] for r in store.read("t").collect()] == [7]


def test_markers(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    assert store.marker("m") is None
    store.mark("m", {"a": 1})
    store.mark("m", {"a": 2})
    assert store.marker("m") == {"a": 1}


def test_create_tables_declares_empty_typed_tables(spark):
    from claimlens.schema import STAGE_TABLES
    from claimlens.sources.tables import create_tables

    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    create_tables(store, STAGE_TABLES)
    for name, schema in STAGE_TABLES.items():
        table = store.read(name)
        assert table.count() == 0
        assert [f.name for f in table.schema] == [f.name for f in schema]
    store.overwrite(spark.createDataFrame([(1, 0.5, 1, True)], STAGE_TABLES["claims_scored"]), "claims_scored")
    create_tables(store, STAGE_TABLES)
    assert store.read("claims_scored").count() == 1
