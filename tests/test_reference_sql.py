"""Every job with a reference SQL definition agrees with it on the delivered tables.

The reference SQL runs in DuckDB over the same Parquet files; rows are
compared as multisets with floating-point values compared to 1e-9 relative.
"""

from __future__ import annotations

import os

import pytest

from claimlens.plans import jobs
from claimlens.plans.reference_sql import QUERIES
from claimlens.streaming import jobs as stream_jobs

from .compare import compare, duck_connection


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


def folders():
    root = os.environ["TEST_DATA_DIR"]
    return [f"{root}/sf0.01", f"{root}/odd"]


@pytest.fixture(scope="module", params=folders(), ids=lambda p: os.path.basename(p))
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def con(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, folder, con, name):
    ok, message = compare(job(name)(spark, folder), con, QUERIES[name])
    assert ok, f"{name}: {message}"
