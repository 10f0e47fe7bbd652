"""Every analysis with reference SQL equals DuckDB's answer over the same tables."""

from __future__ import annotations

import os

import pytest

from monthwise.plans import jobs, reference_sql, reference_sql_names
from monthwise.streaming import jobs as stream_jobs
from tests.duckdb_compare import compare

NAMES = reference_sql_names()


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    location = os.path.join(data_dir, folder)
    if not os.path.isdir(location):
        location = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(location):
        pytest.skip(f"no {folder} tables")
    message = compare(_job(name)(spark, location), location, reference_sql(name))
    assert message is None, message


def test_every_sql_has_a_job():
    for name in NAMES:
        assert callable(_job(name))
