"""Check that every job with a reference SQL query matches it on typical, edge-case and empty tables."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.compare import assert_matches_sql
from tiercast.catalog import discover_jobs

JOBS = discover_jobs()


def get_reference_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), f"{job_name.upper()}_SQL", None)
        if find_spec(module)
        else None
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, get_reference_sql(name))
