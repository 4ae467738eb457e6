"""Test every job end to end on empty tables and, where available, against its equivalent SQL."""

from __future__ import annotations

from contextlib import suppress

import pytest

from farelake.catalog import get_all_jobs, get_equivalent_sql
from tests.comparison import assert_matches_sql
from tests.side_by_side import run_cases_concurrently

JOBS = get_all_jobs()
CASES = [
    (name, tables)
    for name, job in JOBS.items()
    for tables in ("sample", "awkward", "empty")
    if tables == "empty" or get_equivalent_sql(job)
]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, empty_dir):
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    with suppress(pytest.skip.Exception):
        data_dirs["sample"] = request.getfixturevalue("sample_dir")

    def check_job(name: str, tables: str) -> None:
        result_df = JOBS[name](spark, data_dirs[tables])
        sql = get_equivalent_sql(JOBS[name])
        if sql:
            assert_matches_sql(result_df, data_dirs[tables], sql)
        else:
            assert result_df.collect() == []

    yield from run_cases_concurrently(request, test_job, check_job)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job(request, outcomes, name, tables):
    request.getfixturevalue(f"{tables}_dir")
    outcomes[name, tables].result()
