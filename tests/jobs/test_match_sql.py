"""Check that every job with reference SQL exactly matches the result of running that SQL in DuckDB."""

import pytest

from tallymill.catalog import JOBS
from tallymill.plans.plain_sql import load_reference_sql
from tests.support.compare import assert_matches_sql
from tests.support.side_by_side import run_cases_concurrently

# Case name -> (Spark session fixture name, data directory fixture name).
CASES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "crowded": ("crowded_spark", "awkward_dir"),
    "bare": ("spark", "bare_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def comparisons(request):
    def make_check(name, case):
        session, data_dir = map(request.getfixturevalue, CASES[case])
        return lambda: assert_matches_sql(
            JOBS[name](session, data_dir), JOBS[name], data_dir
        )

    yield from run_cases_concurrently(request, make_check)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if load_reference_sql(job)]
)
@pytest.mark.parametrize("case", CASES)
def test_job_matches_reference_sql(request, comparisons, name, case):
    comparisons[request.node.nodeid].result()
