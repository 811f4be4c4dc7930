"""Check that incremental jobs recover from failures and produce correct results regardless of arrival order.

Each job receives the edge-case tables in three batches of shuffled rows, so records arrive out of order and
duplicates span batches. One failure is injected just before a commit and another just after one.
"""

from pathlib import Path

import pytest

from tallymill.catalog import JOBS
from tallymill.sources.store import Store
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.side_by_side import run_cases_concurrently
from tests.support.tables import add_file, write_tables

STATEFUL_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[-2] in ("loads", "streaming")
]
FEEDS = ["usage_log", "accounts", "account_changes", "payments", "settlement_lines"]
NUM_DELIVERIES = 3

# Output directory -> whether its next commit is interrupted "before" or "after" it takes effect.
injected_failures: dict[str, str] = {}


def commit_or_stop(store, commit=Store.commit):
    failure_point = injected_failures.pop(store.root, None)
    if failure_point != "before":
        commit(store)
    if failure_point:
        raise InterruptedError("planned stop")


def snapshot_tables(spark, output_dir) -> dict[str, list[tuple]]:
    store = Store(spark, output_dir)
    return {name: collect_sorted_rows(store.read(name)) for name in store.tables}


def assert_unchanged(spark, output_dir, before):
    after = snapshot_tables(spark, output_dir)
    assert after.keys() == before.keys()
    for name in before:
        assert_same_rows(after[name], before[name])


def check_resume_after_failure(spark, job, base_dir: Path):
    tables = generate_edge_case_tables(seed=2)
    data_dir = write_tables(base_dir / "raw", fx_rates=tables["fx_rates"])
    output_dir = str(base_dir / "output")
    for batch_index, failure_point in zip(
        range(NUM_DELIVERIES), (None, "before", "after")
    ):
        for feed in FEEDS:
            add_file(data_dir, feed, tables[feed][batch_index::NUM_DELIVERIES])
        if failure_point:
            snapshot, injected_failures[output_dir] = (
                snapshot_tables(spark, output_dir),
                failure_point,
            )
            with pytest.raises(Exception, match="planned stop"):
                job(spark, data_dir, output_dir)
            if failure_point == "before":
                assert_unchanged(spark, output_dir, snapshot)
        assert_matches_sql(job(spark, data_dir, output_dir), job, data_dir)

    final_snapshot = snapshot_tables(spark, output_dir)
    job(spark, data_dir, output_dir)
    assert_unchanged(spark, output_dir, final_snapshot)


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    def make_check(name):
        base_dir = tmp_path_factory.mktemp(name)
        return lambda: check_resume_after_failure(spark, JOBS[name], base_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", commit_or_stop)
        yield from run_cases_concurrently(request, make_check)


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_job_handles_failures_replays_and_out_of_order_input(request, runs, name):
    runs[request.node.nodeid].result()
