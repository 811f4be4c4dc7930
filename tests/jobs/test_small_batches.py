"""Check write amplification: a small batch should write roughly its own row count, regardless of table size."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill.catalog import JOBS
from tests.support.compare import assert_matches_sql
from tests.support.side_by_side import run_cases_concurrently
from tests.support.tables import (
    make_account,
    add_file,
    parse_ts,
    make_change,
    make_event,
    make_payment,
    write_tables,
)

ACCOUNTS, DAYS = 3_000, 60


def day(index: int) -> str:
    return f"{parse_ts('01-02') + timedelta(index % DAYS):%m-%d}"


def make_checkout(index: int) -> dict:
    return make_event(
        index, day(index), "checkout", account_id=index, device_id=str(index)
    )


HISTORY = {
    "accounts": [make_account(n) for n in range(ACCOUNTS)],
    "usage_log": [make_checkout(n) for n in range(ACCOUNTS)],
    "payments": [
        make_payment(n, f"{day(n)} 12:00", account_id=n) for n in range(ACCOUNTS)
    ],
}
CHANGES = [
    make_change(n, "01-01 12:00", "pro", account_id=n, received_ts=parse_ts("03-20"))
    for n in range(0, ACCOUNTS, 100)
]
PAYMENTS = [
    make_payment(ACCOUNTS + n, day(n), account_id=n) for n in range(0, ACCOUNTS, 100)
]

# Job name -> (input feed, batch rows, largest output table, max rows the batch may write to that table).
CASES = {
    "account_state_merge": ("account_changes", CHANGES, "account_states", 30),
    "account_plan_history": ("account_changes", CHANGES, "plan_history", 60),
    "sales_mart_load": ("account_changes", CHANGES, "fact_sales", 30),
    "stream_account_spend": ("payments", PAYMENTS, "account_spend", 30),
    "stream_checkout_payment_match": ("payments", PAYMENTS, "checkout_outcomes", 30),
    "stream_device_sessions": (
        "usage_log",
        [make_event(-1, "01-01 23:50", device_id="0")],
        "device_sessions",
        2,
    ),
    "stream_hourly_usage": (
        "usage_log",
        [make_checkout(0), *(make_event(n, "01-02") for n in range(-64, 0))],
        "seen_ids",
        1,
    ),
    "usage_log_load": (
        "usage_log",
        [make_checkout(0), make_checkout(ACCOUNTS + 1)],
        "events",
        ACCOUNTS // DAYS + 1,
    ),
}


def count_written_rows(table_dir: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet"))


def check_repeated_delivery(spark, job_name: str, base_dir: Path) -> None:
    job, (feed, rows, table, max_rows_written) = JOBS[job_name], CASES[job_name]
    data_dir = write_tables(base_dir / "raw", **HISTORY)
    output_dir = base_dir / "output"
    job(spark, data_dir, str(output_dir))
    for _ in range(2):
        count_before = count_written_rows(output_dir / table)
        add_file(data_dir, feed, rows)
        assert_matches_sql(job(spark, data_dir, str(output_dir)), job, data_dir)
        assert count_written_rows(output_dir / table) - count_before <= max_rows_written
        # A replay is a no-op, except that usage_log_load updates duplicate counts (here in two date partitions).
        max_rows_written = 2 * max_rows_written if job_name == "usage_log_load" else 0


@pytest.fixture(scope="module")
def deliveries(request, spark, tmp_path_factory):
    def make_check(name):
        base_dir = tmp_path_factory.mktemp(name)
        return lambda: check_repeated_delivery(spark, name, base_dir)

    yield from run_cases_concurrently(request, make_check)


@pytest.mark.parametrize("name", CASES)
def test_small_batch_and_replay_have_bounded_write_amplification(
    request, deliveries, name
):
    deliveries[request.node.nodeid].result()
