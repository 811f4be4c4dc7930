"""Tests for how late-arriving rows update stored results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallymill.catalog import JOBS
from tallymill.sources.store import Store
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    make_account,
    add_file,
    parse_ts,
    make_change,
    make_event,
    make_payment,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path, output_dir):
    """Append rows to the raw tables, run a job against the same output directory each time, and return its rows."""
    data_dir = write_tables(tmp_path / "raw")

    def append_and_run(job, **tables):
        for name, rows in tables.items():
            add_file(data_dir, name, rows)
        return collect_sorted_rows(JOBS[job](spark, data_dir, output_dir))

    return append_and_run


def test_out_of_order_update_does_not_restore_deleted_account(deliver):
    job = "account_state_merge"
    assert (
        deliver(
            job,
            accounts=[make_account(1)],
            account_changes=[make_change(2, "01-05", op="delete")],
        )
        == []
    )
    assert (
        deliver(
            job,
            account_changes=[
                make_change(3, "01-04", "pro", received_ts=parse_ts("01-09"))
            ],
        )
        == []
    )


def test_late_change_splits_existing_validity_interval(deliver):
    job = "account_plan_history"
    jan_1 = parse_ts("01-01")
    jan_3 = parse_ts("01-03")
    jan_5 = parse_ts("01-05")
    intervals = deliver(
        job,
        accounts=[make_account(1)],
        account_changes=[make_change(1, "01-05", "free")],
    )
    assert intervals == [(1, jan_1, None, "free", True)]
    assert deliver(
        job,
        account_changes=[make_change(2, "01-03", "pro", received_ts=parse_ts("01-09"))],
    ) == [
        (1, jan_1, jan_3, "free", False),
        (1, jan_3, jan_5, "pro", False),
        (1, jan_5, None, "free", True),
    ]


def test_late_event_rewrites_only_its_date_partition(spark, deliver, output_dir):
    deliver(
        "daily_usage_refresh",
        usage_log=[make_event(1, "01-01"), make_event(2, "01-02")],
    )
    first_partition, second_partition = Store(spark, output_dir).used_folders(
        "daily_usage"
    )
    summary = deliver(
        "daily_usage_refresh",
        usage_log=[make_event(3, "01-01 12:00", received_ts=parse_ts("01-04"))],
    )
    assert summary[0] == (date(2024, 1, 1), "web", 2, 1, 1, 1, parse_ts("01-04"))
    assert Store(spark, output_dir).unused_folders("daily_usage") == [first_partition]
    assert Store(spark, output_dir).used_folders("daily_usage")[1] == second_partition


def test_late_duplicate_rewrites_its_partition_but_late_new_event_does_not(
    spark, deliver, output_dir
):
    deliver(
        "usage_log_load", usage_log=[make_event(1, "01-01"), make_event(2, "01-02")]
    )
    _, second_partition = Store(spark, output_dir).used_folders("events")
    loaded = deliver(
        "usage_log_load",
        usage_log=[
            make_event(2, "01-02"),
            make_event(3, "01-01", received_ts=parse_ts("01-04")),
        ],
    )
    assert [(row[0], row[-2]) for row in loaded] == [(1, 1), (2, 2), (3, 1)]
    assert Store(spark, output_dir).unused_folders("events") == [second_partition]


def test_duplicate_counts_are_recomputed_when_log_file_is_overwritten(
    deliver, tmp_path
):
    original_file = add_file(
        tmp_path / "raw", "usage_log", [make_event(1, "01-01")] * 2
    )
    assert [
        row[-2] for row in deliver("usage_log_load", usage_log=[make_event(1, "01-01")])
    ] == [3]
    updated_file = add_file(
        tmp_path / "drafts",
        "usage_log",
        [*[make_event(1, "01-01")] * 2, make_event(2, "01-01")],
    )
    original_file.write_bytes(updated_file.read_bytes())
    assert [row[-2] for row in deliver("usage_log_load")] == [3, 1]


def test_late_delete_removes_accounts_only_validity_interval(deliver):
    job = "account_plan_history"
    assert len(deliver(job, accounts=[make_account(1)])) == 1
    assert (
        deliver(
            job,
            account_changes=[
                make_change(1, "01-01", op="delete", received_ts=parse_ts("01-09"))
            ],
        )
        == []
    )


def test_late_event_merges_into_session_ending_weeks_later(deliver):
    timestamps = [parse_ts("01-01") + timedelta(minutes=30 * n) for n in range(48 * 20)]
    deliver(
        "stream_device_sessions",
        usage_log=[
            make_event(n, f"{ts:%m-%d %H:%M}") for n, ts in enumerate(timestamps)
        ],
    )
    sessions = deliver(
        "stream_device_sessions", usage_log=[make_event(-1, "01-01 00:10")]
    )
    assert sessions == [("d1", timestamps[0], timestamps[-1], len(timestamps) + 1, 0)]


def test_reloading_settlement_file_is_idempotent(deliver):
    # Synthetic settlement lines.
    raw_lines = ["provider_ref,", "r1,2024-02-01,USD,1.00,0.10,", "cut"]
    lines = [
        {"line_id": n, "file_name": "a.csv", "line": text}
        for n, text in enumerate(raw_lines)
    ]
    loaded = deliver("settlement_file_load", settlement_lines=lines)
    assert [row[1] for row in loaded] == ["header", "ok", "malformed"]
    assert deliver("settlement_file_load", settlement_lines=lines) == loaded


def test_late_event_merges_sessions_across_week_boundary(deliver):
    job = "stream_device_sessions"
    assert (
        len(
            deliver(
                job,
                usage_log=[make_event(1, "01-07 23:40"), make_event(2, "01-08 00:40")],
            )
        )
        == 2
    )
    late_event = make_event(3, "01-08 00:10", "checkout", received_ts=parse_ts("01-15"))
    assert deliver(job, usage_log=[late_event]) == [
        ("d1", parse_ts("01-07 23:40"), parse_ts("01-08 00:40"), 3, 1)
    ]


def test_late_events_retract_alert(deliver):
    job = "stream_error_alerts"
    assert (
        len(
            deliver(
                job, usage_log=[make_event(n, "01-01 10:00", "error") for n in range(2)]
            )
        )
        == 4
    )
    assert (
        deliver(
            job,
            usage_log=[
                make_event(n, "01-01 10:01", received_ts=parse_ts("01-03"))
                for n in range(2, 11)
            ],
        )
        == []
    )


def test_payment_matches_checkout_across_week_boundary(deliver):
    job = "stream_checkout_payment_match"
    checkout = (5, 1, parse_ts("01-07 23:50"))
    assert deliver(job, usage_log=[make_event(5, "01-07 23:50", "checkout")]) == [
        (*checkout, None, None, True)
    ]
    assert deliver(job, payments=[make_payment(5, "01-08 00:20")]) == [
        (*checkout, 5, parse_ts("01-08 00:20"), False)
    ]


def test_late_refund_updates_spend_threshold_timestamp(deliver):
    job = "stream_account_spend"
    purchases = [
        make_payment(n, day, "60.00")
        for n, day in enumerate(["01-01", "01-15", "01-29"])
    ]
    assert deliver(job, payments=purchases) == [
        (1, 3, Decimal(180), parse_ts("01-29"), parse_ts("01-15"))
    ]
    refund = make_payment(9, "01-09", "-30.00", received_ts=parse_ts("02-20"))
    assert deliver(job, payments=[refund]) == [
        (1, 4, Decimal(150), parse_ts("01-29"), parse_ts("01-29"))
    ]
