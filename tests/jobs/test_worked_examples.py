"""Small cases with hand-computed expected results that validate both the jobs and their reference SQL."""

from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from tallymill.catalog import JOBS
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    make_account,
    parse_ts,
    make_event,
    make_exposures,
    make_payment,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and return the selected columns as sorted rows."""
    return lambda job, columns, **tables: collect_sorted_rows(
        JOBS[job](spark, write_tables(tmp_path, **tables)).select(columns)
    )


def test_fx_rates_are_forward_filled_and_half_cents_round_away_from_zero(run):
    rates = [(date(2024, 1, 31), Decimal("0.5")), (date(2024, 2, 2), None)]
    fx_rates = [
        {"currency": "EUR", "rate_date": day, "usd_rate": rate} for day, rate in rates
    ]
    dated_amounts = [("01-30", "9.00"), ("02-03", "0.05"), ("03-01", "-0.05")]
    payments = [
        make_payment(n, day, amount, currency="EUR")
        for n, (day, amount) in enumerate(dated_amounts)
    ]
    monthly_rows = run(
        "monthly_revenue_report",
        ["month_start", "unpriced", "net_usd"],
        payments=payments,
        fx_rates=fx_rates,
    )
    assert monthly_rows == [
        (date(2024, 1, 1), 1, 0),
        (date(2024, 2, 1), 0, Decimal("0.03")),
        (date(2024, 3, 1), 0, Decimal("-0.03")),
    ]


def test_single_checkout_completes_funnels_started_in_two_weeks(run):
    steps = {
        "01-07 23:00": "product_view",
        "01-08 01:00": "product_view",
        "01-08 02:00": "cart_add",
    }
    events = [
        make_event(n, ts, name)
        for n, (ts, name) in enumerate((steps | {"01-08 23:00": "checkout"}).items())
    ]
    weekly_rows = run(
        "purchase_funnel", ["week_start", "checked_out"], usage_log=events
    )
    assert weekly_rows == [(date(2024, 1, 1), 1), (date(2024, 1, 8), 1)]


def test_adjacent_online_intervals_do_not_overlap(run):
    events = [
        make_event(1, "01-01 23:53"),
        make_event(2, "01-01 23:58", device_id="d2"),
    ]
    peaks = run("peak_online_devices", ["peak_devices", "peak_ts"], usage_log=events)
    assert peaks == [(1, parse_ts("01-01 23:53")), (1, parse_ts("01-02"))]


def test_revenue_bridge_classifies_five_movement_types(run):
    monthly_spend = {
        1: (0, 0, 1),
        2: (9, 0, 2),
        3: (0, 10, 14),
        4: (0, 10, 2),
        5: (0, 16, 0),
    }
    payments = [
        make_payment(
            10 * account_id + month, f"0{month}-15", str(usd), account_id=account_id
        )
        for account_id in monthly_spend
        for month, usd in enumerate(monthly_spend[account_id], start=1)
    ]
    *_, march_row = run("revenue_bridge", "*", payments=payments)
    assert march_row == (date(2024, 3, 1), 36, 1, 2, 4, -8, -16, 19, 16 / 36)


def test_attribution_splits_revenue_across_touches_in_seven_day_lookback(run):
    visits = [
        ("01-01", "old"),
        ("01-03", "spring"),
        ("01-09", "fall"),
        ("01-10", "spring"),
        ("01-11", "late"),
    ]
    events = [
        make_event(n, day, url=f"/?utm_campaign={campaign}")
        for n, (day, campaign) in enumerate(visits)
    ]
    tables = {
        "usage_log": events + events,
        "payments": [make_payment(1, "01-10", "30.00")],
    }
    revenue_by_campaign = dict(
        run("multi_touch_attribution", ["campaign", "credited_usd"], **tables)
    )
    assert revenue_by_campaign == {"old": 0, "spring": 20, "fall": 10, "late": 0}


def test_right_censored_account_does_not_lower_conversion_rate(run):
    accounts = [
        make_account(1),
        make_account(2),
        make_account(3),
        make_account(4, "01-09"),
    ]
    payments = [
        make_payment(1, "01-01", account_id=1),
        make_payment(2, "01-10", account_id=2),
    ]
    columns = ["day_index", "waiting", "bought_share"]
    curve = run("time_to_first_purchase", columns, accounts=accounts, payments=payments)
    assert curve == [(0, 4, 1 / 4), (1, 3, 1 / 4), (9, 2, 1 - 3 / 4 * 1 / 2)]


def test_refunds_are_validated_against_refundable_balance(run):
    amounts = ["-5.00", "35.00", "-20.00", "-20.00"]
    payments = [
        make_payment(n, f"01-0{n + 1}", amount, product_id=1)
        for n, amount in enumerate(amounts)
    ]
    verdicts = run(
        "refund_audit", ["payment_id", "refundable", "verdict"], payments=payments
    )
    assert verdicts == [(0, 0, "no_purchase"), (2, 35, "covered"), (3, 15, "exceeds")]


def test_unmatched_refund_does_not_reduce_later_refundable_balance(run):
    payments = [
        make_payment(n, f"01-0{n + 1}", amount, product_id=1)
        for n, amount in enumerate(["-35", "35", "-35"])
    ]
    assert run("refund_audit", ["payment_id", "verdict"], payments=payments) == [
        (0, "no_purchase"),
        (2, "covered"),
    ]


def test_flags_duplicate_charge_but_not_redelivered_record(run):
    original, duplicate, later = (
        make_payment(n, f"01-01 10:0{minute}", product_id=1)
        for n, minute in enumerate((0, 2, 5))
    )
    flagged_rows = run(
        "duplicate_charges",
        ["payment_id", "repeats_id"],
        payments=[original, original, duplicate, later],
    )
    assert flagged_rows == [(1, 0)]


@pytest.mark.parametrize(
    ("in_control", "chi_square", "suspect"), [(540, 6.4, False), (560, 14.4, True)]
)
def test_flags_only_significant_sample_ratio_mismatch(
    run, in_control, chi_square, suspect
):
    exposures = make_exposures(
        "banner", control=[*range(in_control), -1], b=[*range(in_control, 1_000), -1]
    )
    balance = run(
        "experiment_balance",
        ["mixed_accounts", "chi_square", "suspect"],
        exposures=exposures,
    )
    assert balance == [(1, chi_square, suspect)]


def test_adjusted_lift_controls_for_pre_experiment_imbalance(run):
    # Each account repeats its pre-experiment purchase count, plus one in arm b, which has the higher baseline.
    purchase_counts = {1: (0, 0), 2: (2, 2), 3: (3, 4), 4: (5, 6)}
    ids = count()
    payments = [
        make_payment(next(ids), day, account_id=account_id)
        for account_id, (pre_count, post_count) in purchase_counts.items()
        for day in ["01-20"] * pre_count + ["02-05"] * post_count
    ]
    exposures = make_exposures("banner", control=[1, 2], b=[3, 4])
    arms = run(
        "experiment_adjusted_lift",
        ["arm", "mean_after", "mean_diff"],
        exposures=exposures,
        payments=payments,
    )
    assert arms == [("b", 5, 1), ("control", 1, None)]


def test_release_is_compared_with_predecessor_in_numeric_version_order(run):
    error_counts = {
        "4.9": 2,
        "4.10-rc1": 100,
        "4.10": 30,
        "v4.11": 28,
        "9" * 30: 1,
        "beta": 99,
        None: 0,
    }
    ids = count()
    events = [
        make_event(
            next(ids),
            "01-01",
            "error" if n < error_counts[version] else "search",
            client={"app_version": version},
        )
        for version in error_counts
        for n in range(100)
    ]
    verdicts = dict(
        run("app_release_health", ["app_version", "verdict"], usage_log=events)
    )
    assert verdicts == dict(
        zip(
            error_counts,
            ["first", "worse", "better", "same", "better", "unordered", "unordered"],
        )
    )
