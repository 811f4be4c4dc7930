"""Edge case tests for each job on small inputs, with expected results computed by hand, independently of the reference SQL."""

import hashlib
import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallymill.catalog import JOBS
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.side_by_side import run_cases_concurrently
from tests.support.tables import (
    make_account,
    parse_ts,
    make_change,
    make_event,
    make_exposures,
    make_payment,
    write_tables,
)

CASES = {}
JAN_1, JAN_8, JAN_15, JAN_22, JAN_29 = (date(2024, 1, day) for day in range(1, 30, 7))
FEB_1 = date(2024, 2, 1)


def register_case(job: str, columns: str, where: str = "true"):
    """Register a function that returns a job's input tables and the expected rows for ``columns``."""
    return lambda build_case: CASES.setdefault(
        build_case.__name__, (job, columns.split(), where, build_case)
    )


def make_usage_log(*events: tuple[str, dict]) -> list[dict]:
    """Build events from (time, columns) pairs, duplicating each to simulate redelivery."""
    return [
        make_event(event_id, time, **columns)
        for event_id, (time, columns) in enumerate(events)
    ] * 2


def make_ledger(*payments: tuple[str, int, dict]) -> list[dict]:
    """Build payments from (time, amount, columns) tuples, duplicating each to simulate redelivery."""
    return [
        make_payment(n, time, str(amount), **columns)
        for n, (time, amount, columns) in enumerate(payments)
    ] * 2


def of(account_id: int | None, **columns) -> dict:
    return {"account_id": account_id, **columns}


def settlement_lines(*lines: str) -> list[dict]:
    """Build settlement rows from synthetic payment provider CSV lines."""
    return [
        {"line_id": line_id, "file_name": f"{line_id}.csv", "line": line}
        for line_id, line in enumerate(lines)
    ]


@register_case("search_term_report", "*")
def terms_are_folded_and_only_integer_hits_are_known():
    searches = [
        ("  ÉTÉ   Sale ", 0),
        ("été sale", 5),
        ("été sale", "7"),
        ("ete sale", 1.5),
        (7, 1),
        (" ", 1),
    ]
    props = [
        json.dumps({"term": term, "result": {"hits": hits}}) for term, hits in searches
    ] + ['{"term": "cut']
    events = make_usage_log(
        *(("01-01", {"name": " Search", "props": text}) for text in props)
    )
    return {"usage_log": events}, [
        ("été sale", 3, 1, 1, 2.5),
        ("ete sale", 1, 1, 0, None),
    ]


@register_case("usage_by_local_hour", "time_zone local_weekday local_hour event_count")
def daylight_saving_skips_one_hour_and_repeats_another():
    times = ["03-10 06:59", "03-10 07:00", "11-03 05:30", "11-03 06:30"]
    accounts = [
        make_account(1, time_zone="America/New_York"),
        make_account(2, time_zone="Mars/Base"),
    ]
    tables = {
        "usage_log": make_usage_log(
            *((time, {}) for time in times), ("03-11 00:30", of(2))
        ),
        "accounts": accounts,
    }
    return tables, [
        ("America/New_York", 7, 1, 3),
        ("America/New_York", 7, 3, 1),
        ("UTC", 1, 0, 1),
    ]


@register_case(
    "traffic_anomalies",
    "country event_count baseline spread verdict",
    "baseline IS NOT NULL",
)
def an_anomaly_needs_more_than_five_spreads():
    last_day_counts = {"AA": 11, "BB": 12, "CC": 1, "DD": 0}
    visits = [
        (f"01-{day:02}", country)
        for country, n in last_day_counts.items()
        for day in [*range(1, 15)] * 6 + [15] * n
    ]
    verdicts = zip(last_day_counts.items(), ["normal", "spike", "normal", "drop"])
    return {
        "usage_log": make_usage_log(
            *((day, {"country": country}) for day, country in visits)
        )
    }, [(*n, 6, 0, v) for n, v in verdicts]


@register_case(
    "revenue_concentration", "account_id revenue_rank running_share abc_class"
)
def classes_end_at_exactly_80_and_95_percent():
    account_amounts = [
        (2, 40),
        (1, 50),
        (1, -10),
        (3, 15),
        (4, 5),
        (5, 0),
        (6, -3),
        (None, 99),
    ]
    payments = make_ledger(
        *(("01-01", amount, of(account_id)) for account_id, amount in account_amounts)
    )
    return {"payments": payments}, [
        (1, 1, 0.4, "A"),
        (2, 2, 0.8, "A"),
        (3, 3, 0.95, "B"),
        (4, 4, 1.0, "C"),
    ]


@register_case(
    "account_rfm_scores",
    "account_id recency_days recency_score frequency_score money_score",
)
def tied_buyers_get_the_lower_score():
    purchases = [
        (1, "01-01", 10),
        (2, "01-01 23:00", 10),
        (3, "01-05", 10),
        (4, "01-09", 20),
        *[(5, "01-09", 5)] * 2,
    ]
    payments = make_ledger(
        *((time, amount, of(account_id)) for account_id, time, amount in purchases)
    )
    return {"payments": payments}, [
        (1, 8, 1, 1, 1),
        (2, 8, 1, 1, 1),
        (3, 4, 3, 1, 1),
        (4, 0, 4, 1, 5),
        (5, 0, 4, 5, 1),
    ]


@register_case(
    "experiment_readout",
    "arm account_count converted mean_outcome var_outcome mean_diff t_stat",
)
def the_instant_of_exposure_counts_and_day_14_does_not():
    purchases = [
        (1, "02-15"),
        (2, "01-31 23:59:59"),
        (3, "02-01"),
        (3, "02-14 23:59:59.999999"),
        (9, "02-02"),
    ]
    payments = make_ledger(
        *((time, 1, of(account_id)) for account_id, time in purchases)
    )
    tables = {
        "payments": payments,
        "exposures": make_exposures("banner", control=[1, 2, 9], b=[3, 4, 9]),
    }
    return tables, [
        ("control", 2, 0, 0.0, 0.0, None, None),
        ("b", 2, 1, 1.0, 2.0, 1.0, 1.0),
    ]


@register_case("column_profile", "*", "column_name IN ('country', 'url')")
def lengths_count_code_points_and_ties_go_to_the_least_value():
    events = make_usage_log(
        *(
            ("01-01", {"country": value})
            for value in ["b", "b", "B", "B", " ", "\U0001f600" * 3, None]
        )
    )
    return {"usage_log": events}, [
        ("country", 14, 2, 2, 4, 1, 3, "B", 4),
        ("url", 14, 14, 0, 0, *[None] * 4),
    ]


@register_case("data_quality_report", "*", "failed > 0")
def one_percent_still_passes_and_a_copy_shares_no_reference():
    events = [
        make_event(n, "01-01", country="DE", response_ms=n - 2, account_id=None)
        for n in [*range(99), 98]
    ]
    payments = [
        make_payment(n, "01-01", provider_ref=ref)
        for n, ref in [(1, "a"), (1, "a"), (2, "b"), (3, "b")]
    ]
    tables = {
        "usage_log": events,
        "payments": payments,
        "accounts": [make_account(1, referrer_id=1)],
    }
    return tables, [
        ("log_repeat", 100, 1, True),
        ("log_negative_response", 100, 2, False),
        ("pay_repeat", 4, 1, False),
        ("pay_shared_ref", 4, 2, False),
        ("account_self_referral", 1, 1, False),
    ]


@register_case("payment_audit_sample", "payment_id currency stratum_size sample_weight")
def a_stratum_gives_its_25_least_digests():
    sampled_ids = sorted(
        range(30), key=lambda n: hashlib.sha256(str(n).encode()).digest()
    )[:25]
    payments = make_ledger(*[("01-01", 1, {})] * 30, ("01-01", 1, {"currency": None}))
    return {"payments": payments}, [
        (30, None, 1, 1.0),
        *((n, "USD", 30, 1.2) for n in sampled_ids),
    ]


@register_case("settlement_reconciliation", "provider_ref outcome")
def a_line_sent_again_is_no_duplicate_and_a_changed_one_is():
    records = [
        "a,USD,5.00,",
        "a,USD,5.00,",
        "b,USD,5.00,",
        "b,USD,5.00,x",
        "c,EUR,6.00,",
        "d,USD,6.00,",
        "f,USD,5.00,",
    ]
    lines = settlement_lines(
        *(
            "{},2024-01-02,{},{},0.10,{}".format(*record.split(","))
            for record in records
        )
    )
    tables = {
        "settlement_lines": lines,
        "payments": make_ledger(
            *(("01-01", 5, {"provider_ref": ref}) for ref in "abcde")
        ),
    }
    outcomes = [
        "matched",
        "duplicate",
        "currency_differs",
        "amount_differs",
        "ledger_only",
        "provider_only",
    ]
    return tables, list(zip("abcdef", outcomes))


@register_case(
    "settlement_fee_report",
    "line_count gross fees fee_rate known_lines mean_days overdue_lines",
)
def refunds_count_as_money_moved_and_three_days_are_in_time():
    lines = [
        "a,2024-01-04,USD,50.00,1.00,",
        "b,2024-01-05,USD,-30.00,1.00,",
        "c,2024-01-20,USD,20.00,1.00,",
    ]
    payments = make_ledger(*(("01-01 23:00", 1, {"provider_ref": ref}) for ref in "ab"))
    return {"settlement_lines": settlement_lines(*lines), "payments": payments}, [
        (3, 40, 3, 0.03, 2, 3.5, 1)
    ]


@register_case("campaign_return_report", "*")
def a_touch_lasts_exactly_seven_days_and_the_latest_cost_holds():
    touchpoints = make_usage_log(
        *(
            ("01-01", {"url": f"/?utm_campaign={name}"})
            for name in ("lost", "Fall&utm_campaign=x")
        )
    )
    spend = [
        {
            "spend_id": n,
            "campaign": "FALL",
            "spend_date": JAN_1,
            "reported_ts": parse_ts(f"01-0{n}"),
            "cost_usd": cost,
        }
        for n, cost in enumerate([Decimal(9), Decimal(4), None], 1)
    ]
    payments = make_ledger(("01-08", 10, {}), ("01-08 00:00:01", 3, {}))
    tables = {"usage_log": touchpoints, "campaign_spend": spend, "payments": payments}
    return tables, [("fall", 1, 10, 4, 2.5), ("(none)", 1, 3, 0, None)]


@register_case(
    "cohort_lifetime_value", "channel month_index cohort_size net_usd usd_per_account"
)
def a_silent_month_keeps_the_value_and_non_payers_share_it():
    payments = make_ledger(("01-31", 10, {}), ("03-01", -4, {}), ("05-01", 99, of(7)))
    tables = {
        "accounts": [make_account(1), make_account(2, "01-31")],
        "payments": payments,
    }
    return tables, [
        ("unknown", 0, 2, 10, 5.0),
        ("unknown", 1, 2, 0, 5.0),
        ("unknown", 2, 2, -4, 3.0),
    ]


@register_case("daily_kpi_report", "*")
def refunds_make_no_buyer_and_stale_events_no_activity():
    events = make_usage_log(
        ("01-01", {}),
        ("01-01", of(None)),
        ("01-02", {"received_ts": parse_ts("01-09 00:01")}),
    )
    payments = make_ledger(("01-01", 10, {}), ("01-01", 2, of(None)), ("01-02", -4, {}))
    tables = {"usage_log": events, "payments": payments, "accounts": [make_account(1)]}
    return tables, [
        (JAN_1, 2, 1, 1, 1, 12, 12.0),
        (date(2024, 1, 2), 0, 0, 0, 0, -4, None),
    ]


@register_case("pricing_summary", "*")
def the_last_instant_counts_and_null_is_a_flag():
    cutoff = datetime(1998, 9, 2)
    lines = [
        *[(cutoff, 2.0, 0.5)] * 2,
        (cutoff, None, 0.2),
        (cutoff + timedelta(seconds=1), 9.0, 0),
        (None, 9.0, 0),
    ]
    rows = [
        dict(zip(("l_shipdate", "l_quantity", "l_discount"), line), l_orderkey=1)
        for line in lines
    ]
    return {"lineitem": rows}, [(None, None, 3, 4.0, 0.4)]


@register_case("product_tree_revenue", "*")
def a_loop_counts_a_payment_once_for_each_node():
    tree = [
        {"node_id": node, "parent_id": parent}
        for node, parent in {1: 2, 2: 1, 3: 1, 4: 99}.items()
    ]
    payments = make_ledger(
        *(
            ("01-01", amount, {"product_id": node})
            for node, amount in {3: 10, 2: 5, 99: 1}.items()
        )
    )
    expected = [(1, 2, 1, 15, 0), (2, 2, 1, 15, 5), (3, 1, 1, 10, 10), (4, 0, 0, 0, 0)]
    return {"product_tree": tree, "payments": payments}, expected


@register_case("products_bought_together", "*")
def a_refund_undoes_nothing_and_guests_buy_nothing():
    baskets = {1: [1, 2, 3], 2: [1, 2], 3: [1], 4: [4], None: [1, 3]}
    purchases = [
        ("01-01", 1, of(buyer, product_id=product))
        for buyer in baskets
        for product in baskets[buyer]
    ]
    return {"payments": make_ledger(*purchases, ("01-02", -1, {"product_id": 2}))}, [
        (1, 2, 2, 3, 2, 4 / 3)
    ]


@register_case(
    "weekly_product_trend",
    "week_start change_usd moving_avg_usd running_usd",
    "product_id = 1",
)
def the_moving_average_forgets_after_four_weeks():
    payments = make_ledger(
        ("01-07", 12, {"product_id": 1}), ("01-29", 1, {"product_id": 2})
    )
    expected = zip(
        [JAN_1, JAN_8, JAN_15, JAN_22, JAN_29],
        [None, -12, 0, 0, 0],
        [12.0, 6.0, 4.0, 3.0, 0.0],
        [12] * 5,
    )
    return {"payments": payments}, list(expected)


@register_case(
    "currency_effect_report", "month_start gross_usd sales_effect rate_effect"
)
def the_two_effects_add_up_and_a_gap_has_none():
    rates = [
        {"currency": "EUR", "rate_date": day, "usd_rate": Decimal(rate)}
        for day, rate in [(JAN_1, 2), (FEB_1, 3)]
    ]
    sales = {"01-05": 10, "02-05": 15, "04-05": 1}
    payments = make_ledger(
        *((day, amount, {"currency": "EUR"}) for day, amount in sales.items())
    )
    expected = [
        (JAN_1, 20, None, None),
        (FEB_1, 45, 10.0, 15.0),
        (date(2024, 4, 1), 3, None, None),
    ]
    return {"payments": payments, "fx_rates": rates}, expected


@register_case(
    "failed_payment_recovery",
    "failures recovered mean_recovery_seconds unrecovered_amount",
)
def one_purchase_recovers_the_failures_of_exactly_three_days():
    failures = [
        (time, 7, {"status": "failed", "product_id": 1})
        for time in ("01-01 23:59", "01-02", "01-04")
    ]
    return {"payments": make_ledger(*failures, ("01-05", 7, {"product_id": 1}))}, [
        (3, 2, 2 * 86_400.0, 7)
    ]


@register_case(
    "delivery_delay_report",
    "event_count within_minute within_hour within_day within_3_days",
)
def each_deadline_includes_its_last_instant():
    arrival_times = [
        "01-01 00:01",
        "01-01 01:00",
        "01-02 00:00:01",
        "01-08",
        "01-08 00:00:01",
    ]
    return {
        "usage_log": make_usage_log(
            *(("01-01", {"received_ts": parse_ts(time)}) for time in arrival_times)
        )
    }, [(4, 0.25, 0.5, 0.5, 0.75)]


@register_case(
    "traffic_mix_drift",
    "week_start moved_share top_value top_shift",
    "column_name = 'country'",
)
def a_vanished_value_counts_and_a_gap_is_not_bridged():
    countries_by_week = {"01-01": "AA AA BB BB", "01-08": "BB BB BB CC", "01-22": "DD"}
    events = make_usage_log(
        *(
            (day, {"country": country})
            for day in countries_by_week
            for country in countries_by_week[day].split()
        )
    )
    return {"usage_log": events}, [(JAN_8, 0.5, "AA", -0.5)]


@register_case("feature_flag_error_rates", "*")
def an_empty_list_is_off_and_a_null_list_is_unknown():
    events = [
        ("error", ["a", "a"]),
        (None, ["a", None]),
        ("ERROR ", []),
        *[("search", ["A"])] * 3,
        ("error", None),
    ]
    rows = make_usage_log(
        *(("01-01", {"name": name, "flags": flags}) for name, flags in events)
    )
    return {"usage_log": rows}, [("a", 2, 1, 4, 1, 2.0), ("A", 3, 0, 3, 2, 0.0)]


@register_case("page_transitions", "*")
def a_pause_of_over_30_minutes_is_an_exit():
    page_views = {
        "01-01 10:00": "/a?x",
        "01-01 10:10": "?x",
        "01-01 10:30": "/a#y",
        "01-01 11:00:01": "/b",
    }
    events = make_usage_log(*((time, {"url": url}) for time, url in page_views.items()))
    return {"usage_log": events}, [
        ("/a", "/a", 1, 0.5, 1800.0),
        ("/a", None, 1, 0.5, None),
        ("/b", None, 1, 1.0, None),
    ]


@register_case(
    "response_time_percentiles",
    "event_count p50_ms p95_ms p99_ms mean_ms stddev_ms max_ms",
)
def percentiles_interpolate_between_neighbours():
    events = make_usage_log(
        *(
            ("01-01", {"response_ms": response_ms})
            for response_ms in (0, 0, 10, 110, -1, None)
        )
    )
    return {"usage_log": events}, [
        (4, 5.0, 95.0, 107.0, 30.0, math.sqrt(8600 / 3), 110)
    ]


@register_case(
    "top_pages_by_country",
    "page_rank page event_count devices",
    "page_rank IN (1, 2, 10, 11)",
)
def pages_beyond_the_tenth_share_one_row():
    events = make_usage_log(*(("01-01", {"url": page}) for page in "abcdefghijZzz"))
    return {"usage_log": events}, [
        (1, "z", 2, 1),
        (2, "Z", 1, 1),
        (10, "h", 1, 1),
        (11, None, 2, 1),
    ]


@register_case("usage_by_plan_at_event_time", "plan_name event_count")
def a_change_holds_from_its_own_instant():
    changes = [
        make_change(2, "01-02", "pro"),
        make_change(1, "01-02", "plus"),
        make_change(3, "01-03", "team", "touch"),
    ]
    tables = {
        "accounts": [make_account(1, "01-02")],
        "account_changes": [*changes, make_change(4, "01-04", op="delete")],
    }
    events = make_usage_log(*((f"01-0{day}", {}) for day in range(1, 5)))
    return tables | {"usage_log": events}, [("unknown", 1), ("pro", 2), ("closed", 1)]


@register_case("usage_crosstab", "channel searches other_count event_count")
def every_event_has_one_cell():
    events = make_usage_log(
        ("01-07", {"name": " SEARCH"}),
        ("01-07", of(None, name=None)),
        ("01-07", of(9, name="share")),
    )
    tables = {"usage_log": events, "accounts": [make_account(1, channel="ads")]}
    return tables, [("ads", 1, 0, 1), ("signed_out", 0, 1, 1), ("unknown", 0, 1, 1)]


@register_case(
    "usage_cube",
    "total_level country event_count active_accounts devices",
    "total_level IN (5, 7)",
)
def a_real_null_is_no_subtotal_and_users_do_not_add_up():
    visits = [("01-01", " de", "d"), ("02-01", "DE", "d"), ("01-01", "", "e")]
    events = make_usage_log(
        *(
            (day, {"country": country, "device_id": device})
            for day, country, device in visits
        )
    )
    return {"usage_log": events}, [
        (5, "DE", 2, 1, 1),
        (5, None, 1, 1, 1),
        (7, None, 3, 1, 2),
    ]


@register_case(
    "account_metric_correlations", "metric_b pearson spearman", "metric_a = 'events'"
)
def tied_ranks_are_averaged_and_a_constant_has_no_correlation():
    events = make_usage_log(("01-01", of(2)), *[("01-01", of(3))] * 5)
    tables = {
        "usage_log": events,
        "accounts": [make_account(n) for n in (1, 2, 3)],
        "payments": make_ledger(("01-01", 1, of(3))),
    }
    return tables, [
        ("purchases", 3 / math.sqrt(14 * 2 / 3), math.sqrt(3) / 2),
        ("searches", None, None),
    ]


@register_case(
    "account_sessions", "session_no event_count entry_page exit_page checked_out"
)
def neither_midnight_nor_exactly_30_minutes_ends_a_session():
    visits = [
        ("01-01 23:50", {}),
        ("01-02 00:20", {"name": "Checkout", "url": "/pay?x", "device_id": "e"}),
    ]
    events = make_usage_log(
        *visits, ("01-02 00:50:01", {"url": "/a"}), ("01-02 00:50:01", {"url": "/b"})
    )
    return {"usage_log": events}, [
        (1, 2, None, "/pay", True),
        (2, 2, "/a", "/b", False),
    ]


@register_case("landing_page_report", "*")
def a_session_of_one_event_bounces():
    events = make_usage_log(
        ("01-01", {"url": "/a"}),
        ("01-02", {"url": "/a?x"}),
        ("01-02 00:05", {"name": "checkout"}),
    )
    return {"usage_log": events}, [("/a", 2, 1.5, 0.5, 0.5)]


@register_case("cohort_retention", "week_index cohort_size retained")
def signed_out_events_extend_the_observed_weeks():
    events = make_usage_log(
        ("01-01", {}), ("01-15", of(2)), ("01-15", of(9)), ("01-22", of(None))
    )
    tables = {
        "usage_log": events,
        "accounts": [make_account(1, "01-07"), make_account(2)],
    }
    return tables, [(0, 2, 1), (1, 2, 0), (2, 2, 1), (3, 2, 0)]


@register_case("identity_stitching", "*")
def chains_join_groups_and_nulls_do_not():
    edges = [
        ("a", 7),
        ("a", 5),
        ("b", 5),
        ("b", 3),
        ("c", 9),
        (None, 9),
        (None, 3),
        ("c", None),
        ("A", None),
    ]
    events = make_usage_log(
        *(("01-01", of(account_id, device_id=device)) for device, account_id in edges)
    )
    return {"usage_log": events}, [
        ("a", 3, 3, 2),
        ("b", 3, 3, 2),
        ("c", 9, 1, 1),
        ("A", None, 0, 1),
    ]


@register_case("lapsed_payers", "account_id payment_count last_seen_ts")
def exactly_30_quiet_days_are_enough_unless_the_account_is_closed():
    tables = {
        "accounts": [make_account(n) for n in range(1, 6)],
        "usage_log": make_usage_log(
            ("01-01", of(1)), ("01-01 00:00:01", of(2)), ("01-31", of(None))
        ),
        "payments": make_ledger(
            *(("01-01", 1, of(n)) for n in range(1, 5)), ("01-01", -1, of(5))
        ),
        "account_changes": [make_change(1, "01-02", op="delete", account_id=4)],
    }
    return tables, [(1, 1, parse_ts("01-01")), (3, 1, None)]


@register_case("plan_migrations", "from_plan to_plan moves mean_days_before")
def repeating_the_plan_is_no_move():
    changes = [
        ("01-03", "free"),
        ("01-05", "pro"),
        ("01-06", None, "delete"),
        ("01-09", "pro"),
    ]
    tables = {
        "accounts": [make_account(1)],
        "account_changes": [
            make_change(n, *change) for n, change in enumerate(changes)
        ],
    }
    return tables, [
        ("free", "pro", 1, 4.0),
        ("pro", "closed", 1, 1.0),
        ("closed", "pro", 1, 3.0),
    ]


@register_case("referral_lineage", "*")
def a_missing_referrer_makes_a_root_and_a_loop_has_none():
    accounts = [
        make_account(n, referrer_id=referrer)
        for n, referrer in {1: 99, 2: 1, 3: 2, 4: 4, 5: 4}.items()
    ]
    cycle_rows = [(n, None, None, None, True) for n in (4, 5)]
    return {"accounts": accounts}, [
        (1, 1, 0, 2, False),
        (2, 1, 1, 1, False),
        (3, 1, 2, 0, False),
        *cycle_rows,
    ]


@register_case("rolling_active_accounts", "*", "day(report_day) IN (7, 8, 28, 29)")
def an_account_counts_for_exactly_7_and_28_days():
    expected = [
        (7, 0, 1, 1, 0.0),
        (8, 0, 0, 1, 0.0),
        (28, 0, 0, 1, 0.0),
        (29, 0, 0, 0, None),
    ]
    return {"usage_log": make_usage_log(("01-01", {}), ("01-30", {}))}, [
        (date(2024, 1, day), *counts) for day, *counts in expected
    ]


@register_case("weekly_growth_accounting", "*")
def an_empty_week_loses_everyone_and_they_come_back_as_returned():
    events = make_usage_log(
        ("01-07", of(1)),
        ("01-07", of(2)),
        ("01-08", of(1)),
        ("01-22", of(1)),
        ("01-22", of(3)),
    )
    expected = [
        (JAN_1, 2, 2, 0, 0, 0),
        (JAN_8, 1, 0, 1, 0, 1),
        (JAN_15, 0, 0, 0, 0, 1),
        (JAN_22, 2, 1, 0, 1, 0),
    ]
    return {"usage_log": events}, expected


@register_case(
    "stream_delivery_monitor",
    "delivered_rows late_rows stale_rows future_rows timeless_rows",
)
def copies_count_and_each_limit_is_still_on_time():
    times = ["01-09 23:00", "01-03", "01-02 23:59", "01-10 00:10", "01-10 00:11"]
    events = make_usage_log(
        *((time, {"received_ts": parse_ts("01-10")}) for time in times),
        ("01-10", {"event_ts": None}),
    )
    return {"usage_log": events}, [(12, 2, 2, 2, 2)]


@register_case(
    "shareable_usage_export", "merge_level event_day platform page event_count devices"
)
def nine_devices_are_merged_upwards_until_they_are_ten():
    groups = [
        ("01-01", "/a", range(10)),
        ("01-01", "/b", range(9)),
        ("01-01", "/c", range(8, 10)),
    ]
    groups += [("01-02", "/a", range(9)), ("01-03", "/a", range(9, 10))]
    visits = [
        (day, url, device)
        for day, url, device_ids in groups
        for device in [*map(str, device_ids), None]
    ]
    events = make_usage_log(
        *((day, {"url": url, "device_id": device}) for day, url, device in visits)
    )
    expected = [
        (0, JAN_1, "web", "/a", 11, 10),
        (1, JAN_1, "web", None, 13, 10),
        (4, None, None, None, 12, 10),
    ]
    return {"usage_log": events}, expected


@register_case(
    "sales_mart_load",
    "payment_id account_state plan_name country product_title group_id",
)
def every_sale_finds_its_dimensions():
    tree = [
        {"node_id": n, "parent_id": parent, "title": f"t{n}"}
        for n, parent in {1: None, 2: 1, 3: 99, 4: 4}.items()
    ]
    sales = [
        ("01-01", 1, 2),
        ("01-02", 1, 3),
        ("01-03", 1, 4),
        ("01-03", None, 77),
        ("01-03", 8, None),
    ]
    tables = {
        "accounts": [make_account(1, "01-02", country=" de")],
        "account_changes": [make_change(1, "01-03", "pro", "delete", country="FR")],
        "payments": make_ledger(
            *((day, 1, of(buyer, product_id=product)) for day, buyer, product in sales)
        ),
    }
    return tables | {"product_tree": tree}, [
        (0, "unknown", None, None, "t2", 1),
        (1, "open", "free", "DE", "t3", None),
        (2, "closed", None, None, "t4", None),
        (3, "guest", None, None, None, None),
        (4, "unknown", None, None, None, None),
    ]


@pytest.fixture(scope="module")
def edge_runs(request, spark, tmp_path_factory):
    def prepare_case(name):
        job, columns, where, build_case = CASES[name]
        tables, expected = build_case()
        data_dir = write_tables(tmp_path_factory.mktemp(job), **tables)
        return lambda: assert_same_rows(
            collect_sorted_rows(
                JOBS[job](spark, data_dir).filter(where).select(columns)
            ),
            expected,
        )

    yield from run_cases_concurrently(request, prepare_case)


@pytest.mark.parametrize("name", CASES)
def test_edge_case(request, edge_runs, name):
    edge_runs[request.node.nodeid].result()
