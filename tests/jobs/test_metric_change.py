from collections import Counter
from datetime import date
from itertools import product

import pytest

from tallymill.plans.revenue.metric_change_drivers import (
    DIMENSIONS,
    metric_change_drivers,
)
from tests.support.compare import fetch_sql_rows
from tests.support.tables import make_account, make_payment, write_tables


@pytest.mark.parametrize("smaller_change", [50, -50])
def test_identifies_both_injected_changes_even_when_offsetting(
    spark, tmp_path, smaller_change
):
    profiles = list(product(["US", "DE", "FR"], ["free", "pro"], ["ads", "invite"]))
    accounts = [
        make_account(n, country=c, plan_name=p, channel=ch)
        for n, (c, p, ch) in enumerate(profiles)
    ]
    product_tree = [
        {"node_id": 1, "title": "Toys"},
        {"node_id": 2, "title": "Books"},
        {"node_id": 3, "parent_id": 2},
    ]
    sales = []
    for (account_id, (country, plan, channel)), product_id in product(
        enumerate(profiles), [1, 3]
    ):
        growth = 90 * ((country, plan) == ("DE", "pro"))
        growth += smaller_change * ((country, channel, product_id) == ("US", "ads", 3))
        sales += [
            ("01-15", 100, account_id, product_id),
            ("02-15", 100 + growth, account_id, product_id),
        ]
    payments = [
        make_payment(n, day, str(usd), account_id=a, product_id=p)
        for n, (day, usd, a, p) in enumerate(sales)
    ]

    data_dir = write_tables(
        tmp_path, accounts=accounts, product_tree=product_tree, payments=payments
    )
    drivers_df = metric_change_drivers(spark, data_dir).orderBy("segment_rank")
    assert drivers_df.select("is_rest", *DIMENSIONS, "change_usd").collect() == [
        (False, "DE", "pro", None, None, 360),
        (False, "US", None, "ads", "Books #2", 2 * smaller_change),
        (True, None, None, None, None, 0),
    ]


def test_top_segments_and_remainder_sum_to_total_monthly_change(spark, awkward_dir):
    monthly_revenue_sql = "SELECT date_trunc('month', paid_ts)::DATE, sum(usd) FROM priced_payments GROUP BY 1"
    revenue = Counter(dict(fetch_sql_rows(awkward_dir, monthly_revenue_sql)))
    rows = metric_change_drivers(spark, awkward_dir, max_segments=3).collect()
    for prev_month, month in (
        (date(2024, n, 1), date(2024, n + 1, 1)) for n in (1, 2, 3)
    ):
        month_rows = [row for row in rows if row.month_start == month]
        assert (
            sorted(row.segment_rank for row in month_rows)
            == list(range(1, len(month_rows) + 1))
            and len(month_rows) <= 4
        )
        assert (
            sum(row.change_usd for row in month_rows)
            == month_rows[0].total_change_usd
            == revenue[month] - revenue[prev_month]
        )


def test_empty_payments_return_no_rows(spark, empty_dir):
    assert metric_change_drivers(spark, empty_dir).isEmpty()
