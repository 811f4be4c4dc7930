"""Test that approximate jobs stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallymill.plans.usage.approx_active_devices import (
    SKETCH_BITS,
    approx_active_devices,
    roll_up_sketches,
)
from tallymill.plans.usage.approx_frequent_pages import approx_frequent_pages
from tallymill.plans.usage.approx_response_percentiles import (
    PERCENTILES,
    approx_response_percentiles,
)
from tallymill.sources.store import Store
from tests.support.compare import collect_sorted_rows, fetch_sql_rows
from tests.support.tables import make_event, write_tables


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory):
    """Write a log with more devices and pages than the sketches can count exactly, and pages near the frequency thresholds."""
    pages = [f"/rare/{n}" for n in range(60_000)] + ["/"] * 25_000
    pages += [f"/above/{n}" for n in range(100)] * 101 + [
        f"/below/{n}" for n in range(100)
    ] * 49
    events = [
        make_event(
            n,
            f"01-0{n % 2 + 1}",
            url=page,
            device_id=f"d{n // 3}",
            response_ms=n * 7919 % 100_003,
        )
        for n, page in enumerate(pages)
    ]
    return write_tables(tmp_path_factory.mktemp("long_tail"), files=3, usage_log=events)


@pytest.fixture(
    params=["large_sample_dir", "long_tail_dir", "awkward_dir", "empty_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_device_sketches_meet_error_and_size_bounds(spark, data_dir, output_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT grain, date_trunc(grain, event_ts)::DATE, platform, count(*), count(DISTINCT device_id)
        FROM timely_events, unnest(['day', 'week', 'month']) grains(grain)
        WHERE device_id IS NOT NULL GROUP BY ALL""",
    )
    estimated = collect_sorted_rows(approx_active_devices(spark, data_dir, output_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert all(
        abs(actual[4] - expected[4]) <= max(0.05 * expected[4], 2)
        for actual, expected in zip(estimated, exact)
    )

    sketches = Store(spark, output_dir).read("device_sketches")
    assert sketches.filter(F.length("sketch") > 2**SKETCH_BITS + 64).isEmpty()
    assert [row[:4] for row in collect_sorted_rows(roll_up_sketches(sketches))] == [
        row[:4] for row in exact
    ]


def test_finds_all_frequent_pages_and_excludes_rare_pages(spark, data_dir):
    query = "SELECT regexp_extract(url, '^[^?#]*') AS page, count(*) FROM usage_log WHERE page <> '' GROUP BY page"
    exact = dict(fetch_sql_rows(data_dir, query))
    total = sum(exact.values())
    estimated = approx_frequent_pages(spark, data_dir).collect()
    assert {page for page in exact if exact[page] > 0.001 * total} <= {
        row.page for row in estimated
    }
    for page, estimate, total_rows in estimated:
        assert exact[page] >= 0.0005 * total >= abs(estimate - exact[page])
        assert total_rows == total


def test_response_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    query = """SELECT page, list(response_ms ORDER BY response_ms) FROM log_events
        WHERE response_ms >= 0 AND page IS NOT NULL GROUP BY page"""
    response_times = dict(fetch_sql_rows(data_dir, query))
    estimated = approx_response_percentiles(spark, data_dir).collect()
    assert {row.page: row.event_count for row in estimated} == {
        page: len(response_times[page]) for page in response_times
    }
    for row in estimated:
        assert row.p50_ms <= row.p95_ms <= row.p99_ms
        for column, quantile in PERCENTILES.items():
            min_rank = bisect_left(response_times[row.page], row[column]) + 1
            max_rank = bisect_right(response_times[row.page], row[column])
            tolerance = 0.002 * row.event_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.event_count
                <= max_rank + tolerance
            )
