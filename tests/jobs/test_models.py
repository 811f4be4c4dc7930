"""Test the ML jobs for holdout accuracy, data leakage and handling of insufficient training data."""

from datetime import timedelta

import numpy as np
import pytest

from tallymill.plans.models.account_segments import (
    EVENT_COUNT_COLUMNS,
    account_segments,
)
from tallymill.plans.models.churn_scores import churn_scores
from tallymill.plans.models.traffic_forecast import traffic_forecast
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_sorted_rows, fetch_sql_rows
from tests.support.tables import parse_ts, make_event, write_tables


def area_under_roc(labels, scores) -> float:
    differences = np.subtract.outer(scores[labels], scores[~labels])
    return (np.sign(differences).mean() + 1) / 2


def write_perturbed_holdout(tmp_path, holdout_days: int) -> str:
    """Write the edge-case tables, keeping only one holdout event and changing the plans of holdout sign-ups."""
    tables = generate_edge_case_tables()
    latest_event = max(tables["usage_log"], key=lambda row: row["received_ts"])
    cutoff = latest_event["received_ts"].date() - timedelta(holdout_days - 1)
    events = [
        latest_event,
        *(row for row in tables["usage_log"] if row["received_ts"].date() < cutoff),
    ]
    accounts = [
        row if row["signup_ts"].date() < cutoff else row | {"plan_name": "x"}
        for row in tables["accounts"]
    ]
    return write_tables(tmp_path, usage_log=events, accounts=accounts)


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, large_sample_dir):
    predictions = churn_scores(spark, large_sample_dir).toArrow()
    churned = predictions["churned"].to_numpy()
    scores = predictions["churn_score"].to_numpy()
    assert area_under_roc(churned, scores) >= 0.74
    assert abs(scores.mean() - churned.mean()) <= 0.08


def test_holdout_determines_churn_labels_without_leaking_into_scores(
    spark, awkward_dir, tmp_path
):
    labels_sql = """SELECT account_id, max(received_ts) < min(cutoff)
        FROM usage_log, (SELECT max(received_ts)::DATE - 27 AS cutoff FROM usage_log)
        WHERE account_id IS NOT NULL GROUP BY 1 HAVING bool_or(received_ts >= cutoff - 28 AND received_ts < cutoff)"""
    original_rows = collect_sorted_rows(churn_scores(spark, awkward_dir))
    assert [row[:2] for row in original_rows] == fetch_sql_rows(awkward_dir, labels_sql)
    perturbed_rows = collect_sorted_rows(
        churn_scores(spark, write_perturbed_holdout(tmp_path, 28))
    )
    assert {row[0]: row[2] for row in perturbed_rows} == pytest.approx(
        {row[0]: row[2] for row in original_rows}
    )


def test_churn_score_equals_base_rate_for_identical_features(spark, tmp_path):
    visits = [(1, "02-01"), (2, "02-01"), (3, "02-01"), (1, "02-05"), (1, "03-31")]
    events = [
        make_event(n, day, account_id=account_id)
        for n, (account_id, day) in enumerate(visits)
    ]
    [(_, churned, score)] = collect_sorted_rows(
        churn_scores(spark, write_tables(tmp_path, usage_log=events))
    )
    assert not churned and score == pytest.approx(2 / 3, abs=1e-3)


def test_segments_are_compact_clusters_with_correct_event_counts(spark, sample_dir):
    rows = collect_sorted_rows(account_segments(spark, sample_dir))
    count_exprs = ", ".join(
        f"count(*) FILTER (clean_name = '{name}')" for name in EVENT_COUNT_COLUMNS
    )
    counts_sql = f"SELECT account_id, {count_exprs} FROM log_events WHERE account_id IS NOT NULL GROUP BY 1"
    assert [row[:-1] for row in rows] == fetch_sql_rows(sample_dir, counts_sql)

    points = np.log1p([row[1:-1] for row in rows])
    segments = np.array([row[-1] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97


def test_five_distinct_points_yield_five_segments_despite_skew(spark, tmp_path):
    event_names = [*EVENT_COUNT_COLUMNS, *["page_view"] * 500]
    events = [
        make_event(n, "01-01", name, account_id=n) for n, name in enumerate(event_names)
    ]
    segments_df = account_segments(spark, write_tables(tmp_path, usage_log=events))
    assert {row.segment_id for row in segments_df.collect()} == set(range(5))


def test_forecast_outperforms_mean_baseline_on_holdout(spark, large_sample_dir):
    rows = traffic_forecast(spark, large_sample_dir).collect()
    forecast_error = sum(abs(row.forecast_events - row.actual_events) for row in rows)
    assert forecast_error <= 0.8 * sum(
        abs(row.baseline_events - row.actual_events) for row in rows
    )


def test_forecast_captures_weekly_seasonality(spark, tmp_path):
    days = [parse_ts("01-01") + timedelta(offset) for offset in range(56)]
    timestamps = [day for day in days for _ in range(9 if day.weekday() > 4 else 2)]
    events = [make_event(n, "01-01", received_ts=ts) for n, ts in enumerate(timestamps)]
    rows = traffic_forecast(
        spark, write_tables(tmp_path, usage_log=events + events[:20])
    ).collect()
    assert len(rows) == 14 and {row.baseline_events for row in rows} == {4}
    assert [row.forecast_events for row in rows] == pytest.approx(
        [row.actual_events for row in rows]
    )


def test_forecast_uses_full_history_weighted_by_recency(spark, tmp_path):
    def get_forecast_total(spike_day):
        timestamps = [
            parse_ts("01-01") + timedelta(offset)
            for offset in [*range(300), *[spike_day] * 40]
            if offset is not None
        ]
        events = [
            make_event(n, "01-01", received_ts=ts) for n, ts in enumerate(timestamps)
        ]
        rows = traffic_forecast(
            spark, write_tables(tmp_path / str(spike_day), usage_log=events)
        ).collect()
        return sum(row.forecast_events for row in rows)

    baseline = get_forecast_total(None)
    assert baseline == pytest.approx(14) and 0.01 < abs(
        get_forecast_total(5) - baseline
    ) < abs(get_forecast_total(278) - baseline)


def test_holdout_does_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    def get_forecasts(data_dir):
        return {
            row[:2]: row.forecast_events
            for row in traffic_forecast(spark, data_dir).collect()
        }

    original = get_forecasts(awkward_dir)
    assert min(original.values()) >= 0
    assert get_forecasts(write_perturbed_holdout(tmp_path, 14)) == pytest.approx(
        original
    )


@pytest.mark.parametrize("job", [account_segments, churn_scores, traffic_forecast])
def test_handles_insufficient_training_data(spark, empty_dir, tmp_path, job):
    assert collect_sorted_rows(job(spark, empty_dir)) == []
    rows = collect_sorted_rows(
        job(
            spark,
            write_tables(
                tmp_path, usage_log=[make_event(1, "01-01"), make_event(2, "02-01")]
            ),
        )
    )
    assert rows and all(None not in row for row in rows)
