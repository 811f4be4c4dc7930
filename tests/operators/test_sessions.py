from datetime import timedelta
from random import Random

from pyspark.sql import functions as F

from tallymill.operators.sessions import zero_length_span, sessionize
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import parse_ts

GAP = timedelta(minutes=30)


def generate_events_and_sessions():
    """Generate events separated by random gaps, along with the expected sessions."""
    choice = Random(0).choice
    events = []
    sessions = []
    for key in (1, 2, 3):
        event_ts, session_no = parse_ts("01-01 23:00"), 0
        for _ in range(80):
            event_gap = choice(
                [
                    timedelta(),
                    GAP / 7,
                    GAP,
                    GAP,
                    GAP + timedelta(microseconds=1),
                    50 * GAP,
                ]
            )
            event_ts += event_gap
            events.append((key, event_ts, 1))
            if event_gap > GAP or not session_no:
                session_no += 1
                sessions.append([key, session_no, event_ts, event_ts, 0])
            sessions[-1][3:] = event_ts, sessions[-1][4] + 1
    return events, sessions


def make_spans_df(spark, events):
    return spark.createDataFrame(
        events, "key int, time timestamp_ntz, n bigint"
    ).select("key", *zero_length_span("time"), "n")


def test_session_ends_only_when_inactivity_exceeds_gap(any_spark):
    events, sessions = generate_events_and_sessions()
    assert_same_rows(
        collect_sorted_rows(
            sessionize(make_spans_df(any_spark, events), "key", 30, n=F.sum)
        ),
        sessions,
    )


def test_stored_sessions_merge_with_late_arriving_events(spark):
    events, sessions = generate_events_and_sessions()
    initial_events = events[::3] + events[1::3]
    late_events = events[2::3]
    stored_df = sessionize(
        make_spans_df(spark, initial_events), "key", 30, n=F.sum
    ).drop("session_no")
    assert_same_rows(
        collect_sorted_rows(
            sessionize(
                stored_df.union(make_spans_df(spark, late_events)), "key", 30, n=F.sum
            )
        ),
        sessions,
    )
