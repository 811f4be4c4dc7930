"""Streaming sessionization per device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import is_event
from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import (
    interval_days,
    explode_weeks,
    interval_minutes,
    week_of,
)
from tallymill.operators.sessions import zero_length_span, sessionize
from tallymill.plans.inputs import SESSION_GAP_MINUTES
from tallymill.sources.incremental import lookup_stored_rows
from tallymill.sources.scratch import stage
from tallymill.sources.store import Store, Table
from tallymill.streaming.runner import (
    read_event_stream,
    run_stream,
    deduplicate_event_batch,
)

SESSIONS = Table(
    "device_sessions",
    """device_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, event_count bigint,
    checkouts bigint, end_week date""",
    partition_by="end_week",
    key="device_id, start_ts",
)

MAX_SESSION_DAYS_KEY = "days of the longest session"


def stream_device_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each device's sessions, including open ones, with event and checkout counts.

    An inactivity gap of more than 30 minutes ends a session. A late event that bridges such a gap
    merges the two stored sessions.
    """
    events = read_event_stream(
        spark,
        data_dir,
        "device_id",
        is_event("checkout").cast("int").alias("checkouts"),
    )
    store = run_stream(
        events.filter(all_not_null("device_id")), output_dir, _extend_sessions
    )
    return store.read(SESSIONS).drop("end_week")


def _extend_sessions(store: Store, batch: DataFrame) -> None:
    """Upsert the sessions that have new events, and write tombstones for the stored sessions they supersede."""
    new_events = deduplicate_event_batch(store, batch)
    max_session_days = int(store.notes.get(MAX_SESSION_DAYS_KEY, 0))
    weeks = (
        _get_candidate_weeks(new_events, max_session_days)
        if store.folders(SESSIONS)
        else []
    )
    stored = lookup_stored_rows(store, SESSIONS, new_events, "device_id", weeks)

    event_spans = new_events.select(
        "device_id", *zero_length_span("event_ts"), "checkouts"
    )
    event_spans = event_spans.withColumns(
        {"event_count": F.lit(1), "is_new": F.lit(True)}
    )
    spans = (
        stored.drop("end_week")
        .withColumn("is_new", F.lit(False))
        .unionByName(event_spans)
    )
    merged = sessionize(
        spans,
        "device_id",
        SESSION_GAP_MINUTES,
        event_count=F.sum,
        checkouts=F.sum,
        is_new=F.bool_or,
    )
    sessions = stage(
        merged.withColumn("end_week", week_of("end_ts")).drop("session_no")
    )

    superseded = stored.join(
        sessions, ["device_id", "start_ts", "end_week"], "left_anti"
    )
    changed = (
        sessions.filter("is_new").drop("is_new").withColumn("withdrawn", F.lit(False))
    )
    store.upsert(
        SESSIONS, changed.unionByName(superseded.withColumn("withdrawn", F.lit(True)))
    )
    batch_max_days = sessions.agg(F.max(F.datediff("end_ts", "start_ts")) + 1).first()[
        0
    ]
    store.notes[MAX_SESSION_DAYS_KEY] = str(max(max_session_days, batch_max_days or 0))


def _get_candidate_weeks(events: DataFrame, max_session_days: int) -> list[str]:
    """Return the ``end_week`` partitions that could contain a session within the inactivity gap of any event."""
    event_time = F.col("event_ts")
    gap = interval_minutes(SESSION_GAP_MINUTES)
    weeks = events.select(
        explode_weeks(
            week_of(event_time - gap),
            week_of(event_time + gap + interval_days(max_session_days)),
        ).alias("week")
    )
    return weeks.agg(F.collect_set("week").cast("array<string>")).first()[0]
