"""Sessionization of events by account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import is_event, page
from tallymill.operators.distinct import deduplicate_with_counts
from tallymill.operators.sessions import zero_length_span, sessionize
from tallymill.plans.inputs import SESSION_GAP_MINUTES, read_valid_usage_log


def account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events, reporting the entry page, exit page and a checkout flag.

    Sessions can span devices and cross midnight. A new one starts after more than 30 minutes of inactivity.

    Returns one row per ``account_id`` and ``session_no``, numbered chronologically from 1. Timestamp
    ties are broken by event id. The entry or exit page is null if the first or last event has no page.
    """
    log = read_valid_usage_log(spark, data_dir, "account_id")
    checked_out = is_event("checkout").alias("checked_out")
    raw_events = log.select(
        "event_id", "account_id", "event_ts", page().alias("page"), checked_out
    )
    events = deduplicate_with_counts(raw_events, "event_id", together="account_id")
    page_view = F.struct("event_ts", "event_id", "page")
    spans = events.select("*", *zero_length_span("event_ts")).withColumns(
        {"event_count": F.lit(1), "entry": page_view, "exit": page_view}
    )
    sessions = sessionize(
        spans,
        "account_id",
        SESSION_GAP_MINUTES,
        event_count=F.sum,
        entry=F.min,
        exit=F.max,
        checked_out=F.bool_or,
    )
    return sessions.select(
        "account_id",
        "session_no",
        "start_ts",
        "end_ts",
        "event_count",
        F.col("entry.page").alias("entry_page"),
        F.col("exit.page").alias("exit_page"),
        "checked_out",
    )
