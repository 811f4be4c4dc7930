"""Streaming job that matches checkouts to payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import MAX_LATE_DAYS, is_event, has_valid_event_time
from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import (
    interval_days,
    is_in_dates,
    interval_minutes,
    week_of,
)
from tallymill.operators.as_of import as_of_join
from tallymill.plans.inputs import is_purchase
from tallymill.sources.incremental import append_new_rows, lookup_stored_rows
from tallymill.sources.store import Store, Table
from tallymill.sources.tables import read_stream
from tallymill.streaming.runner import run_stream

MATCH_WINDOW_MINUTES = 30

ARRIVALS = Table(
    "checkouts_and_payments",
    "is_payment boolean, id bigint, account_id bigint, time timestamp_ntz, received_ts timestamp_ntz, week date",
    partition_by="week",
    rebalance=False,
)
OUTCOMES = Table(
    "checkout_outcomes",
    """event_id bigint, account_id bigint, event_ts timestamp_ntz, payment_id bigint,
    paid_ts timestamp_ntz, abandoned boolean, week date""",
    partition_by="week",
    key="event_id",
)


def stream_checkout_payment_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table that matches each checkout to its first payment within 30 minutes, or marks it abandoned.

    Either side may arrive first: a checkout counts as abandoned until its payment arrives. Payments
    received more than seven days after they were made are ignored.

    Returns one row per checkout ``event_id``. One payment may match several checkouts.
    """
    usage_log = read_stream(spark, data_dir, "usage_log")
    raw_payments = read_stream(spark, data_dir, "payments")
    within_allowed_lateness = F.col("received_ts") <= F.col("paid_ts") + interval_days(
        MAX_LATE_DAYS
    )
    checkouts = _normalise_arrivals(
        usage_log.filter(is_event("checkout") & has_valid_event_time()),
        "event_id",
        "event_ts",
        is_payment=False,
    )
    payments = _normalise_arrivals(
        raw_payments.filter(is_purchase() & within_allowed_lateness),
        "payment_id",
        "paid_ts",
        is_payment=True,
    )
    return (
        run_stream(checkouts.union(payments), output_dir, _rematch_accounts)
        .read(OUTCOMES)
        .drop("week")
    )


def _normalise_arrivals(
    stream: DataFrame, id_column: str, time_column: str, is_payment: bool
) -> DataFrame:
    return stream.filter(all_not_null("account_id")).select(
        F.lit(is_payment).alias("is_payment"),
        F.col(id_column).alias("id"),
        "account_id",
        F.col(time_column).alias("time"),
        "received_ts",
        week_of(time_column).alias("week"),
    )


def _rematch_accounts(store: Store, batch: DataFrame) -> None:
    """Recompute matches for the batch's accounts in the affected weeks, and upsert new or changed outcomes."""
    appended = append_new_rows(
        store, ARRIVALS, batch, ["is_payment", "id"], ranges=["id", "received_ts"]
    )
    if not appended.partitions:
        return
    is_payment = F.col("is_payment")
    event_time = F.col("time")
    match_window = interval_minutes(MATCH_WINDOW_MINUTES)
    affected_weeks = appended.rows.select(
        F.explode(
            F.array("week", week_of(F.when(is_payment, event_time - match_window)))
        ).alias("week")
    )
    weeks, next_weeks = affected_weeks.agg(
        _collect_dates(F.col("week")), _collect_dates(F.date_add("week", 7))
    ).first()

    arrivals = appended.rows
    if store.commits:
        arrivals = lookup_stored_rows(
            store, ARRIVALS, appended.rows, "account_id", [*weeks, *next_weeks]
        )
    checkouts = arrivals.filter(~is_payment & is_in_dates("week", weeks))
    stored = lookup_stored_rows(store, OUTCOMES, appended.rows, "account_id", weeks)
    outcomes = _match_first_payments(checkouts, arrivals.filter(is_payment))
    is_unchanged = (
        outcomes.event_id == stored.event_id
    ) & outcomes.payment_id.eqNullSafe(stored.payment_id)
    store.upsert(OUTCOMES, outcomes.join(stored, is_unchanged, "left_anti"))


def _match_first_payments(checkouts: DataFrame, payments: DataFrame) -> DataFrame:
    event_time = F.col("time")
    matched = as_of_join(
        checkouts.select(
            F.col("id").alias("event_id"),
            "account_id",
            event_time.alias("event_ts"),
            "week",
        ),
        payments.select(
            F.col("id").alias("payment_id"), "account_id", event_time.alias("paid_ts")
        ),
        on="account_id",
        fact_order=("event_ts", "event_id"),
        entry_order=("paid_ts", "payment_id"),
        forward=True,
    )
    is_paid = F.coalesce(
        F.col("paid_ts") <= F.col("event_ts") + interval_minutes(MATCH_WINDOW_MINUTES),
        F.lit(False),
    )
    payment_columns = {
        column: F.when(is_paid, F.col(column)) for column in ("payment_id", "paid_ts")
    }
    return matched.withColumns(payment_columns | {"abandoned": ~is_paid})


def _collect_dates(date: Column) -> Column:
    return F.collect_set(date).cast("array<string>")
