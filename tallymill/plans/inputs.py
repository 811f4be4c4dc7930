"""Shared input views over the raw tables.

Feeds have at-least-once delivery, and duplicates are identical in all columns. Jobs therefore
filter first, then deduplicate on the id and only the columns they need. This keeps shuffled rows
small, and map-side aggregation collapses even heavily duplicated records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.cleaning import has_valid_event_time
from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import day_of, explode_days
from tallymill.operators.distinct import build_id_bitmaps
from tallymill.operators.lookup import lookup_join, estimate_row_bytes
from tallymill.sources.tables import read_table

# An inactivity gap longer than this ends a session.
SESSION_GAP_MINUTES = 30


def read_valid_usage_log(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    """Read log rows with a valid event time and non-null ``required_columns``, without deduplicating."""
    return read_table(spark, data_dir, "usage_log").filter(
        all_not_null(*required_columns) & has_valid_event_time()
    )


def deduplicate_events(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event, with its ``event_id`` and ``columns``."""
    return log.select("event_id", *columns).distinct()


def partial_event_counts(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` with partial ``events`` counts that sum to the distinct event count.

    For jobs that only need counts, this shuffles less than :func:`deduplicate_events`, especially for hot keys.
    """
    events = log.select(*columns, "event_id")
    keys = events.columns[:-1]
    return build_id_bitmaps(events, keys, "event_id").select(
        *keys, F.bit_count("id_mask").alias("events")
    )


def is_settled() -> Column:
    return F.col("status") == "settled"


def is_purchase() -> Column:
    """Match settled charges, excluding refunds and failed attempts."""
    return is_settled() & (F.col("amount") > 0)


def deduplicate_payments(payments: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per payment, with its ``payment_id`` and ``columns``."""
    return payments.select("payment_id", *columns).distinct()


def read_account_purchases(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read deduplicated purchases by signed-in accounts, with ``account_id``, ``paid_ts`` and ``columns``."""
    purchases = read_table(spark, data_dir, "payments").filter(
        is_purchase() & all_not_null("account_id")
    )
    return deduplicate_payments(purchases, "account_id", "paid_ts", *columns)


def read_settled_payments(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated settled payments, with ``paid_ts``, ``amount``, ``columns`` and the ``usd`` amount.

    ``usd`` is null where the amount or an exchange rate is missing.
    """
    settled = read_table(spark, data_dir, "payments").filter(is_settled())
    payments = deduplicate_payments(settled, "paid_ts", "amount", "currency", *columns)
    return with_usd_amount(payments, read_table(spark, data_dir, "fx_rates"))


def read_usd_payments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read settled payments with a non-null USD amount."""
    return read_settled_payments(spark, data_dir, *columns).filter(all_not_null("usd"))


def read_usd_account_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read purchases with a non-null USD amount and ``account_id``."""
    return read_usd_payments(spark, data_dir, "account_id").filter(
        (F.col("amount") > 0) & all_not_null("account_id")
    )


def with_usd_amount(payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``usd``: ``amount`` converted at the latest rate as of the payment date, rounded to cents.

    Rates are forward-filled over weekends and gaps to one row per currency and day, which turns the
    as-of join into an equi-join. Payments after the last rate date use that date's rates.
    """
    rates = fx_rates.filter(all_not_null("usd_rate"))
    day_count = F.datediff(F.max("rate_date"), F.min("rate_date")) + 1
    currency_count = F.size(F.collect_set("currency")).cast("bigint")
    size_upper_bound = (
        day_count
        * currency_count
        * (estimate_row_bytes(3) + F.max(F.octet_length("currency")))
    )
    last_day, size_bytes = rates.agg(
        F.max("rate_date").cast("string"), size_upper_bound
    ).first()
    last_day = F.lit(last_day).cast("date")

    next_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    daily_rates = rates.withColumn(
        "until", F.coalesce(F.date_sub(next_date, 1), last_day)
    ).select(
        "currency",
        explode_days(F.col("rate_date"), F.col("until")).alias("rate_day"),
        "usd_rate",
    )
    with_rate_day = payments.withColumn(
        "rate_day", F.least(day_of("paid_ts"), last_day)
    )
    rate = F.when(F.col("currency") == "USD", 1).otherwise(F.col("usd_rate"))
    usd = F.round(F.col("amount") * rate, 2).cast("decimal(18,2)")
    with_rates = lookup_join(
        with_rate_day,
        daily_rates,
        ["currency", "rate_day"],
        known_bytes=size_bytes or 0,
    )
    return with_rates.select(*payments.columns, usd.alias("usd"))


def is_effective_change() -> Column:
    """Match upserts and deletes in the change feed, excluding no-ops such as ``touch``."""
    return F.col("op").isin("upsert", "delete")


def build_plan_entries(
    accounts: DataFrame, changes: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union sign-ups with the changes that set an account's plan or close it, without deduplicating.

    A sign-up has a null ``change_id``, which sorts first, so any change with the same timestamp overrides it.
    ``plan_name`` and ``extra_columns`` are null for entries that close the account.
    """
    signups = accounts.select(
        "account_id",
        F.col("signup_ts").alias("entry_ts"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("closed"),
        "plan_name",
        *extra_columns,
        F.col("signup_ts").alias("received_ts"),
    )
    is_closed = F.col("op") == "delete"
    return signups.unionByName(
        changes.filter(is_effective_change()).select(
            "account_id",
            F.col("changed_ts").alias("entry_ts"),
            "change_id",
            is_closed.alias("closed"),
            *(
                F.when(~is_closed, F.col(name)).alias(name)
                for name in ("plan_name", *extra_columns)
            ),
            "received_ts",
        )
    )
