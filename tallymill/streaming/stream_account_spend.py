"""Streaming aggregation of spend per account."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import week_of
from tallymill.functions.numbers import to_money, sums
from tallymill.operators.lookup import lookup_join
from tallymill.operators.ordered import scan_in_order, sum_after
from tallymill.plans.inputs import is_settled, with_usd_amount
from tallymill.sources.incremental import (
    append_new_rows,
    get_affected_partitions,
    lookup_stored_rows,
)
from tallymill.sources.scratch import stage
from tallymill.sources.store import Store, Table
from tallymill.sources.tables import read_stream, read_table
from tallymill.streaming.runner import run_stream

MILESTONE_USD = 100

LEDGER = Table(
    "priced_payments",
    """payment_id bigint, account_id bigint, paid_ts timestamp_ntz, received_ts timestamp_ntz,
    usd decimal(18,2), week date""",
    partition_by="week",
    rebalance=False,
)
SPEND = Table(
    "account_spend",
    """account_id bigint, payment_count bigint, net_usd decimal(24,2), last_paid_ts timestamp_ntz,
    reached_ts timestamp_ntz, paid_weeks array<date>""",
    key="account_id",
)


def stream_account_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each account's net spend in USD and the time it first reached 100.

    The milestone is based on event time, not arrival order, so a late-arriving payment or refund
    can change it. Each batch is converted using the exchange rates available at processing time.

    Returns one row per account with a payment convertible to USD. ``reached_ts`` is null until the
    milestone is reached, and refunds made after that do not reset it.
    """
    settled = read_stream(spark, data_dir, "payments").filter(
        is_settled() & all_not_null("account_id")
    )
    payments = settled.select(
        "payment_id", "account_id", "paid_ts", "received_ts", "amount", "currency"
    )
    return (
        run_stream(payments, output_dir, partial(_add_payments, data_dir))
        .read(SPEND)
        .drop("paid_weeks")
    )


def _add_payments(data_dir: str, store: Store, batch: DataFrame) -> None:
    usd_payments = with_usd_amount(
        batch, read_table(store.spark, data_dir, "fx_rates")
    ).filter(all_not_null("usd"))
    ledger_entries = usd_payments.drop("amount", "currency").withColumn(
        "week", week_of("paid_ts")
    )
    appended = append_new_rows(
        store,
        LEDGER,
        ledger_entries,
        ["payment_id"],
        ranges=["payment_id", "received_ts"],
    )
    if not appended.partitions:
        return

    accounts = stage(
        _update_account_totals(
            lookup_stored_rows(store, SPEND, appended.rows, "account_id"), appended.rows
        )
    )
    recheck_weeks = accounts.withColumn("week", F.explode("paid_weeks")).filter(
        F.col("week") >= week_of("recheck_from")
    )
    milestones = _recompute_milestones(
        accounts, store.read(LEDGER, get_affected_partitions(recheck_weeks, LEDGER))
    )
    reached_ts = F.when(all_not_null("recheck_from"), F.col("found_ts")).otherwise(
        F.col("reached_ts")
    )
    store.upsert(
        SPEND,
        accounts.join(milestones, "account_id", "left").withColumn(
            "reached_ts", reached_ts
        ),
    )


def _update_account_totals(stored_totals: DataFrame, payments: DataFrame) -> DataFrame:
    """Add new payments to the stored totals and flag accounts whose ``reached_ts`` must be recomputed.

    ``recheck_from`` is the time of an account's earliest new payment, or null if the milestone precedes it.
    """
    increments = payments.select(
        "account_id",
        F.lit(1).alias("payment_count"),
        F.col("usd").alias("net_usd"),
        F.col("paid_ts").alias("last_paid_ts"),
        F.col("paid_ts").alias("new_ts"),
        F.array("week").alias("paid_weeks"),
    )
    earliest_new_ts = F.min("new_ts")
    reached_ts = F.min("reached_ts")
    combined = stored_totals.unionByName(increments, allowMissingColumns=True)
    return combined.groupBy("account_id").agg(
        *sums("payment_count"),
        to_money(F.sum("net_usd")).alias("net_usd"),
        F.max("last_paid_ts").alias("last_paid_ts"),
        reached_ts.alias("reached_ts"),
        F.array_distinct(F.flatten(F.collect_set("paid_weeks"))).alias("paid_weeks"),
        F.when(
            reached_ts.isNull() | (reached_ts >= earliest_new_ts), earliest_new_ts
        ).alias("recheck_from"),
    )


def _recompute_milestones(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Recompute the milestone timestamp for flagged accounts without scanning their full history.

    The running balance after a payment is the account's total minus all later payments. It stayed
    below the milestone before ``recheck_from``, so only the payments from then on are needed.
    """
    recheck_accounts = accounts.filter(all_not_null("recheck_from")).select(
        "account_id", "net_usd", "recheck_from"
    )
    payments = lookup_join(
        ledger.select("account_id", "paid_ts", "payment_id", "usd"),
        recheck_accounts,
        "account_id",
        "inner",
    )
    payments = payments.filter(F.col("paid_ts") >= F.col("recheck_from")).drop(
        "recheck_from"
    )
    balances = scan_in_order(
        payments, ["account_id"], ["paid_ts", "payment_id"], paid_later=sum_after("usd")
    )
    milestone_reached = balances.filter(
        F.col("net_usd") - F.col("paid_later") >= MILESTONE_USD
    )
    return milestone_reached.groupBy("account_id").agg(
        F.min("paid_ts").alias("found_ts")
    )
