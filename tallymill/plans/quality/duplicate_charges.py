"""Detect possible duplicate charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import interval_to_seconds, interval_minutes
from tallymill.operators.ordered import last_before, scan_in_order
from tallymill.plans.inputs import read_account_purchases

ORDER_MATCH_KEYS = ["product_id", "amount", "currency"]


def duplicate_charges(
    spark: SparkSession, data_dir: str, within_minutes: int = 2
) -> DataFrame:
    """Find purchases with the same account, product, amount and currency as one up to ``within_minutes`` earlier.

    Unlike redelivered records, these have their own payment IDs and were actually charged, which suggests
    a double click or a non-idempotent retry. ``repeats_id`` identifies the previous matching purchase.
    """
    purchases = read_account_purchases(spark, data_dir, *ORDER_MATCH_KEYS).filter(
        all_not_null(*ORDER_MATCH_KEYS)
    )
    lag_columns = {
        "repeats_id": last_before("payment_id"),
        "repeats_ts": last_before("paid_ts"),
    }
    with_previous = scan_in_order(
        purchases,
        ["account_id", *ORDER_MATCH_KEYS],
        ["paid_ts", "payment_id"],
        **lag_columns
    )
    time_gap = F.col("paid_ts") - F.col("repeats_ts")
    duplicates = with_previous.filter(time_gap <= interval_minutes(within_minutes))
    return duplicates.select(
        *purchases.columns,
        "repeats_id",
        interval_to_seconds(time_gap).alias("seconds_later")
    )
