"""Linear multi-touch attribution of revenue to campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import interval_days
from tallymill.functions.numbers import safe_divide
from tallymill.operators.ranges import count_points_in_ranges, sum_covering_ranges
from tallymill.plans.inputs import read_usd_account_purchases
from tallymill.plans.revenue.campaign_return_report import (
    ATTRIBUTION_DAYS,
    extract_campaign_touches,
)
from tallymill.sources.scratch import stage
from tallymill.sources.tables import read_table

# Enough decimal places to split a cent across a billion touches.
SHARE_TYPE = "decimal(38,18)"


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each purchase equally across the account's campaign touches in a seven-day lookback window.

    Last-touch attribution favours campaigns that close a sale over those that start it. Compare this
    with the campaign return report to tell them apart. ``touches`` counts signed-in visits, and
    ``assisting_touches`` those that received credit. Purchases without touches are not attributed.
    """
    touches = stage(
        extract_campaign_touches(read_table(spark, data_dir, "usage_log")).distinct()
    )
    purchases = read_usd_account_purchases(spark, data_dir)
    lookback_ranges = purchases.select(
        "account_id",
        "payment_id",
        "usd",
        (F.col("paid_ts") - interval_days(ATTRIBUTION_DAYS)).alias("start_ts"),
        (F.col("paid_ts") + F.expr("INTERVAL 1 MICROSECOND")).alias("end_ts"),
    )
    with_touch_counts = count_points_in_ranges(
        lookback_ranges, touches, "account_id", "event_ts", "touches"
    )
    shares = with_touch_counts.filter(F.col("touches") > 0).withColumns(
        {
            "purchases": safe_divide(F.lit(1), "touches").cast(SHARE_TYPE),
            "usd": safe_divide("usd", "touches").cast(SHARE_TYPE),
        }
    )
    credited_touches = sum_covering_ranges(
        touches, shares, "account_id", "event_ts", "purchases", "usd"
    )
    return credited_touches.groupBy("campaign").agg(
        F.count("*").alias("touches"),
        F.count_if(F.col("purchases") > 0).alias("assisting_touches"),
        F.sum("purchases").cast("double").alias("credited_purchases"),
        F.sum("usd").cast("double").alias("credited_usd"),
    )
