"""Survival analysis of the time from sign-up to first purchase."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.cleaning import null_to_unknown
from tallymill.functions.columns import scalar_aggregate
from tallymill.functions.dates import day_of
from tallymill.plans.inputs import is_purchase
from tallymill.sources.tables import read_table


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative share of new accounts with a purchase, by channel and days since sign-up.

    Recent accounts are right-censored, so a naive share would understate conversion in growing
    channels. The Kaplan-Meier estimate counts an account as at risk (``waiting``) only while it is
    observed. Accounts that signed up outside the payments table's date range are excluded, and a
    purchase dated before sign-up counts on day 0. Days with no first purchases or censoring have no row.
    """
    payments = read_table(spark, data_dir, "payments")
    paid_day = day_of("paid_ts")
    date_range = scalar_aggregate(
        payments,
        F.struct(F.min(paid_day).alias("first"), F.max(paid_day).alias("last")),
    )
    first_purchases = (
        payments.filter(is_purchase())
        .groupBy("account_id")
        .agg(F.min(paid_day).alias("bought_on"))
    )

    signup_day = day_of("signup_ts")
    accounts = read_table(spark, data_dir, "accounts").filter(
        signup_day.between(date_range["first"], date_range["last"])
    )
    duration_days = F.greatest(
        F.datediff(F.coalesce("bought_on", date_range["last"]), signup_day), F.lit(0)
    )
    exit_counts = (
        accounts.join(first_purchases, "account_id", "left")
        .select(
            null_to_unknown("channel").alias("channel"),
            duration_days.alias("day_index"),
            "bought_on",
        )
        .groupBy("channel", "day_index")
        .agg(F.count("*").alias("exits"), F.count("bought_on").alias("first_buyers"))
    )
    channel_window = Window.partitionBy("channel")
    risk_table = exit_counts.withColumn(
        "waiting", F.sum("exits").over(channel_window.orderBy(F.desc("day_index")))
    )
    survival_prob = F.product(1 - F.col("first_buyers") / F.col("waiting")).over(
        channel_window.orderBy("day_index")
    )
    return risk_table.select(
        "channel",
        "day_index",
        "waiting",
        "first_buyers",
        (1 - survival_prob).alias("bought_share"),
    )
