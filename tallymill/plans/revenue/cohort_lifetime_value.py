"""Cumulative revenue per account, by sign-up month and channel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.cleaning import null_to_unknown
from tallymill.functions.columns import scalar_aggregate
from tallymill.functions.dates import month_index, month_of
from tallymill.functions.numbers import explode_range, to_money, safe_divide, sums
from tallymill.plans.inputs import read_usd_payments
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import read_table

COHORT_KEYS = ["cohort_month", "channel"]


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime value by sign-up month and channel over the range of months with payments.

    ``usd_per_account`` is cumulative revenue divided by cohort size, including non-paying accounts.

    It can be compared with the channel's customer acquisition cost. Returns one row per ``cohort_month``,
    ``channel`` and ``month_index`` (months since sign-up); months without revenue are zero-filled.
    """
    cohort_accounts = read_table(spark, data_dir, "accounts").select(
        "account_id",
        month_of("signup_ts").alias("cohort_month"),
        null_to_unknown("channel").alias("channel"),
    )
    payments = read_usd_payments(spark, data_dir, "account_id")
    by_account = payments.groupBy(
        "account_id", month_index("paid_ts").alias("month")
    ).agg(*sums("usd"))
    revenue = checkpoint(
        by_account.join(cohort_accounts, "account_id")
        .groupBy(*COHORT_KEYS, "month")
        .agg(*sums("usd"))
    )

    signup_month = month_index("cohort_month")
    first_month = scalar_aggregate(revenue, F.min("month"))
    last_month = scalar_aggregate(revenue, F.max("month"))
    cohorts = cohort_accounts.groupBy(*COHORT_KEYS).agg(
        F.count("*").alias("cohort_size")
    )
    month_spine = cohorts.withColumn(
        "month", explode_range(F.greatest(signup_month, first_month), last_month)
    )
    running_usd = F.sum(to_money("usd")).over(
        Window.partitionBy(*COHORT_KEYS).orderBy("month")
    )
    return month_spine.join(revenue, [*COHORT_KEYS, "month"], "left").select(
        *COHORT_KEYS,
        (F.col("month") - signup_month).alias("month_index"),
        "cohort_size",
        to_money("usd").alias("net_usd"),
        safe_divide(running_usd, "cohort_size").alias("usd_per_account"),
    )
