"""Daily KPI report."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import day_of
from tallymill.functions.numbers import to_money, safe_divide, sums
from tallymill.operators.distinct import count_distinct_ids
from tallymill.plans.inputs import read_usd_payments, read_valid_usage_log
from tallymill.sources.store import publish
from tallymill.sources.tables import read_table


def daily_kpi_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return daily events, active accounts, sign-ups, buyers and net revenue.

    All four inputs are validated against their schemas before anything is written, and the new report
    atomically replaces the previous one.

    Returns one row per ``report_day`` with any activity. ``net_usd`` is net of refunds, and
    ``usd_per_active`` divides it by the day's ``active_accounts``.
    """
    usage_log = read_valid_usage_log(spark, data_dir).withColumn(
        "report_day", day_of("event_ts")
    )
    accounts = read_table(spark, data_dir, "accounts")
    payments = read_usd_payments(spark, data_dir, "account_id")

    buyer_id = F.when(F.col("amount") > 0, F.col("account_id"))
    daily_aggregates = [
        count_distinct_ids(
            usage_log,
            ["report_day"],
            event_count="event_id",
            active_accounts="account_id",
        ),
        accounts.groupBy(day_of("signup_ts").alias("report_day")).agg(
            F.count("*").alias("signups")
        ),
        payments.groupBy(day_of("paid_ts").alias("report_day")).agg(
            F.count_distinct(buyer_id).alias("buyers"), F.sum("usd").alias("usd")
        ),
    ]
    report = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            daily_aggregates,
        )
        .groupBy("report_day")
        .agg(
            *sums("event_count", "active_accounts", "signups", "buyers"),
            to_money(F.sum("usd")).alias("net_usd")
        )
        .withColumn("usd_per_active", safe_divide("net_usd", "active_accounts"))
    )
    return publish(report, output_dir, "daily_kpis")
