"""Exchange rate impact on month-over-month revenue change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import month_of, previous_month_window
from tallymill.functions.numbers import to_money, safe_divide
from tallymill.plans.inputs import read_usd_payments


def currency_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each currency's monthly change in USD revenue into sales and exchange rate effects.

    Returns one row per ``month_start`` and ``currency`` with purchases. ``mean_rate`` is the effective
    exchange rate. ``sales_effect`` values the change in ``local_amount`` at the previous month's rate
    and ``rate_effect`` is the remainder; both are null if the previous calendar month had no purchases.
    """
    purchases = read_usd_payments(spark, data_dir).filter(F.col("amount") > 0)
    monthly_totals = (
        purchases.groupBy(month_of("paid_ts").alias("month_start"), "currency")
        .agg(
            to_money(F.sum("amount")).alias("local_amount"),
            to_money(F.sum("usd")).alias("gross_usd"),
        )
        .withColumn("mean_rate", safe_divide("gross_usd", "local_amount"))
    )
    previous_month = previous_month_window("currency", "month_start")
    amount = F.col("local_amount")
    rate = F.col("mean_rate")
    previous_amount, previous_rate = (
        F.max(column).over(previous_month) for column in (amount, rate)
    )
    return monthly_totals.withColumns(
        {
            "sales_effect": (amount - previous_amount) * previous_rate,
            "rate_effect": amount * (rate - previous_rate),
        }
    )
