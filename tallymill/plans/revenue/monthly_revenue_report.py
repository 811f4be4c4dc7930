"""Monthly revenue by country, exported as CSV."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.cleaning import country_or_unknown
from tallymill.functions.dates import month_of, previous_month_window
from tallymill.functions.numbers import to_money, safe_divide, sum_if, sums
from tallymill.plans.inputs import read_settled_payments
from tallymill.sources.exports import export_csv
from tallymill.sources.tables import read_table


def monthly_revenue_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export gross, refunded and net USD by month and payer country, with share and growth.

    The CSV files have headers and are partitioned by month under ``monthly_revenue``, which any
    tool can read as one dataset; a rerun overwrites them. The result is read back from those
    files. Payments without an amount or an exchange rate are counted as ``unpriced``.

    ``month_share`` is the country's share of the month's ``net_usd``. ``growth`` is relative to the
    previous calendar month, and is null if the country had no net revenue in that month.
    """
    usd, net_usd = F.col("usd"), F.col("net_usd")
    # Pre-aggregate to one row per account and month so high-volume accounts do not skew the join.
    by_account = (
        read_settled_payments(spark, data_dir, "account_id")
        .groupBy("account_id", month_of("paid_ts").alias("month_start"))
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(usd.isNull()).alias("unpriced"),
            sum_if(usd > 0, usd).alias("gross"),
            sum_if(usd < 0, usd).alias("refunds"),
        )
    )
    totals = (
        by_account.join(read_table(spark, data_dir, "accounts"), "account_id", "left")
        .groupBy("month_start", country_or_unknown().alias("country"))
        .agg(
            *sums("payment_count", "unpriced"),
            to_money(F.sum("gross")).alias("gross_usd"),
            to_money(F.sum("refunds")).alias("refund_usd"),
        )
        .withColumn("net_usd", to_money(F.col("gross_usd") + F.col("refund_usd")))
    )
    month_total = F.sum(net_usd).over(Window.partitionBy("month_start"))
    previous_usd = F.sum(net_usd).over(previous_month_window("country", "month_start"))
    report = totals.withColumns(
        {
            "month_share": safe_divide(net_usd, month_total),
            "growth": safe_divide(net_usd - previous_usd, F.abs(previous_usd)),
        }
    )
    return export_csv(report, output_dir, "monthly_revenue", partition_by="month_start")
