"""Gap-filled weekly revenue per product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null, scalar_aggregate
from tallymill.functions.dates import explode_weeks, week_of
from tallymill.functions.numbers import MONEY_TYPE, to_money, safe_divide, sums
from tallymill.plans.inputs import read_usd_payments
from tallymill.sources.scratch import checkpoint

MOVING_AVERAGE_WEEKS = 4


def weekly_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly net revenue per product, with its change, four-week moving average and running total.

    Rows span from a product's first sale to the latest week of any product; gaps are zero-filled.

    Without gap filling, ``change_usd`` and ``moving_avg_usd`` would skip weeks with no sales.
    """
    payments = read_usd_payments(spark, data_dir, "product_id").filter(
        all_not_null("product_id")
    )
    sales = checkpoint(
        payments.groupBy("product_id", week_of("paid_ts").alias("week")).agg(
            *sums("usd")
        )
    )

    # Explode each week with sales to fill the gap that follows it.
    next_sales_week = F.lead("week").over(
        Window.partitionBy("product_id").orderBy("week")
    )
    fill_until = F.coalesce(
        F.date_sub(next_sales_week, 7), scalar_aggregate(sales, F.max("week"))
    )
    weekly_revenue = sales.withColumn("until", fill_until).withColumn(
        "week_start", explode_weeks(F.col("week"), F.col("until"))
    )
    weekly_revenue = weekly_revenue.withColumn(
        "net_usd", to_money(F.when(F.col("week_start") == F.col("week"), F.col("usd")))
    )

    product_window = Window.partitionBy("product_id").orderBy("week_start")
    moving_window = product_window.rowsBetween(1 - MOVING_AVERAGE_WEEKS, 0)
    return weekly_revenue.select(
        "product_id",
        "week_start",
        "net_usd",
        (F.col("net_usd") - F.lag("net_usd").over(product_window))
        .cast(MONEY_TYPE)
        .alias("change_usd"),
        safe_divide(
            F.sum("net_usd").over(moving_window), F.count("*").over(moving_window)
        ).alias("moving_avg_usd"),
        to_money(F.sum("net_usd").over(product_window)).alias("running_usd"),
    )
