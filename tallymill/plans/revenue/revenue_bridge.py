"""Month-over-month revenue bridge by change in account spend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import scalar_aggregate
from tallymill.functions.dates import month_of
from tallymill.functions.numbers import to_money, safe_divide, sum_if, sums
from tallymill.plans.inputs import read_usd_account_purchases
from tallymill.sources.scratch import checkpoint

BRIDGE_COLUMNS = [
    "previous_usd",
    "new_usd",
    "returned_usd",
    "grown_usd",
    "shrunk_usd",
    "lost_usd",
    "current_usd",
]


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's revenue change into new, reactivation, expansion, contraction and churn.

    ``previous_usd`` and the five movements sum to ``current_usd``; ``shrunk_usd`` and ``lost_usd`` are
    negative. ``net_retention`` is the ratio of current to previous spend for the previous month's buyers.
    Guests and refunds are excluded. A month has a row if it or the previous month had purchases.
    """
    purchases = read_usd_account_purchases(spark, data_dir)
    spend = purchases.groupBy(
        "account_id", month_of("paid_ts").alias("month_start")
    ).agg(*sums("usd"))

    usd = F.col("usd")
    previous_spend = F.col("before")
    account_window = Window.partitionBy("account_id").orderBy("month_start")
    last_purchase_month = F.lag("month_start").over(account_window)
    previous_spend_expr = F.when(
        F.add_months(last_purchase_month, 1) == F.col("month_start"),
        F.lag(usd).over(account_window),
    )
    monthly_totals = checkpoint(
        spend.withColumns(
            {"is_new": last_purchase_month.isNull(), "before": previous_spend_expr}
        )
        .groupBy("month_start")
        .agg(
            sum_if("is_new", usd).alias("new_usd"),
            sum_if(~F.col("is_new") & previous_spend.isNull(), usd).alias(
                "returned_usd"
            ),
            sum_if(usd > previous_spend, usd - previous_spend).alias("grown_usd"),
            sum_if(usd < previous_spend, usd - previous_spend).alias("shrunk_usd"),
            F.sum(previous_spend).alias("renewed_usd"),
            F.sum(usd).alias("current_usd"),
        )
    )
    previous_totals = monthly_totals.select(
        F.add_months("month_start", 1), "current_usd"
    ).toDF("month_start", "previous_usd")
    with_previous = monthly_totals.join(previous_totals, "month_start", "full")
    bridge = (
        with_previous.filter(
            F.col("month_start")
            <= scalar_aggregate(monthly_totals, F.max("month_start"))
        )
        .withColumn("lost_usd", to_money("renewed_usd") - to_money("previous_usd"))
        .select(
            "month_start",
            *(to_money(column).alias(column) for column in BRIDGE_COLUMNS)
        )
    )
    retained_usd = F.col("current_usd") - F.col("new_usd") - F.col("returned_usd")
    return bridge.withColumn("net_retention", safe_divide(retained_usd, "previous_usd"))
