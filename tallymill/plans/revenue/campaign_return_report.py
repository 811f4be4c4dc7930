"""Return on ad spend (ROAS), using last-touch attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import extract_campaign
from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import interval_days
from tallymill.functions.numbers import to_money, null_to_zero, safe_divide
from tallymill.operators.as_of import as_of_join
from tallymill.plans.inputs import read_usd_payments
from tallymill.sources.store import publish
from tallymill.sources.tables import read_table

NO_CAMPAIGN = "(none)"
ATTRIBUTION_DAYS = 7


def campaign_return_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return each campaign's revenue, cost and return on ad spend.

    A purchase is attributed to the account's last campaign touch within a seven-day lookback
    window, or to ``(none)`` if there is no such touch.

    Costs can be restated, so the latest reported cost is used for each day. Returns one row per
    ``campaign`` with revenue or cost; a ``return_ratio`` above 1 means that revenue exceeded
    cost.
    """
    purchases = read_usd_payments(spark, data_dir, "account_id").filter(
        F.col("amount") > 0
    )
    revenue = _attribute_revenue(purchases, read_table(spark, data_dir, "usage_log"))
    costs = _get_latest_costs(read_table(spark, data_dir, "campaign_spend"))
    totals = revenue.join(costs, "campaign", "full").select(
        "campaign",
        null_to_zero("payment_count").alias("payment_count"),
        to_money("revenue_usd").alias("revenue_usd"),
        to_money("cost_usd").alias("cost_usd"),
    )
    report = totals.withColumn("return_ratio", safe_divide("revenue_usd", "cost_usd"))
    return publish(report, output_dir, "campaign_returns")


def extract_campaign_touches(usage_log: DataFrame) -> DataFrame:
    """Return signed-in, timestamped visits to URLs tagged with a ``campaign``, without deduplicating."""
    tagged_events = usage_log.filter(
        F.col("url").contains("utm_campaign=") & all_not_null("account_id", "event_ts")
    )
    touches = tagged_events.select(
        "event_id", "account_id", "event_ts", extract_campaign().alias("campaign")
    )
    return touches.filter(all_not_null("campaign"))


def _attribute_revenue(purchases: DataFrame, usage_log: DataFrame) -> DataFrame:
    with_last_touch = as_of_join(
        purchases.select("account_id", "paid_ts", "payment_id", "usd"),
        extract_campaign_touches(usage_log),
        on="account_id",
        fact_order=("paid_ts", "payment_id"),
        entry_order=("event_ts", "event_id"),
    )
    is_within_lookback = F.col("event_ts") >= F.col("paid_ts") - interval_days(
        ATTRIBUTION_DAYS
    )
    attributed_campaign = F.when(is_within_lookback, F.col("campaign")).otherwise(
        NO_CAMPAIGN
    )
    return with_last_touch.groupBy(attributed_campaign.alias("campaign")).agg(
        F.count("*").alias("payment_count"), F.sum("usd").alias("revenue_usd")
    )


def _get_latest_costs(spend: DataFrame) -> DataFrame:
    """Sum each campaign's costs, using the latest non-null cost reported for each day."""
    latest_report = F.max(
        F.when(
            all_not_null("cost_usd"), F.struct("reported_ts", "spend_id", "cost_usd")
        )
    )
    campaign_spend = spend.filter(all_not_null("campaign"))
    daily_costs = campaign_spend.groupBy(
        F.lower("campaign").alias("campaign"), "spend_date"
    ).agg(latest_report.alias("latest"))
    return daily_costs.groupBy("campaign").agg(
        F.sum("latest.cost_usd").alias("cost_usd")
    )
