"""Recency, frequency and monetary (RFM) scores for buyers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import day_of
from tallymill.functions.numbers import to_money
from tallymill.operators.ranks import with_rank_counts
from tallymill.plans.inputs import read_usd_account_purchases
from tallymill.sources.scratch import stage

MAX_SCORE = 5


def account_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value.

    A score is the account's quintile, based on the number of buyers ranked strictly below it, so
    equal values always get equal scores.

    Returns one row per buyer, for segmentation and targeting. ``recency_days`` is relative to the latest
    purchase across all accounts; ``payment_count`` and ``spent_usd`` exclude refunds.
    """
    purchases = read_usd_account_purchases(spark, data_dir)
    buyers = stage(
        purchases.groupBy("account_id").agg(
            F.unix_date(day_of(F.max("paid_ts"))).alias("last_day"),
            F.count("*").alias("payment_count"),
            to_money(F.sum("usd")).alias("spent_usd"),
        )
    )
    buyer_count, latest_day = buyers.agg(F.count("*"), F.max("last_day")).first()

    def quintile_score(column: str) -> Column:
        return 1 + F.floor(MAX_SCORE * F.col(f"{column}_below") / buyer_count).cast(
            "int"
        )

    return with_rank_counts(buyers, ["last_day", "payment_count", "spent_usd"]).select(
        "account_id",
        (F.lit(latest_day) - F.col("last_day")).alias("recency_days"),
        "payment_count",
        "spent_usd",
        quintile_score("last_day").alias("recency_score"),
        quintile_score("payment_count").alias("frequency_score"),
        quintile_score("spent_usd").alias("money_score"),
    )
