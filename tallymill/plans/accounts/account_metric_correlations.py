"""Correlations between account activity metrics."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import is_event
from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import day_of
from tallymill.functions.numbers import safe_divide, sum_if
from tallymill.operators.ranks import with_rank_counts
from tallymill.plans.inputs import partial_event_counts, is_purchase
from tallymill.sources.scratch import stage
from tallymill.sources.tables import read_table

METRIC_COLUMNS = ["active_days", "errors", "events", "purchases", "searches"]


def account_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of per-account events, active days, searches, errors and purchases.

    A single outlier account can dominate the Pearson coefficient, so the more robust Spearman rank
    coefficient is also reported, using average ranks for ties.

    Returns one row per metric pair, computed over the whole accounts table, including inactive
    accounts. A coefficient is null if either metric is constant.
    """
    ranked = with_rank_counts(stage(_account_metrics(spark, data_dir)), METRIC_COLUMNS)
    ranked = ranked.withColumns(
        {
            f"{name}_rank": F.col(f"{name}_below") + (F.col(f"{name}_tied") + 1) / 2
            for name in METRIC_COLUMNS
        }
    )
    pairs = [
        F.struct(
            F.lit(a).alias("metric_a"),
            F.lit(b).alias("metric_b"),
            F.count("*").alias("account_count"),
            _safe_corr(a, b).alias("pearson"),
            _safe_corr(f"{a}_rank", f"{b}_rank").alias("spearman"),
        )
        for a, b in combinations(METRIC_COLUMNS, 2)
    ]
    return ranked.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def _safe_corr(x: str, y: str) -> Column:
    """Like ``corr``, but return null instead of raising when either column is constant."""
    return safe_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def _account_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    event_counts = partial_event_counts(
        read_table(spark, data_dir, "usage_log").filter(all_not_null("account_id")),
        "account_id",
        day_of("received_ts").alias("day"),
        is_event("search").alias("is_search"),
        is_event("error").alias("is_error"),
    )
    usage = event_counts.groupBy("account_id").agg(
        F.sum("events").alias("events"),
        F.count_distinct("day").alias("active_days"),
        sum_if("is_search", "events").alias("searches"),
        sum_if("is_error", "events").alias("errors"),
    )
    payments = read_table(spark, data_dir, "payments").filter(is_purchase())
    purchases = payments.groupBy("account_id").agg(
        F.count_distinct("payment_id").alias("purchases")
    )
    accounts = read_table(spark, data_dir, "accounts")
    return (
        accounts.join(usage, "account_id", "left")
        .join(purchases, "account_id", "left")
        .select(*METRIC_COLUMNS)
        .fillna(0)
    )
