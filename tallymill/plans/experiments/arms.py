"""Shared helpers for experiment arm assignment and comparison with the control arm."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.numbers import safe_divide
from tallymill.operators.ranges import count_points_in_ranges
from tallymill.plans.inputs import read_account_purchases
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import read_table

CONTROL_ARM = "control"
OUTCOME_DAYS = 14


def read_first_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``exposed_ts`` and the ``arm`` (null if multiple) per experiment and account."""
    unique_arm = F.when(F.min("arm") == F.max("arm"), F.min("arm")).alias("arm")
    exposures = read_table(spark, data_dir, "exposures").filter(
        all_not_null("account_id", "arm")
    )
    return exposures.groupBy("account_id", "experiment").agg(
        unique_arm, F.min("exposed_ts").alias("exposed_ts")
    )


def with_purchase_counts(periods: DataFrame, data_dir: str) -> DataFrame:
    """Add the number of ``purchases`` that each row's account made from ``start_ts`` until ``end_ts``."""
    purchases = read_account_purchases(periods.sparkSession, data_dir)
    return count_points_in_ranges(
        periods, purchases, "account_id", "paid_ts", "purchases"
    )


def compare_to_control(
    arm_stats: DataFrame, mean_col: str, variance_col: str
) -> DataFrame:
    """Add ``mean_diff`` and Welch's ``t_stat``; both are null for the control arm or if there is no control."""
    arm_stats = checkpoint(arm_stats)
    variance_of_mean = F.col(variance_col) / F.col("account_count")
    controls = arm_stats.filter(F.col("arm") == CONTROL_ARM).select(
        "experiment",
        F.col(mean_col).alias("control_mean"),
        variance_of_mean.alias("control_squared_error"),
    )
    mean_diff = F.when(
        F.col("arm") != CONTROL_ARM, F.col(mean_col) - F.col("control_mean")
    )
    t_stat = safe_divide(
        mean_diff, F.sqrt(variance_of_mean + F.col("control_squared_error"))
    )
    with_control = arm_stats.join(controls, "experiment", "left")
    return with_control.select(
        *arm_stats.columns, mean_diff.alias("mean_diff"), t_stat.alias("t_stat")
    )
