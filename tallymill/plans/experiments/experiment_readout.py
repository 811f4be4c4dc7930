"""Comparison of experiment arms with their control."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import interval_days
from tallymill.plans.experiments.arms import (
    OUTCOME_DAYS,
    compare_to_control,
    read_first_exposures,
    with_purchase_counts,
)


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each arm with its control on purchases in the 14 days after an account's first exposure.

    Accounts exposed to multiple arms of an experiment are excluded from it. ``t_stat`` is Welch's t-statistic.

    Returns one row per ``experiment`` and ``arm``, with the account count, the number that ``converted``
    (made at least one purchase), and the mean and sample variance of purchases per account.
    """
    subjects = (
        read_first_exposures(spark, data_dir)
        .filter(all_not_null("arm"))
        .withColumnRenamed("exposed_ts", "start_ts")
    )
    outcomes = with_purchase_counts(
        subjects.withColumn("end_ts", F.col("start_ts") + interval_days(OUTCOME_DAYS)),
        data_dir,
    )
    arm_stats = outcomes.groupBy("experiment", "arm").agg(
        F.count("*").alias("account_count"),
        F.count_if(F.col("purchases") > 0).alias("converted"),
        F.avg("purchases").alias("mean_outcome"),
        F.var_samp("purchases").alias("var_outcome"),
    )
    return compare_to_control(arm_stats, "mean_outcome", "var_outcome")
