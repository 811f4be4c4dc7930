"""Experiment results with CUPED variance reduction based on pre-exposure purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import interval_days
from tallymill.functions.numbers import null_to_zero, safe_divide, sum_if
from tallymill.plans.experiments.arms import (
    OUTCOME_DAYS,
    compare_to_control,
    read_first_exposures,
    with_purchase_counts,
)
from tallymill.sources.scratch import checkpoint

# Residual variance below this fraction of an arm's variance is rounding error and is treated as zero.
MIN_VARIANCE_RATIO = 1e-9


def experiment_adjusted_lift(
    spark: SparkSession, data_dir: str, baseline_days: int = 28
) -> DataFrame:
    """Compare arms on post-exposure purchases, using pre-exposure purchases as a covariate (CUPED).

    Much of the variance between accounts predates the experiment. Removing the part explained by
    the ``baseline_days`` before exposure reduces the standard error without biasing the effect estimate
    (Deng et al., "Improving the Sensitivity of Online Controlled Experiments", WSDM 2013).
    ``slope`` is a pooled within-arm estimate, so the treatment effect does not bias it.
    """
    arm_stats = checkpoint(
        _count_pre_post_purchases(spark, data_dir, baseline_days)
        .groupBy("experiment", "arm")
        .agg(
            F.count("*").alias("account_count"),
            *(F.avg(period).alias(f"mean_{period}") for period in ("before", "after")),
            *(
                F.var_samp(period).alias(f"var_{period}")
                for period in ("before", "after")
            ),
            F.covar_samp("before", "after").alias("covariance"),
        )
    )
    n = F.col("account_count")
    slope = F.col("slope")
    var_after = F.col("var_after")
    pooled_stats = arm_stats.groupBy("experiment").agg(
        null_to_zero(
            safe_divide(
                F.sum((n - 1) * F.col("covariance")),
                F.sum((n - 1) * F.col("var_before")),
            )
        ).alias("slope"),
        (F.sum(n * F.col("mean_before")) / F.sum(n)).alias("usual_before"),
    )
    residual_var = (
        var_after
        - 2 * slope * F.col("covariance")
        + slope * slope * F.col("var_before")
    )
    adjusted_stats = arm_stats.join(pooled_stats, "experiment").select(
        "experiment",
        "arm",
        "account_count",
        "mean_before",
        "mean_after",
        "slope",
        (
            F.col("mean_after") - slope * (F.col("mean_before") - F.col("usual_before"))
        ).alias("adjusted_mean"),
        F.when(residual_var < MIN_VARIANCE_RATIO * var_after, 0.0)
        .otherwise(residual_var)
        .alias("adjusted_variance"),
    )
    return compare_to_control(adjusted_stats, "adjusted_mean", "adjusted_variance")


def _count_pre_post_purchases(
    spark: SparkSession, data_dir: str, baseline_days: int
) -> DataFrame:
    exposed_ts = F.col("exposed_ts")
    is_after = F.col("is_after")
    pre_period = F.lit(False), exposed_ts - interval_days(baseline_days), exposed_ts
    post_period = F.lit(True), exposed_ts, exposed_ts + interval_days(OUTCOME_DAYS)
    subject_keys = ["account_id", "experiment", "arm"]
    subjects = read_first_exposures(spark, data_dir).filter(all_not_null("arm"))
    periods = subjects.select(
        *subject_keys,
        F.stack(F.lit(2), *pre_period, *post_period).alias(
            "is_after", "start_ts", "end_ts"
        ),
    )
    return (
        with_purchase_counts(periods, data_dir)
        .groupBy(*subject_keys)
        .agg(
            sum_if(~is_after, "purchases").alias("before"),
            sum_if(is_after, "purchases").alias("after"),
        )
    )
