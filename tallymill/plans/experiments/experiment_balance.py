"""Sample ratio mismatch (SRM) check for experiments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.numbers import null_to_zero, sum_if
from tallymill.plans.experiments.arms import read_first_exposures

# Under equal allocation, the z-score exceeds this threshold with probability 0.001.
IMBALANCE_Z_THRESHOLD = 3.09


def experiment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each experiment with a chi-square test for equal allocation of accounts to arms.

    A significant imbalance indicates an assignment or logging bug, which biases every comparison
    between arms. ``mixed_accounts`` were exposed to multiple arms and are excluded from the arm sizes.
    """
    arm_sizes = (
        read_first_exposures(spark, data_dir).groupBy("experiment", "arm").count()
    )
    arm_size = F.when(all_not_null("arm"), F.col("count"))
    arm_count = F.count(arm_size)
    account_count = F.sum(arm_size)
    # Use exact decimal arithmetic to avoid catastrophic cancellation between large floats.
    size_decimal = arm_size.cast("decimal(12,0)")
    total_decimal = account_count.cast("decimal(12,0)")
    chi_square = (
        arm_count * F.sum(size_decimal * size_decimal) - total_decimal * total_decimal
    ).cast("double") / account_count
    balance = arm_sizes.groupBy("experiment").agg(
        arm_count.alias("arms"),
        null_to_zero(account_count).alias("account_count"),
        sum_if(F.col("arm").isNull(), "count").alias("mixed_accounts"),
        F.min(arm_size).alias("smallest_arm"),
        F.max(arm_size).alias("largest_arm"),
        F.when(arm_count > 1, chi_square).alias("chi_square"),
    )
    is_imbalanced = (
        _chi_square_to_z_score(F.col("chi_square"), F.col("arms") - 1)
        > IMBALANCE_Z_THRESHOLD
    )
    return balance.withColumn(
        "suspect", F.when(F.col("arms") > 1, is_imbalanced).otherwise(False)
    )


def _chi_square_to_z_score(chi_square: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-square statistic to an approximate z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(chi_square / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
