"""Usage cube over month, country and platform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import normalized_country_code
from tallymill.functions.dates import month_of
from tallymill.functions.numbers import sums
from tallymill.operators.distinct import count_distinct_ids
from tallymill.plans.inputs import read_valid_usage_log

# The bit each dimension sets in ``total_level`` when it is rolled up.
DIMENSION_BITS = {"month_start": 4, "country": 2, "platform": 1}
VISITOR_KEYS = ["account_id", "device_id"]


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and exact distinct accounts and devices for all grouping sets of month, country and platform.

    ``total_level`` is a bitmask of the rolled-up dimensions (month 4, country 2, platform 1), which
    distinguishes subtotals from null values.

    ``cube`` with two distinct counts would shuffle sixteen copies of every visitor. Instead, the few
    distinct rows per account and device are co-located first, then expanded within each partition.
    """
    # Project the nested field separately; combined with the cleaning step, Spark would read all of ``client``.
    usage_log = read_valid_usage_log(spark, data_dir).withColumn(
        "platform", F.col("client.platform")
    )
    usage_log = usage_log.withColumns(
        {"month_start": month_of("event_ts"), "country": normalized_country_code()}
    )
    event_counts = count_distinct_ids(
        usage_log, list(DIMENSION_BITS), event_count="event_id"
    )
    account_or_device = F.stack(
        F.lit(2), "account_id", F.lit(None), F.lit(None), "device_id"
    ).alias(*VISITOR_KEYS)
    visitors = (
        usage_log.select(*DIMENSION_BITS, account_or_device)
        .distinct()
        .repartition(*VISITOR_KEYS)
    )
    return (
        _expand_grouping_sets(event_counts)
        .unionByName(
            _expand_grouping_sets(visitors).distinct(), allowMissingColumns=True
        )
        .groupBy("total_level", *DIMENSION_BITS)
        .agg(
            *sums("event_count"),
            F.count("account_id").alias("active_accounts"),
            F.count("device_id").alias("devices"),
        )
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    expanded = df.withColumn(
        "total_level", F.explode(F.lit(list(range(2 ** len(DIMENSION_BITS)))))
    )
    return expanded.withColumns(
        {
            name: F.when(F.col("total_level").bitwiseAND(bit) == 0, F.col(name))
            for name, bit in DIMENSION_BITS.items()
        }
    )
