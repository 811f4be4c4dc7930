"""Recovery rates for failed payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import interval_days, interval_to_seconds, week_of
from tallymill.functions.numbers import to_money, safe_divide, sum_if
from tallymill.operators.as_of import as_of_join
from tallymill.plans.inputs import is_purchase
from tallymill.sources.tables import read_table

RECOVERY_DAYS = 3


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed charges and those recovered within 3 days, per week and currency.

    A failure is recovered by the account's next purchase of the same product; one purchase may
    recover several attempts. ``unrecovered_amount`` is in the original currency. Guests are excluded
    because their attempts cannot be linked.
    """
    join_keys = ["account_id", "product_id"]
    is_failure = (
        (F.col("status") == "failed") & (F.col("amount") > 0) & all_not_null(*join_keys)
    )
    payments = read_table(spark, data_dir, "payments")
    with_next_purchase = as_of_join(
        payments.filter(is_failure).select(
            *join_keys, "payment_id", "paid_ts", "amount", "currency"
        ),
        payments.filter(is_purchase())
        .select(*join_keys, "payment_id", "paid_ts")
        .toDF(*join_keys, "retry_id", "retry_ts"),
        on=join_keys,
        fact_order=("paid_ts", "payment_id"),
        entry_order=("retry_ts", "retry_id"),
        forward=True,
    )
    retry_delay = F.col("retry_ts") - F.col("paid_ts")
    recovery_seconds = interval_to_seconds(
        F.when(retry_delay <= interval_days(RECOVERY_DAYS), retry_delay)
    )
    return with_next_purchase.groupBy(
        week_of("paid_ts").alias("week_start"), "currency"
    ).agg(
        F.count("*").alias("failures"),
        F.count(recovery_seconds).alias("recovered"),
        safe_divide(F.count(recovery_seconds), F.count("*")).alias("recovery_rate"),
        F.avg(recovery_seconds).alias("mean_recovery_seconds"),
        to_money(sum_if(recovery_seconds.isNull(), "amount")).alias(
            "unrecovered_amount"
        ),
    )
