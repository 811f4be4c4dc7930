"""Previously paying accounts with no recent activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import scalar_aggregate
from tallymill.functions.dates import interval_days
from tallymill.plans.inputs import is_effective_change, is_purchase
from tallymill.sources.tables import read_table


def lapsed_payers(
    spark: SparkSession, data_dir: str, quiet_days: int = 30
) -> DataFrame:
    """Return open accounts with at least one purchase but no events in the log's last ``quiet_days`` days.

    These are candidates for win-back campaigns. Returns one row per account, with its purchase count,
    ``last_paid_ts`` and ``last_seen_ts``, which is null if the account has no events.
    """
    log = read_table(spark, data_dir, "usage_log")
    purchases = read_table(spark, data_dir, "payments").filter(is_purchase())
    changes = read_table(spark, data_dir, "account_changes").filter(
        is_effective_change()
    )

    payers = purchases.groupBy("account_id").agg(
        F.count_distinct("payment_id").alias("payment_count"),
        F.max("paid_ts").alias("last_paid_ts"),
    )
    last_seen = log.groupBy("account_id").agg(
        F.max("received_ts").alias("last_seen_ts")
    )
    latest_is_delete = F.max_by(
        F.col("op") == "delete", F.struct("changed_ts", "change_id")
    )
    closed_accounts = (
        changes.groupBy("account_id")
        .agg(latest_is_delete.alias("closed"))
        .filter("closed")
    )

    inactivity_cutoff = scalar_aggregate(
        log, F.max("received_ts") - interval_days(quiet_days)
    )
    return (
        payers.join(
            read_table(spark, data_dir, "accounts").select("account_id"), "account_id"
        )
        .join(last_seen, "account_id", "left")
        .filter(
            F.col("last_seen_ts").isNull()
            | (F.col("last_seen_ts") <= inactivity_cutoff)
        )
        .join(closed_accounts, "account_id", "left")
        .filter(F.col("closed").isNull())
        .drop("closed")
    )
