"""Identity resolution for devices and accounts linked by sign-ins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.numbers import null_to_zero
from tallymill.operators.components import connected_components
from tallymill.operators.lookup import lookup_join
from tallymill.sources.scratch import stage
from tallymill.sources.tables import read_table


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to its connected component in the device-account sign-in graph.

    A group's id is its minimum account id. A device with no sign-ins is a singleton with a null group id.

    This lets reports count a person or household once. Returns one row per ``device_id``, with its
    ``group_id`` and the ``group_accounts`` and ``group_devices`` counts.
    """
    log = read_table(spark, data_dir, "usage_log").filter(all_not_null("device_id"))
    sign_ins = stage(log.select("device_id", "account_id").distinct())
    # Represent each device by its minimum account id, so only shared devices add edges to the graph.
    min_account_id = F.min("account_id").alias("node")
    is_shared = (F.count("account_id") > 1).alias("shared")
    devices = stage(sign_ins.groupBy("device_id").agg(min_account_id, is_shared))
    edges = lookup_join(
        sign_ins, devices.filter("shared").drop("shared"), "device_id", "inner"
    )
    linked_accounts = connected_components(edges, "account_id", "node")

    group_id = F.coalesce("component", "node").alias("group_id")
    device_groups = stage(
        lookup_join(devices, linked_accounts, "node").select("device_id", group_id)
    )
    device_counts = (
        device_groups.filter(all_not_null("group_id"))
        .groupBy("group_id")
        .agg(F.count("*").alias("group_devices"))
    )
    non_root_counts = linked_accounts.groupBy(
        F.col("component").alias("group_id")
    ).count()
    group_sizes = device_counts.join(non_root_counts, "group_id", "left").select(
        "group_id", (1 + null_to_zero("count")).alias("group_accounts"), "group_devices"
    )
    stitched = lookup_join(device_groups, stage(group_sizes), "group_id").fillna(
        {"group_accounts": 0, "group_devices": 1}
    )
    return stitched.select("device_id", "group_id", "group_accounts", "group_devices")
