"""Activity by weekday and hour in each account's local time zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import safe_divide
from tallymill.operators.distinct import count_distinct_ids
from tallymill.operators.lookup import lookup_join
from tallymill.plans.inputs import read_valid_usage_log
from tallymill.sources.tables import read_table


def usage_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signed-in events and accounts per time zone, local weekday (1 is Monday) and local hour.

    Unknown accounts and those without a valid IANA zone such as ``Europe/Berlin`` default to UTC.

    Daylight saving time is applied as of each event. ``zone_share`` is the row's fraction of its time
    zone's events, which helps schedule messages and maintenance windows.
    """
    accounts = read_table(spark, data_dir, "accounts").select("account_id", "time_zone")
    account_zones = accounts.join(
        F.broadcast(_get_iana_zones(spark)), "time_zone", "left_semi"
    )
    usage_log = read_valid_usage_log(spark, data_dir, "account_id").select(
        "event_id", "account_id", "event_ts"
    )
    localized_events = (
        lookup_join(usage_log, account_zones, "account_id")
        .fillna({"time_zone": "UTC"})
        .withColumn(
            "local_ts", F.convert_timezone(F.lit("UTC"), F.col("time_zone"), "event_ts")
        )
        .withColumns(
            {
                "local_weekday": F.weekday("local_ts") + 1,
                "local_hour": F.hour("local_ts"),
            }
        )
    )
    group_keys = ["time_zone", "local_weekday", "local_hour"]
    counts = count_distinct_ids(
        localized_events,
        group_keys,
        event_count="event_id",
        active_accounts="account_id",
    )
    zone_total = F.sum("event_count").over(Window.partitionBy("time_zone"))
    return counts.withColumn("zone_share", safe_divide("event_count", zone_total))


def _get_iana_zones(spark: SparkSession) -> DataFrame:
    """Return the few hundred ``Area/Location`` time zone IDs supported by Spark's JVM."""
    java = spark.sparkContext._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())
    zones = spark.range(1, numPartitions=1).select(
        F.explode(F.split(F.lit(zone_ids), ",")).alias("time_zone")
    )
    return zones.filter(
        F.col("time_zone").contains("/") & ~F.col("time_zone").startswith("SystemV/")
    )
