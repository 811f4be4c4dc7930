"""Peak concurrent devices per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import (
    day_of,
    explode_days,
    start_of_day,
    interval_minutes,
)
from tallymill.functions.numbers import sums
from tallymill.operators.ordered import scan_in_order, sum_before
from tallymill.operators.sessions import zero_length_span, sessionize
from tallymill.plans.inputs import read_valid_usage_log

ONLINE_MINUTES = 5


def peak_online_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's peak number of concurrent devices and when it was first reached.

    A device counts as online for five minutes after each event (end exclusive). The count is exact.

    Returns one row per ``report_day`` with a device online, including sessions carried over from the
    previous day. ``peak_devices`` is the peak load for capacity planning.
    """
    events = read_valid_usage_log(spark, data_dir, "device_id").select(
        "device_id", *zero_length_span("event_ts")
    )
    sessions = sessionize(events, "device_id", ONLINE_MINUTES)
    sessions = sessions.withColumn(
        "end_ts", F.col("end_ts") + interval_minutes(ONLINE_MINUTES)
    )

    # Split sessions at midnight so each day can be aggregated independently.
    day = F.col("report_day")
    daily_intervals = sessions.withColumn(
        "report_day", explode_days(day_of("start_ts"), day_of("end_ts"))
    ).select(
        day,
        F.greatest("start_ts", start_of_day(day)).alias("comes"),
        F.least("end_ts", start_of_day(F.date_add(day, 1))).alias("goes"),
    )
    boundary_deltas = F.stack(F.lit(2), "comes", F.lit(1), "goes", F.lit(-1)).alias(
        "time", "change"
    )
    deltas = daily_intervals.filter(F.col("comes") < F.col("goes")).select(
        day, boundary_deltas
    )
    net_deltas = deltas.groupBy(day, "time").agg(*sums("change"))

    running_totals = scan_in_order(
        net_deltas, ["report_day"], ["time"], before=sum_before("change")
    )
    online_count = (F.col("before") + F.col("change")).alias("online")
    first_reached = running_totals.groupBy(day, online_count).agg(
        F.min("time").alias("time")
    )
    return first_reached.groupBy(day).agg(
        F.max("online").alias("peak_devices"),
        F.max_by("time", "online").alias("peak_ts"),
    )
