"""Error rates with each feature flag on and off."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import is_event
from tallymill.functions.columns import all_not_null, scalar_aggregate
from tallymill.functions.numbers import safe_divide, sum_if
from tallymill.operators.distinct import count_distinct_ids
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import read_table


def feature_flag_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error rate of events with each feature flag on and off.

    Events with null ``flags`` are excluded; an empty array means all flags are off.

    Returns one row per ``flag_name``, without normalizing names. A ``risk_ratio`` of 2 means errors are
    twice as likely with the flag on; it is null if there are no errors with the flag off.
    """
    usage_log = read_table(spark, data_dir, "usage_log").filter(all_not_null("flags"))
    # Append a null sentinel flag to every event to compute the overall totals in the same pass.
    flag_name = F.explode(F.array_append("flags", F.lit(None).cast("string")))
    flag_events = usage_log.withColumn("is_error", is_event("error")).withColumn(
        "flag_name", flag_name
    )
    flag_counts = checkpoint(
        count_distinct_ids(flag_events, ["flag_name", "is_error"], events="event_id")
        .groupBy("flag_name")
        .agg(
            F.sum("events").alias("events_on"),
            sum_if("is_error", "events").alias("errors_on"),
        )
    )
    totals = scalar_aggregate(
        flag_counts.filter(F.col("flag_name").isNull()),
        F.first(F.struct("events_on", "errors_on")),
    )
    off_counts = {
        f"{name}_off": totals[f"{name}_on"] - F.col(f"{name}_on")
        for name in ("events", "errors")
    }
    risk_ratio = safe_divide(
        safe_divide("errors_on", "events_on"), safe_divide("errors_off", "events_off")
    )
    return (
        flag_counts.filter(all_not_null("flag_name"))
        .withColumns(off_counts)
        .withColumn("risk_ratio", risk_ratio)
    )
