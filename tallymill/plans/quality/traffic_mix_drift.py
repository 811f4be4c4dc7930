"""Distribution drift in the usage log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import cleaning
from tallymill.functions.dates import week_of
from tallymill.functions.numbers import sums
from tallymill.operators.distinct import count_distinct_ids
from tallymill.operators.lookup import lookup_join
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import read_table

DISTRIBUTION_KEYS = ["week_start", "column_name"]


def traffic_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the country, platform, app version and event name distributions.

    A broken tracker or a renamed event shifts a distribution long before it affects totals.
    ``moved_share`` is the total variation distance: the minimum share of events that would have to
    change value to restore the previous week's distribution. ``top_value`` has the largest absolute
    change in share. Weeks are based on arrival time, and are omitted if the previous week has no data.
    """
    monitored_columns = {
        "country": cleaning.country_or_unknown(),
        "platform": cleaning.platform_or_unknown(),
        "app_version": cleaning.null_to_unknown("client.app_version"),
        "event_name": cleaning.event_name(),
    }
    usage_log = read_table(spark, data_dir, "usage_log").withColumns(
        monitored_columns | {"week_start": week_of("received_ts")}
    )
    unpivoted = usage_log.unpivot(
        ["event_id", "week_start"], list(monitored_columns), "column_name", "value"
    )
    counts = checkpoint(
        count_distinct_ids(unpivoted, [*DISTRIBUTION_KEYS, "value"], events="event_id")
    )
    totals = counts.groupBy(*DISTRIBUTION_KEYS).agg(F.sum("events").alias("total"))
    shares = lookup_join(counts, totals, DISTRIBUTION_KEYS).select(
        *DISTRIBUTION_KEYS, "value", (F.col("events") / F.col("total")).alias("shift")
    )

    # Add each share to its own week and subtract it from the next, so values that disappear are included.
    negated_previous_shares = shares.withColumns(
        {"week_start": F.date_add("week_start", 7), "shift": -F.col("shift")}
    )
    shift = F.col("shift")
    shifts = (
        shares.union(negated_previous_shares)
        .groupBy(*DISTRIBUTION_KEYS, "value")
        .agg(
            *sums("shift"),
            F.bool_or(shift > 0).alias("is_seen"),
            F.bool_or(shift < 0).alias("was_seen")
        )
    )
    # Round so that shifts differing only by floating-point error tie; ties go to the smallest value.
    largest_shift = F.min(F.struct(-F.round(F.abs(shift), 12), "value", shift))
    drift = shifts.groupBy(*DISTRIBUTION_KEYS).agg(
        (F.bool_or("is_seen") & F.bool_or("was_seen")).alias("comparable"),
        (F.sum(F.abs(shift)) / 2).alias("moved_share"),
        largest_shift["value"].alias("top_value"),
        largest_shift["shift"].alias("top_shift"),
    )
    return drift.filter("comparable").drop("comparable")
