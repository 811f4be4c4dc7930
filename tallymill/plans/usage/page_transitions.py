"""Page-to-page transitions and exits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import has_page, page
from tallymill.functions.dates import interval_to_seconds, interval_minutes
from tallymill.functions.numbers import safe_divide
from tallymill.operators.lookup import lookup_join
from tallymill.operators.ordered import first_after, scan_in_order
from tallymill.plans.inputs import SESSION_GAP_MINUTES, read_valid_usage_log
from tallymill.sources.scratch import stage


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive pages on a device, with their share and mean duration.

    A null ``to_page`` marks an exit: the device had no further page event within 30 minutes.

    Returns one row per ``from_page`` and ``to_page``. ``move_share`` is the fraction of all transitions
    from that page, so the exit row gives its exit rate. Events without a page are skipped.
    """
    usage_log = read_valid_usage_log(spark, data_dir, "device_id").filter(has_page())
    views = scan_in_order(
        usage_log.select("event_id", "device_id", "event_ts", page().alias("page")),
        ["device_id"],
        ["event_ts", "event_id"],
        next_id=first_after("event_id"),
        next_ts=first_after("event_ts"),
        next_page=first_after("page"),
    )
    # Duplicates are adjacent in sort order; keep the last one, which points to the next distinct event.
    deduplicated = views.filter(~F.col("event_id").eqNullSafe(F.col("next_id")))

    gap = F.col("next_ts") - F.col("event_ts")
    in_session = gap <= interval_minutes(SESSION_GAP_MINUTES)
    transitions = stage(
        deduplicated.groupBy(
            F.col("page").alias("from_page"),
            F.when(in_session, F.col("next_page")).alias("to_page"),
        ).agg(
            F.count("*").alias("moves"),
            F.avg(interval_to_seconds(F.when(in_session, gap))).alias("mean_seconds"),
        )
    )
    # Join the totals instead of using a window, because a popular page has unbounded fan-out.
    totals = stage(
        transitions.groupBy("from_page").agg(F.sum("moves").alias("all_moves"))
    )
    return lookup_join(transitions, totals, "from_page").select(
        "from_page",
        "to_page",
        "moves",
        safe_divide("moves", "all_moves").alias("move_share"),
        "mean_seconds",
    )
