"""Weekly events by acquisition channel and kind."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import event_name, null_to_unknown
from tallymill.functions.dates import week_of
from tallymill.functions.numbers import sum_if, sums
from tallymill.plans.inputs import partial_event_counts, read_valid_usage_log
from tallymill.sources.tables import read_table

# The events that have a column of their own, and that column's name.
EVENT_COUNT_COLUMNS = {
    "page_view": "page_views",
    "search": "searches",
    "product_view": "product_views",
    "cart_add": "cart_adds",
    "checkout": "checkouts",
    "error": "error_count",
}


def usage_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per week and acquisition channel, with one column for each kind of event.

    Signed-out events have the channel ``signed_out``, and those of unlisted accounts ``unknown``.

    Every event is in exactly one column; ``other_count`` takes the remaining names, and ``event_count``
    is the sum.
    """
    name = F.col("name")
    cells = {
        column: sum_if(name == event, "events")
        for event, column in EVENT_COUNT_COLUMNS.items()
    }
    cells |= {
        "other_count": sum_if(~name.isin(*EVENT_COUNT_COLUMNS), "events"),
        "event_count": F.sum("events"),
    }

    log = read_valid_usage_log(spark, data_dir)
    events = partial_event_counts(
        log,
        "account_id",
        week_of("event_ts").alias("week_start"),
        event_name().alias("name"),
    )
    # Counting per account first leaves the busiest account one row a week in the join.
    by_account = events.groupBy("account_id", "week_start").agg(
        *(cells[column].alias(column) for column in cells)
    )
    channel = F.when(F.col("account_id").isNull(), "signed_out").otherwise(
        null_to_unknown("channel")
    )
    return (
        by_account.join(read_table(spark, data_dir, "accounts"), "account_id", "left")
        .groupBy("week_start", channel.alias("channel"))
        .agg(*sums(*cells))
    )
