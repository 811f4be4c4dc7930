"""Session metrics by landing page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import safe_divide
from tallymill.plans.accounts.account_sessions import account_sessions


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounce and checkout rates of signed-in sessions per landing page.

    Returns one row per ``entry_page``, which is null if a session's first event has no page. A bounce
    is a single-event session; pages with many sessions and a high ``bounce_rate`` are the first to fix.
    """
    session_count = F.count("*")
    return (
        account_sessions(spark, data_dir)
        .groupBy("entry_page")
        .agg(
            session_count.alias("sessions"),
            F.avg("event_count").alias("mean_events"),
            safe_divide(F.count_if(F.col("event_count") == 1), session_count).alias(
                "bounce_rate"
            ),
            safe_divide(F.count_if("checked_out"), session_count).alias(
                "checkout_rate"
            ),
        )
    )
