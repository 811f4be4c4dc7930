"""Approximate response time percentiles per page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import has_page, page
from tallymill.plans.inputs import deduplicate_events
from tallymill.sources.tables import read_table

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The relative rank error within each page is at most 1 / ACCURACY.
ACCURACY = 2_000


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 response times and the exact event count per page.

    Every estimate is a value observed for that page. Each task shuffles one small summary per page,
    so hot pages need no extra memory.
    """
    measured = read_table(spark, data_dir, "usage_log").filter(
        has_page() & (F.col("response_ms") >= 0)
    )
    events = deduplicate_events(measured, page().alias("page"), "response_ms")
    estimates = F.percentile_approx("response_ms", list(PERCENTILES.values()), ACCURACY)
    return events.groupBy("page").agg(
        F.count("*").alias("event_count"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )
