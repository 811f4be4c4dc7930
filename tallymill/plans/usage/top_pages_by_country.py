"""Top pages by event count per country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.cleaning import country_or_unknown, has_page, page
from tallymill.functions.numbers import safe_divide, sums
from tallymill.operators.distinct import count_distinct_ids
from tallymill.operators.lookup import lookup_join, measure_broadcast_bytes
from tallymill.operators.ranks import top_k_per_group
from tallymill.sources.scratch import checkpoint, stage
from tallymill.sources.tables import read_table

PAGE_KEYS = ["country", "page"]
RANK_KEYS = ["country", "page_rank"]


def top_pages_by_country(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each country's ``top`` pages by event count, plus a null-page row for all other pages.

    Distinct device counts are exact, including in the remainder row, and each country's shares sum
    to 1. Devices are counted in a second scan after ranking, because there are far fewer distinct
    (rank, device) pairs than (page, device) pairs.
    """
    usage_log = read_table(spark, data_dir, "usage_log").filter(has_page())
    views = usage_log.select(
        "event_id",
        "device_id",
        country_or_unknown().alias("country"),
        page().alias("page"),
    )
    page_counts = stage(count_distinct_ids(views, PAGE_KEYS, event_count="event_id"))
    top_pages = top_k_per_group(
        page_counts,
        ["country"],
        [F.desc("event_count"), F.asc("page")],
        top,
        "page_rank",
    )
    top_pages = checkpoint(top_pages.drop("event_count"))
    broadcast_bytes = measure_broadcast_bytes(top_pages)

    def add_rank(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, top_pages, PAGE_KEYS, known_bytes=broadcast_bytes
        ).fillna({"page_rank": top + 1})

    top_page_or_null = F.when(F.col("page_rank") <= top, F.col("page")).alias("page")
    events = (
        add_rank(page_counts)
        .groupBy(*RANK_KEYS, top_page_or_null)
        .agg(*sums("event_count"))
    )
    devices = (
        add_rank(views.drop("event_id"))
        .groupBy(*RANK_KEYS)
        .agg(F.count_distinct("device_id").alias("devices"))
    )
    country_total = F.sum("event_count").over(Window.partitionBy("country"))
    return events.join(devices, RANK_KEYS).withColumn(
        "country_share", safe_divide("event_count", country_total)
    )
