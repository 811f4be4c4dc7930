"""Approximate heavy-hitter pages by share of total traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import has_page, page
from tallymill.functions.numbers import sums
from tallymill.sources.tables import read_table

# At this sketch size the error is below 0.022% of all rows. A 0.075% threshold therefore includes
# every page above 0.1% and none below 0.05%, which bounds the result at 2,000 pages.
MAX_TRACKED_PAGES = 10_000
MIN_REPORTED_SHARE = 0.00075
MAX_REPORTED_PAGES = 2_000

MERGE_GROUPS = 256


def approx_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row counts for pages that account for over 0.1% of raw rows, including duplicates.

    Each task builds a fixed-size frequent-items sketch for its input file, and the sketches are
    merged in two stages, so the long tail of rare pages is never shuffled.

    Returns one row per frequent ``page``, with ``estimated_rows`` and the exact ``total_rows`` across all pages.
    """
    merge_group = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(MERGE_GROUPS))
    usage_log = read_table(spark, data_dir, "usage_log")
    views = usage_log.filter(has_page()).select(
        page().alias("page"), merge_group.alias("group")
    )
    max_tracked = F.lit(MAX_TRACKED_PAGES)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("page"), max_tracked
    ).alias("sketch")
    partial_sketches = views.groupBy("group").agg(
        sketch, F.count("*").alias("total_rows")
    )
    # Group by a constant so an empty log yields no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        *sums("total_rows"),
    )
    top_pages = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(MAX_REPORTED_PAGES)
    )
    estimates = merged.select(
        F.inline(top_pages).alias("page", "estimated_rows"), "total_rows"
    )
    return estimates.filter(
        F.col("estimated_rows") >= MIN_REPORTED_SHARE * F.col("total_rows")
    )
