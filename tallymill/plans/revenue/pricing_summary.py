"""Pricing summary of shipped line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.tables import read_table


def pricing_summary(
    spark: SparkSession, data_dir: str, shipped_by: str = "1998-09-02 00:00:00"
) -> DataFrame:
    """Compute the count, total quantity and mean discount of shipped items by return flag and line status.

    Includes items shipped at or before ``shipped_by``, without deduplicating. A null flag or status
    forms its own group.
    """
    lineitem = read_table(spark, data_dir, "lineitem")
    shipped = lineitem.filter(
        F.col("l_shipdate") <= F.lit(shipped_by).cast("timestamp_ntz")
    )
    return shipped.groupBy("l_returnflag", "l_linestatus").agg(
        F.count("*").alias("n"),
        F.sum("l_quantity").alias("sum_qty"),
        F.avg("l_discount").alias("avg_disc"),
    )
