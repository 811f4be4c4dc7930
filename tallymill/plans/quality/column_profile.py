"""Profile the usage log's text columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import sum_if
from tallymill.sources.tables import read_table

PROFILED_COLUMNS = [
    "device_id",
    "event_name",
    "country",
    "url",
    "props",
    "client.platform",
    "client.app_version",
]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log's text columns: nulls, blanks, distinct values, lengths and most frequent value.

    This is a first check on newly delivered data, so rows are neither deduplicated nor cleaned. Returns
    one row per ``column_name``; blanks are values that are empty or only spaces.
    """
    return profile_text_columns(
        read_table(spark, data_dir, "usage_log"), PROFILED_COLUMNS
    )


def profile_text_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return one row of exact statistics per column, using one scan and one count per distinct value.

    Strings are compared exactly and lengths are in code points. Ties for the most frequent value go
    to the smallest value.
    """
    unpivoted = df.select(F.posexplode(F.array(*columns)).alias("place", "value"))
    # Add a zero-count row per column so that every column appears in the result even for an empty table.
    column_indices = df.sparkSession.range(len(columns), numPartitions=1)
    value_counts = (
        unpivoted.groupBy("place", "value")
        .count()
        .union(column_indices.select("id", F.lit(None), F.lit(0)))
    )

    value = F.col("value")
    most_frequent = F.min(
        F.when(
            value.isNotNull(), F.struct((-F.col("count")).alias("minus_count"), value)
        )
    )
    profile = value_counts.groupBy("place").agg(
        F.lit(columns)[F.col("place")].alias("column_name"),
        F.sum("count").alias("row_count"),
        sum_if(value.isNull(), "count").alias("null_count"),
        sum_if(F.trim(value) == "", "count").alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["minus_count"]).alias("top_count"),
    )
    return profile.drop("place")
