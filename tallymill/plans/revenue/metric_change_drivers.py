"""Top segments driving month-over-month revenue change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import country_or_unknown, null_to_unknown
from tallymill.functions.dates import month_of
from tallymill.functions.numbers import to_money, safe_divide, sums
from tallymill.operators.explain import explain_change
from tallymill.operators.hierarchy import find_roots
from tallymill.plans.inputs import read_usd_payments
from tallymill.sources.scratch import stage
from tallymill.sources.tables import read_table

DIMENSIONS = ["country", "plan_name", "channel", "product_group"]


def metric_change_drivers(
    spark: SparkSession, data_dir: str, max_segments: int = 5
) -> DataFrame:
    """Attribute each month's change in net revenue to the top segments across four dimensions.

    The dimensions are the payer's country, plan and channel at sign-up, and the product's root
    group; a null dimension is a wildcard. Each row excludes revenue covered by earlier rows, and a
    final row holds the residual, so a month's rows sum to its total change.

    Read a month's rows in ``segment_rank`` order. ``change_share`` is a row's share of
    ``total_change_usd``, and is negative if the segment moved in the opposite direction.
    """
    segments = _compare_with_previous_month(
        stage(_aggregate_monthly_segments(spark, data_dir))
    )
    change = F.col("after") - F.col("before")
    return explain_change(segments, "month_start", DIMENSIONS, max_segments).select(
        "month_start",
        "segment_rank",
        "is_rest",
        *DIMENSIONS,
        to_money("before").alias("previous_usd"),
        to_money("after").alias("current_usd"),
        to_money(change).alias("change_usd"),
        to_money("total_change").alias("total_change_usd"),
        safe_divide(change, "total_change").alias("change_share"),
    )


def _aggregate_monthly_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by month and segment, pre-aggregating before each join to bound the rows per join key."""
    payments = read_usd_payments(spark, data_dir, "account_id", "product_id")
    sales = payments.groupBy(
        month_of("paid_ts").alias("month"), "account_id", "product_id"
    ).agg(*sums("usd"))
    payer_dimensions = [
        country_or_unknown().alias("country"),
        *(null_to_unknown(name).alias(name) for name in ("plan_name", "channel")),
    ]
    with_payer = sales.join(
        read_table(spark, data_dir, "accounts"), "account_id", "left"
    )
    by_product = with_payer.groupBy("month", *payer_dimensions, "product_id").agg(
        *sums("usd")
    )
    with_product_group = by_product.join(
        _find_root_groups(read_table(spark, data_dir, "product_tree")),
        "product_id",
        "left",
    )
    return with_product_group.groupBy(
        "month", *(null_to_unknown(name).alias(name) for name in DIMENSIONS)
    ).agg(*sums("usd"))


def _find_root_groups(tree: DataFrame) -> DataFrame:
    # Titles are not unique, so include the node ID in the label.
    label = F.concat_ws(" #", "title", F.col("node_id").cast("string"))
    labelled = tree.withColumn("label", label)
    return find_roots(labelled, "node_id", "parent_id", "label").toDF(
        "product_id", "product_group"
    )


def _compare_with_previous_month(segments: DataFrame) -> DataFrame:
    """Emit each segment's revenue as ``after`` for its month and ``before`` for the next, omitting the first month."""
    usd, zero = to_money("usd"), to_money(F.lit(0))
    current_revenue = segments.select("month", *DIMENSIONS, zero, usd)
    previous_revenue = segments.select(F.add_months("month", 1), *DIMENSIONS, usd, zero)
    first_month, last_month = map(
        F.lit, segments.agg(F.min("month"), F.max("month")).first()
    )
    combined = current_revenue.union(previous_revenue).toDF(
        "month_start", *DIMENSIONS, "before", "after"
    )
    return combined.filter(
        (F.col("month_start") > first_month) & (F.col("month_start") <= last_month)
    )
