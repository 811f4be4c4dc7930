"""Market basket analysis of products bought by the same accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null, scalar_aggregate
from tallymill.functions.numbers import safe_divide
from tallymill.operators.cooccurrence import find_cooccurring_pairs
from tallymill.plans.inputs import is_purchase
from tallymill.sources.scratch import stage
from tallymill.sources.tables import read_table


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer counts and lift for each product pair with at least two buyers in common.

    Lift is the probability that a buyer of one product buys the other, relative to that of any buyer.
    All accounts are included, regardless of basket size.

    Returns one row per ``product_a`` < ``product_b``, as candidates for bundles and recommendations.
    """
    payments = read_table(spark, data_dir, "payments")
    purchases = payments.filter(
        is_purchase() & all_not_null("account_id", "product_id")
    )
    basket_items = stage(
        purchases.select("account_id", "product_id").toDF("basket", "item").distinct()
    )
    pairs = find_cooccurring_pairs(basket_items).toDF(
        "product_a", "product_b", "buyers_both", "buyers_a", "buyers_b"
    )
    total_buyers = scalar_aggregate(
        basket_items, F.count_distinct("basket").cast("double")
    )
    lift_denominator = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return pairs.withColumn(
        "lift", safe_divide(F.col("buyers_both") * total_buyers, lift_denominator)
    )
