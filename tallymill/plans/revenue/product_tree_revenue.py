"""Revenue rolled up the product hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import to_money, null_to_zero, sum_if, sums
from tallymill.operators.hierarchy import ancestor_pairs
from tallymill.operators.lookup import lookup_join
from tallymill.plans.inputs import read_usd_payments
from tallymill.sources.tables import read_table


def product_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payments, distinct buyers and net revenue to each product and its ancestor groups.

    The tree may be of any depth. A missing parent ends a path, and cycles do not cause double counting.

    Returns one row per ``node_id``, zero-filled for nodes without sales. ``buyers`` counts distinct
    accounts across all of a group's products; ``own_usd`` is revenue booked directly on the node.
    """
    tree = read_table(spark, data_dir, "product_tree")
    ancestors = ancestor_pairs(tree, "node_id", "parent_id").toDF(
        "product_id", "node_id"
    )
    payments = read_usd_payments(spark, data_dir, "product_id", "account_id")
    sales = payments.groupBy("product_id", "account_id").agg(
        F.count("*").alias("payment_count"), *sums("usd")
    )
    with_ancestors = lookup_join(sales, ancestors, "product_id", "inner")
    totals = with_ancestors.groupBy("node_id").agg(
        *sums("payment_count", "usd"),
        F.count_distinct("account_id").alias("buyers"),
        sum_if(F.col("product_id") == F.col("node_id"), "usd").alias("own_usd"),
    )
    return tree.join(totals, "node_id", "left").select(
        "node_id",
        null_to_zero("payment_count").alias("payment_count"),
        null_to_zero("buyers").alias("buyers"),
        to_money("usd").alias("net_usd"),
        to_money("own_usd").alias("own_usd"),
    )
