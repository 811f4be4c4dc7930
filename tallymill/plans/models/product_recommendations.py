"""Recommend products to each buyer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null, scalar_aggregate
from tallymill.functions.dates import day_of
from tallymill.functions.numbers import explode_range, sums
from tallymill.operators.cooccurrence import find_cooccurring_pairs
from tallymill.operators.lookup import lookup_join, estimate_row_bytes
from tallymill.operators.ordered import scan_in_order, sum_before
from tallymill.operators.ranks import top_k_per_group
from tallymill.plans.inputs import is_purchase
from tallymill.sources.scratch import stage
from tallymill.sources.tables import read_table

HOLDOUT_DAYS = 28

# Smooth each product's co-purchase rates with a prior of this many average buyers to reduce noise.
PRIOR_BUYERS = 200

ACCOUNT_PRODUCT_KEYS = ["account_id", "product_id"]


def product_recommendations(
    spark: SparkSession, data_dir: str, length: int = 10, neighbours: int = 20
) -> DataFrame:
    """Recommend ``length`` unpurchased products to each buyer, holding out the last four weeks of purchases.

    A product's score is its share of all buyers, plus its excess purchase rate among buyers of the
    account's products; each purchased product contributes only to its top ``neighbours``. To explore
    the rest of the catalogue, the last slot goes to the highest-scoring product outside the account's
    ``length`` best-selling candidates, unless the list already contains one.

    Returns one row per ``account_id`` and ``list_rank``; ``bought_later`` indicates whether the account
    bought that ``product_id`` in the holdout period.
    """
    purchases = read_table(spark, data_dir, "payments").filter(
        is_purchase() & all_not_null(*ACCOUNT_PRODUCT_KEYS)
    )
    is_holdout = day_of("paid_ts") > F.date_sub(
        scalar_aggregate(purchases, F.max(day_of("paid_ts"))), HOLDOUT_DAYS
    )
    grouped_purchases = purchases.withColumn("is_later", is_holdout).groupBy(
        ACCOUNT_PRODUCT_KEYS
    )
    account_products = stage(
        grouped_purchases.agg(F.bool_and("is_later").alias("only_later"))
    )
    history = account_products.filter(~F.col("only_later")).select(ACCOUNT_PRODUCT_KEYS)

    candidates = stage(_score_candidates(history, length, neighbours))
    by_score = [F.desc("score"), F.col("product_id")]
    best_sellers = top_k_per_group(
        candidates, ["account_id"], [F.col("sales_rank")], length, "place"
    )
    exploration_picks = top_k_per_group(
        candidates.join(best_sellers, ACCOUNT_PRODUCT_KEYS, "left_anti"),
        ["account_id"],
        by_score,
        1,
        "place",
    )
    top_scored = top_k_per_group(candidates, ["account_id"], by_score, length, "place")
    last_slot_picks = exploration_picks.withColumn("place", F.lit(length - 0.5))
    merged_ranks = (
        top_scored.unionByName(last_slot_picks)
        .groupBy(ACCOUNT_PRODUCT_KEYS)
        .agg(F.min("place").alias("place"))
    )
    recommendations = top_k_per_group(
        merged_ranks, ["account_id"], [F.col("place")], length, "list_rank"
    )
    bought_later = F.col("only_later").isNotNull().alias("bought_later")
    return recommendations.join(account_products, ACCOUNT_PRODUCT_KEYS, "left").select(
        "account_id", "list_rank", "product_id", bought_later
    )


def _score_candidates(
    history: DataFrame, list_length: int, max_neighbours: int
) -> DataFrame:
    """Score each account's candidates: its products' neighbours and enough best sellers for ``list_length + 1`` slots."""
    total_buyers = max(history.select("account_id").distinct().count(), 1)
    buyer_shares = history.groupBy("product_id").agg(
        (F.count("*") / total_buyers).alias("share")
    )
    buyer_shares = buyer_shares.withColumn("rarity", -F.col("share"))
    ranked = scan_in_order(
        buyer_shares, [], ["rarity", "product_id"], ahead=sum_before(F.lit(1))
    )
    products = stage(
        ranked.select("product_id", "share", F.col("ahead").alias("sales_rank"))
    )
    product_bytes = products.count() * estimate_row_bytes(3)

    purchased_counts = history.groupBy("account_id").count()
    ranks = purchased_counts.withColumn(
        "sales_rank", explode_range(F.lit(0), F.col("count") + list_length)
    )
    popular = lookup_join(ranks, products, "sales_rank", "inner", product_bytes).select(
        *ACCOUNT_PRODUCT_KEYS, F.lit(0.0).alias("excess")
    )
    item_neighbours = _find_item_neighbours(history, total_buyers, max_neighbours)
    related = lookup_join(
        history, item_neighbours, "product_id", "inner", max_neighbours * product_bytes
    )
    candidates = (
        popular.union(related.select("account_id", "neighbour", "excess"))
        .groupBy(ACCOUNT_PRODUCT_KEYS)
        .agg(*sums("excess"))
    )
    enriched = lookup_join(
        candidates.join(history, ACCOUNT_PRODUCT_KEYS, "left_anti"),
        products,
        "product_id",
        known_bytes=product_bytes,
    )
    return enriched.select(
        *ACCOUNT_PRODUCT_KEYS,
        "sales_rank",
        F.round(F.col("share") + F.col("excess"), 12).alias("score"),
    )


def _find_item_neighbours(
    history: DataFrame, total_buyers: int, max_neighbours: int
) -> DataFrame:
    """Return each product's top neighbours by ``excess``, the smoothed co-purchase rate above chance."""
    pairs = find_cooccurring_pairs(history.toDF("basket", "item"))
    excess_buyers = F.col("baskets_both") - F.col("baskets_a") / total_buyers * F.col(
        "baskets_b"
    )
    directed_pairs = (
        F.struct(
            F.col(f"item_{source}").alias("product_id"),
            F.col(f"item_{target}").alias("neighbour"),
            (excess_buyers / (F.col(f"baskets_{source}") + PRIOR_BUYERS)).alias(
                "excess"
            ),
        )
        for source, target in ("ab", "ba")
    )
    item_neighbours = pairs.filter(excess_buyers > 0).select(
        F.inline(F.array(*directed_pairs))
    )
    return top_k_per_group(
        item_neighbours,
        ["product_id"],
        [F.desc("excess"), F.col("neighbour")],
        max_neighbours,
        "place",
    ).drop("place")
