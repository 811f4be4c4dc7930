from collections import Counter, defaultdict

from tallymill.plans.models.product_recommendations import product_recommendations
from tests.support.compare import collect_sorted_rows, fetch_sql_rows
from tests.support.tables import make_payment, write_tables

PURCHASES_SQL = """SELECT account_id, product_id, paid_ts::DATE >= max(paid_ts::DATE) OVER () - 27
    FROM account_purchases WHERE product_id IS NOT NULL"""


def get_validated_recommendations(spark, data_dir):
    """Validate each account's list and yield its (recommendations, best-seller baseline, holdout purchases)."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for account_id, product_id, is_holdout in fetch_sql_rows(data_dir, PURCHASES_SQL):
        (holdout if is_holdout else history)[account_id].add(product_id)
    for account_id, list_rank, product_id, bought_later in sorted(
        product_recommendations(spark, data_dir).collect()
    ):
        recommendations[account_id].append(product_id)
        assert list_rank == len(recommendations[account_id]) and bought_later == (
            product_id in holdout[account_id]
        )
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    assert recommendations.keys() <= history.keys()
    for account_id, purchased in history.items():
        candidates = [
            product for product in ranked_products if product not in purchased
        ]
        recommended = set(recommendations[account_id])
        assert recommended <= set(candidates) and len(recommended) == len(
            recommendations[account_id]
        ) == min(10, len(candidates))
        yield recommended, set(candidates[:10]), holdout[account_id]


def test_recommendations_are_personalized_with_hit_rate_near_popularity_baseline(
    spark, large_sample_dir
):
    results = list(get_validated_recommendations(spark, large_sample_dir))
    hits, baseline_hits = (
        sum(len(result[index] & result[2]) for result in results) for index in (0, 1)
    )
    assert baseline_hits >= 200 and hits >= 0.9 * baseline_hits
    assert (
        sum(
            bool(recommended - best_sellers) for recommended, best_sellers, _ in results
        )
        >= len(results) / 4
    )


def test_recommendations_are_complete_on_edge_case_and_empty_tables(
    crowded_spark, awkward_dir, empty_dir
):
    assert list(get_validated_recommendations(crowded_spark, awkward_dir))
    assert not list(get_validated_recommendations(crowded_spark, empty_dir))


def test_co_purchased_product_outranks_best_seller_without_holdout_leakage(
    spark, tmp_path
):
    purchases = [(n, product, "01-01") for n in range(1, 101) for product in (1, 2)] + [
        (0, 1, "01-01")
    ]
    purchases += (
        [(n, 3, "01-01") for n in range(200, 320)]
        + [(n, 3, "02-03") for n in range(101)]
        + [(0, 4, "03-01")]
    )
    payments = [
        make_payment(n, day, account_id=buyer, product_id=product)
        for n, (buyer, product, day) in enumerate(purchases)
    ]
    recommendations_df = product_recommendations(
        spark, write_tables(tmp_path, payments=payments)
    )
    assert collect_sorted_rows(recommendations_df.filter("account_id = 0")) == [
        (0, 1, 2, False),
        (0, 2, 3, True),
    ]
