from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tallymill.operators.cooccurrence import (
    pairs_sharing_two_bits,
    find_cooccurring_pairs,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("block_items", "mask_bits"), [(64, 63), (4, 63), (4, 2), (4, 0)]
)
def test_bitmasks_and_tiling_find_all_pairs(spark, block_items, mask_bits):
    rng = Random(0)
    baskets = [
        sorted(rng.sample(range(-5, 70), size))
        for size in (60, 30, 30, 12, 9, *[3] * 30, 1)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    ]

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = spark.createDataFrame(rows, "basket bigint, item bigint")
    assert_same_rows(
        collect_sorted_rows(
            find_cooccurring_pairs(basket_items_df, block_items, mask_bits)
        ),
        expected,
    )


def test_disjoint_basket_masks_generate_only_within_group_pairs(spark):
    items_df = spark.range(31 * 100).selectExpr(
        "id AS item", "shiftleft(3L, int(id DIV 100 * 2)) AS mask"
    )
    assert pairs_sharing_two_bits(
        items_df, block_items=64, item_bytes=0
    ).count() == 31 * (100 * 99 // 2)
