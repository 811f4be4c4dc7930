"""Exact co-occurrence counts for item pairs that appear together in at least two baskets.

A self-join on basket would do quadratic work for the largest basket in a single task. Three
optimizations keep the cost close to the output size without dropping any pairs:

* Items that appear in only one basket cannot qualify and are pruned first.
* The largest baskets are never exploded into pairs. Each item gets a bitmask with one bit per such
  basket, and ANDing two masks gives the baskets a pair shares. Items are grouped by mask, and only
  groups whose masks share at least two bits are paired, so every pair generated this way qualifies.
* The rest is a tiled sparse matrix product: each basket is split into blocks of about ``BLOCK_ITEMS``
  items, the tiles are distributed across the cluster, and pairs are pre-aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import explode_range, null_to_zero
from tallymill.operators.lookup import lookup_join, measure_broadcast_bytes
from tallymill.sources.scratch import checkpoint, stage

BLOCK_ITEMS = 64
MASK_BITS = 63


def find_cooccurring_pairs(
    basket_items: DataFrame, block_items: int = BLOCK_ITEMS, mask_bits: int = MASK_BITS
) -> DataFrame:
    """Find the item pairs that appear together in at least two baskets.

    ``basket_items`` must be materialized and contain distinct rows of integer ``basket`` and ``item``.
    Returns ``item_a`` < ``item_b``, ``baskets_both``, ``baskets_a`` and ``baskets_b``.
    """
    block_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_items).alias("blocks")
    )
    large_baskets = checkpoint(block_counts.filter(F.col("blocks") > 1))
    masked_baskets = [
        row.basket
        for row in large_baskets.orderBy(F.desc("blocks"), "basket").take(mask_bits)
    ]
    bit_by_basket = F.create_map(
        *(
            F.lit(n).cast("bigint")
            for i, basket in enumerate(masked_baskets)
            for n in (basket, 1 << i)
        )
    )
    basket_bit = (
        null_to_zero(F.try_element_at(bit_by_basket, F.col("basket")))
        if masked_baskets
        else F.lit(0).cast("bigint")
    )

    items = basket_items.groupBy("item").agg(
        F.count("*").alias("baskets"), F.bit_or(basket_bit).alias("mask")
    )
    items = checkpoint(items.filter(F.col("baskets") > 1))
    item_bytes = measure_broadcast_bytes(items)

    unmasked = lookup_join(
        basket_items.filter(basket_bit == 0),
        items.select("item"),
        "item",
        "left_semi",
        item_bytes,
    )
    basket_pairs = _basket_pairs(
        _split_baskets(
            lookup_join(unmasked, large_baskets, "basket").fillna({"blocks": 1})
        )
    )
    mask_pairs = pairs_sharing_two_bits(items, block_items, item_bytes)
    pairs = (
        basket_pairs.withColumn("weight", F.lit(1))
        .union(mask_pairs.withColumn("weight", F.lit(0)))
        .groupBy(
            F.least("item", "partner").alias("item_a"),
            F.greatest("item", "partner").alias("item_b"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    for side in "ab":
        suffixed_items = items.toDF(*(f"{column}_{side}" for column in items.columns))
        pairs = lookup_join(
            pairs, suffixed_items, f"item_{side}", known_bytes=item_bytes
        )
    shared_count = F.col("weight") + F.bit_count(
        F.col("mask_a").bitwiseAND(F.col("mask_b"))
    )
    return pairs.select(
        "item_a", "item_b", shared_count.alias("baskets_both"), "baskets_a", "baskets_b"
    ).filter(F.col("baskets_both") > 1)


def pairs_sharing_two_bits(
    items: DataFrame, block_items: int, item_bytes: int
) -> DataFrame:
    """Return one row per (``item``, ``partner``) pair whose ``mask`` values share at least two bits."""
    masked_items = items.filter(F.bit_count("mask") > 1).select(
        F.col("mask").alias("basket"), "item"
    )
    block_counts = masked_items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_items).alias("blocks")
    )
    mask_blocks = _split_baskets(
        lookup_join(masked_items, block_counts, "basket", known_bytes=item_bytes)
    )

    # Treat each same-mask block as a single item so that blocks can be paired with the basket tiling.
    block_struct = F.struct(F.col("basket").alias("mask"), "items").alias("item")
    tiled = mask_blocks.select(
        block_struct,
        F.lit(0).alias("basket"),
        F.lit(mask_blocks.count() // block_items + 1).alias("blocks"),
    )
    shared_bits = F.bit_count(F.col("item.mask").bitwiseAND(F.col("partner.mask")))
    overlapping = (
        _basket_pairs(_split_baskets(tiled))
        .filter(shared_bits > 1)
        .select("item.items", "partner.items")
    )
    return _intra_block_pairs(mask_blocks).union(
        _cross_block_pairs(overlapping.toDF("items", "partners"))
    )


def _split_baskets(basket_items: DataFrame) -> DataFrame:
    """Hash-partition each basket into ``blocks`` blocks and collect the ``items`` of each block."""
    block = F.pmod(F.xxhash64("item"), F.col("blocks")).alias("block")
    return stage(
        basket_items.groupBy("basket", "blocks", block).agg(
            F.collect_list("item").alias("items")
        )
    )


def _basket_pairs(blocks: DataFrame) -> DataFrame:
    """Return one (``item``, ``partner``) row for each pair of items in each basket."""
    block_index = F.col("block")
    last_index = F.col("blocks") - 1
    row_blocks = blocks.select(
        "basket",
        block_index.alias("i"),
        explode_range(block_index + 1, last_index).alias("j"),
        "items",
    )
    column_blocks = blocks.select(
        "basket",
        explode_range(F.lit(0), block_index - 1).alias("i"),
        block_index.alias("j"),
        F.col("items").alias("partners"),
    )
    return _intra_block_pairs(blocks).union(
        _cross_block_pairs(
            row_blocks.join(column_blocks.hint("merge"), ["basket", "i", "j"])
        )
    )


def _intra_block_pairs(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", F.posexplode("items").alias("place", "item"))
    return exploded.select(
        "item", F.explode(F.slice("items", F.lit(1), F.col("place"))).alias("partner")
    )


def _cross_block_pairs(tiles: DataFrame) -> DataFrame:
    return tiles.withColumn("item", F.explode("items")).select(
        "item", F.explode("partners").alias("partner")
    )
