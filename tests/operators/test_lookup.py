import pytest
from pyspark.sql import functions as F

from tallymill import settings
from tallymill.operators.lookup import lookup_join, measure_broadcast_bytes
from tallymill.operators.skew import compute_salt_factors
from tests.support.compare import collect_sorted_rows
from tests.support.plans import physical_plan


def make_skewed_facts(spark):
    """Build a fact table where a third of the rows have key 7 and a third have a null key."""
    bucket = F.col("id") % 3
    return spark.range(6_000).withColumn(
        "key", F.when(bucket == 0, 7).when(bucket == 1, F.col("id") % 50)
    )


def names(spark):
    return spark.createDataFrame(
        [(7, "a"), (7, "b"), (8, None), (None, "c"), (99, "d")],
        "key bigint, name string",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(any_spark, how):
    facts_df = make_skewed_facts(any_spark)
    dim_df = names(any_spark)
    assert collect_sorted_rows(
        lookup_join(facts_df, dim_df, "key", how)
    ) == collect_sorted_rows(facts_df.join(dim_df, "key", how))


def test_broadcasts_dimension_only_within_size_limit(spark):
    session = spark.newSession()
    size_bytes = measure_broadcast_bytes(names(session))
    for limit, is_shuffled in ((size_bytes, False), (size_bytes - 1, True)):
        session.conf.set(settings.BROADCAST_MAX_BYTES, limit)
        assert (
            "SortMergeJoin"
            in physical_plan(
                lookup_join(make_skewed_facts(session), names(session), "key")
            )
        ) == is_shuffled


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        lookup_join(
            make_skewed_facts(spark),
            names(spark).withColumn("key", F.col("key").cast("int")),
            "key",
        )


def test_broadcast_size_includes_string_bytes(spark):
    assert (
        measure_broadcast_bytes(
            spark.range(3).select(F.repeat(F.lit("é"), 1_000).alias("text"))
        )
        > 6_000
    )


def test_salts_only_hot_and_null_keys_down_to_target_size(crowded_spark):
    facts_df = make_skewed_facts(crowded_spark)
    [salt_factor] = compute_salt_factors(facts_df, ["key"])
    key_counts = facts_df.groupBy("key", salt_factor.alias("ways")).count().collect()
    assert max(
        row["count"] / row.ways for row in key_counts
    ) <= 6_000 / settings.share_count(crowded_spark)
    assert {row.key for row in key_counts if row.ways > 1} == {7, None}


def test_join_distributes_identical_fact_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_MAX_BYTES, 0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts_df = session.range(200_000).select(F.lit(8).cast("bigint").alias("key"))
    partition_counts = (
        lookup_join(facts_df, names(session), "key")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 200_000 / 3


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_semi_and_anti_joins_handle_skewed_dimension(any_spark, how):
    facts_df = make_skewed_facts(any_spark)
    skewed_dim_df = facts_df.filter(F.col("key").isNull() | (F.col("key") < 20)).select(
        "key"
    )
    assert collect_sorted_rows(
        lookup_join(facts_df, skewed_dim_df, "key", how)
    ) == collect_sorted_rows(facts_df.join(skewed_dim_df.distinct(), "key", how))
