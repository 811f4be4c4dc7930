from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.operators.ranks import (
    describe_histogram,
    top_k_per_group,
    with_rank_counts,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import physical_plan


def test_top_k_prunes_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_k_df = top_k_per_group(df, ["key"], [F.desc("id")], 2, "rank")
    assert "row_number(), 2, Partial" in physical_plan(top_k_df)
    assert_same_rows(
        collect_sorted_rows(top_k_df), [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)]
    )


def test_top_k_rejects_k_above_window_group_limit_threshold(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_k_per_group(spark.range(1), [], [F.col("id")], 1_000_000, "rank")


def test_with_rank_counts_counts_smaller_and_equal_values(any_spark):
    values = Random(0).choices([*[0] * 30, *range(-20, 40)], k=200)
    ranked_df = with_rank_counts(
        any_spark.createDataFrame(list(enumerate(values)), "id int, x int"), ["x"]
    )
    expected = [
        (x, n, sum(other < x for other in values), values.count(x))
        for n, x in enumerate(values)
    ]
    assert_same_rows(collect_sorted_rows(ranked_df), expected)


def test_histogram_statistics_match_raw_value_statistics(any_spark):
    values = Random(0).choices([*[5] * 40, *range(80), 2**31 - 1], k=500)
    histogram = [("many", *entry) for entry in Counter(values).items()] + [
        ("one", 3, 1)
    ]
    histogram_df = any_spark.createDataFrame(
        histogram, "key string, value int, frequency bigint"
    )
    expected_many = (
        "many",
        500,
        np.mean(values),
        max(values),
        np.std(values, ddof=1),
        *np.percentile(values, [50, 99]),
    )
    stats_df = describe_histogram(histogram_df, ["key"], median=0.5, tail=0.99)
    assert_same_rows(
        collect_sorted_rows(stats_df),
        [expected_many, ("one", 1, 3.0, 3, None, 3.0, 3.0)],
    )
