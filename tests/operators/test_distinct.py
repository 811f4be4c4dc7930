from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tallymill.operators.distinct import deduplicate_with_counts, count_distinct_ids
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_counts_distinct_ids_across_full_bigint_range(spark):
    ids = [-(2**63), 2**63 - 1, *range(-130, 130)]
    rows = [("all", n) for n in [*ids, *ids[::3], None]] + [
        ("none", None),
        (None, 63),
        (None, -1),
    ]
    counts_df = count_distinct_ids(
        spark.createDataFrame(rows, "key string, id bigint"), ["key"], ids="id"
    )
    assert dict(counts_df.collect()) == {"all": len(ids), "none": 0, None: 2}


def test_deduplicates_rows_with_skewed_id_and_day(any_spark):
    choice = Random(0).choice
    rows = [(n, choice([1, 1, 1, 2, 3]), choice(["a", None])) for n in range(300)]
    rows += rows[:40] + rows[:1] * 200
    deduplicated_df = deduplicate_with_counts(
        any_spark.createDataFrame(rows, "id bigint, day int, text string"), "id", "day"
    )
    assert_same_rows(
        collect_sorted_rows(deduplicated_df),
        [(*row, count) for row, count in Counter(rows).items()],
    )


def test_only_skewed_days_are_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(100_000).withColumn(
        "day", F.least(F.floor(F.col("id") / 1_000), F.lit(3))
    )
    day_partitions_df = (
        deduplicate_with_counts(df, "id", "day")
        .select("day", F.spark_partition_id())
        .distinct()
    )
    partitions_per_day = Counter(row.day for row in day_partitions_df.collect())
    assert (
        partitions_per_day[0]
        == partitions_per_day[1]
        == partitions_per_day[2]
        == 1
        < partitions_per_day[3]
    )
