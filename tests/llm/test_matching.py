import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm.matching import find_matching_occurrences, build_occurrences
from tests.llm.support import make_df
from tests.support.plans import physical_plan


def find_matches(df, with_first):
    def to_occurrences(batches):
        return (
            build_occurrences(
                **{name: np.asarray(batch[name]) for name in batch.column_names}
            )
            for batch in batches
        )

    return find_matching_occurrences(
        df, to_occurrences, expected=0, with_first=with_first
    )


@pytest.mark.parametrize(
    ("with_first", "owners"), [(False, [3, 4]), (True, [-1, 2, 3, 4])]
)
def test_match_requires_same_name_and_check_and_different_owner(
    spark, with_first, owners
):
    rows = [
        (7, 1, -1),
        (7, 2, 2),
        (7, 1, 3),
        (7, 2, 4),
        (7, 3, 5),
        (8, 0, 6),
        (8, 0, 6),
    ]
    matches_df = find_matches(
        make_df(spark, "name bigint, check bigint, owner bigint", rows), with_first
    )
    assert sorted(row.owner for row in matches_df.collect()) == owners


def test_hot_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    matches_df = find_matches(
        session.range(20_000).selectExpr("7L AS name", "id AS owner"), with_first=False
    )
    rows_per_partition = Counter(
        row[0] for row in matches_df.select(F.spark_partition_id()).collect()
    )
    assert (
        rows_per_partition.total() == 19_999
        and max(rows_per_partition.values()) < 3_000
    )
    assert len(re.findall(r"\) Exchange", physical_plan(matches_df))) == 1


@pytest.mark.parametrize("with_first", [False, True])
def test_multi_hop_shuffle_finds_same_matches_as_single_hop(
    spark, monkeypatch, with_first
):
    monkeypatch.setattr("tallymill.llm.matching.MAX_PACKS_PER_HOP", 4)
    df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, -1, id % 7000) AS name", "id AS owner"
    )
    owners_by_name = defaultdict(list)
    for name, owner in df.collect():
        owners_by_name[name].append(owner)
    expected = [
        owner
        for owners in owners_by_name.values()
        if len(owners) > 1
        for owner in sorted(owners)[not with_first :]
    ]
    assert sorted(
        row.owner for row in find_matches(df, with_first).collect()
    ) == sorted(expected)
