from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tallymill import settings
from tallymill.operators.ordered import (
    SLICE,
    choose_range_bounds,
    first_after,
    last_before,
    min_before,
    scan_in_order,
    sum_after,
    sum_before,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

SCANS = {
    "a": sum_before("value"),
    "b": sum_after("value"),
    "c": last_before("value"),
    "d": first_after("value"),
}
SCANS |= {"e": min_before("value")}


def scan_by_brute_force(rows, key_fn):
    def sort_key(row):
        return str(key_fn(row)), row[1] is not None, row[1] or 0, row[2]

    for _, group in groupby(sorted(rows, key=sort_key), key=key_fn):
        group = list(group)
        for index, row in enumerate(group):
            before, after = (
                [r[3] for r in window if r[3] is not None]
                for window in (group[:index], group[index + 1 :])
            )
            neighbours = before[-1] if before else None, after[0] if after else None
            yield *row, sum(before), sum(after), *neighbours, min(before, default=None)


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_match_brute_force(any_spark, keys):
    choice = Random(0).choice
    # Use sparse values so that some must propagate across several all-null slices.
    times = [None, *range(20)]
    values = [*[None] * 30, -2, 5, 9]
    rows = [
        (
            choice([*["hot"] * 9, None, None, "", f"k{n % 30}"]),
            choice(times),
            n,
            choice(values),
        )
        for n in range(600)
    ]
    df = any_spark.createDataFrame(rows, "key string, time int, id int, value int")
    expected = scan_by_brute_force(rows, lambda row: row[0] if keys else None)
    assert_same_rows(
        collect_sorted_rows(scan_in_order(df, keys, ["time", "id"], **SCANS)), expected
    )


def test_splits_hot_key_with_identical_timestamps(crowded_spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    df = crowded_spark.range(30_000).select(key, F.lit(0).alias("time"), "id")
    bounds = choose_range_bounds(df, ["key"], ["time", "id"])
    slice_sizes = [
        row["count"]
        for row in bounds.with_slice(df).dropna().groupBy(SLICE).count().collect()
    ]
    assert sum(slice_sizes) == 10_000
    assert max(slice_sizes) < 2 * 30_000 / settings.share_count(crowded_spark)


def test_codegen_succeeds_with_thousands_of_slices(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(settings.MIN_SLICE_ROWS, 5)
    session.conf.set("spark.sql.codegen.fallback", "false")
    monkeypatch.setattr(settings, "share_count", lambda _spark: 4_000)
    ranked_df = scan_in_order(
        session.range(20_000), [], ["id"], rank=sum_before(F.lit(1))
    )
    assert ranked_df.agg(F.count_if(F.col("rank") == F.col("id"))).first()[0] == 20_000
