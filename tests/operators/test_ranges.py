from decimal import Decimal
from random import Random

from tallymill.operators.ranges import count_points_in_ranges, sum_covering_ranges
from tests.support.compare import assert_same_rows, collect_sorted_rows

pick = Random(0).choice
POINTS = [(pick([1, 1, 1, 2, 3]), pick(range(30)), n) for n in range(200)]
# Ranges overlap, share endpoints with points and with each other, and may be empty.
RANGES = [
    (pick([1, 1, 2, 4]), n % 25, n % 25 + pick([0, 1, 9]), Decimal(n) / 4)
    for n in range(90)
]


def make_input_dfs(spark):
    points_df = spark.createDataFrame(POINTS, "key int, time int, id bigint")
    return points_df, spark.createDataFrame(
        RANGES, "key int, start_ts int, end_ts int, weight decimal(9,2)"
    )


def holds(interval, point) -> bool:
    return interval[0] == point[0] and interval[1] <= point[1] < interval[2]


def test_count_points_in_ranges_matches_range_join(any_spark):
    points_df, ranges_df = make_input_dfs(any_spark)
    expected = [(*row, sum(holds(row, point) for point in POINTS)) for row in RANGES]
    assert_same_rows(
        collect_sorted_rows(
            count_points_in_ranges(ranges_df, points_df, "key", "time", "points")
        ),
        expected,
    )


def test_sum_covering_ranges_matches_range_join(any_spark):
    points_df, ranges_df = make_input_dfs(any_spark)
    expected = [
        (*point, sum(row[3] for row in RANGES if holds(row, point))) for point in POINTS
    ]
    assert_same_rows(
        collect_sorted_rows(
            sum_covering_ranges(points_df, ranges_df, "key", "time", "weight")
        ),
        expected,
    )
