from datetime import date

from pyspark.sql import functions as F

from tallymill.functions import dates
from tests.support.tables import parse_ts


def test_timestamps_in_dst_gap_are_not_shifted(any_spark):
    timestamps = parse_ts("03-10 02:44"), parse_ts("03-10 03:14:00.000001")
    df = any_spark.createDataFrame([timestamps], "a timestamp_ntz, b timestamp_ntz")
    columns = [
        dates.time_bucket_start("a", 15),
        dates.week_of("a"),
        dates.month_of("a"),
        dates.interval_to_seconds(df.b - df.a),
    ]
    assert tuple(df.select(columns).first()) == (
        parse_ts("03-10 02:30"),
        date(2024, 3, 4),
        date(2024, 3, 1),
        1800.000001,
    )


def test_explode_days_skips_reversed_and_open_ended_ranges(spark):
    ranges = [
        (date(2024, 2, 28), date(2024, 3, 1)),
        (date(2024, 5, 2), date(2024, 5, 1)),
        (date(2024, 6, 1), None),
    ]
    days = spark.createDataFrame(ranges, "a date, b date").select(
        dates.explode_days(F.col("a"), F.col("b"))
    )
    assert [row[0] for row in days.collect()] == [
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 3, 1),
    ]
