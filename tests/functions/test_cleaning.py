from datetime import timedelta

from tallymill.functions import cleaning
from tests.support.tables import parse_ts


def evaluate(spark, column, schema, values):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return dict(
        zip(
            values,
            (
                row[0]
                for row in spark.createDataFrame(rows, schema).select(column).collect()
            ),
        )
    )


def test_page_strips_query_string_and_fragment(spark):
    expected = {
        "/A?b#c": "/A",
        "/a#b?c": "/a",
        " /a ": " /a ",
        "?x=1": None,
        "#": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, cleaning.page(), "url string", expected) == expected
    has_page = evaluate(spark, cleaning.has_page(), "url string", expected)
    assert all(bool(has_page[url]) == bool(expected[url]) for url in expected)


def test_extract_campaign_uses_first_matching_query_parameter(spark):
    expected = {
        "/?utm_campaign=Spring&utm_campaign=fall": "spring",
        "/?a=1&utm_campaign=a%20b#utm_campaign=c": "a%20b",
        "/?utm_campaign=&utm_campaign=second": None,
        "/#top?utm_campaign=hidden": None,
        "/?my_utm_campaign=other": None,
        "/&utm_campaign=path": None,
    }
    assert (
        evaluate(spark, cleaning.extract_campaign(), "url string", expected) == expected
    )


def test_event_name_and_country_normalization_trims_only_spaces(spark):
    expected_names = {
        " Search ": "search",
        "\tsearch": "\tsearch",
        " ": "unknown",
        None: "unknown",
    }
    expected_countries = {" de ": "DE", "NA": "NA", "unknown": "UNKNOWN", "": "unknown"}
    assert (
        evaluate(spark, cleaning.event_name(), "event_name string", expected_names)
        == expected_names
    )
    assert (
        evaluate(
            spark, cleaning.country_or_unknown(), "country string", expected_countries
        )
        == expected_countries
    )


def test_valid_event_time_bounds_are_inclusive(spark):
    received_ts = parse_ts("03-10")
    one_microsecond = timedelta(microseconds=1)
    expected = {
        (parse_ts("03-03"), received_ts): "ok",
        (parse_ts("03-03") - one_microsecond, received_ts): "stale",
        (parse_ts("03-10 00:10"), received_ts): "ok",
        (parse_ts("03-10 00:10") + one_microsecond, received_ts): "future",
        (None, received_ts): "no_time",
    }
    schema = "event_ts timestamp_ntz, received_ts timestamp_ntz"
    assert evaluate(spark, cleaning.event_time_status(), schema, expected) == expected
