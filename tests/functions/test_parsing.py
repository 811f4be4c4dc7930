"""Tests for CSV and JSON parsing. The malformed inputs are synthetic."""

import csv
import io
from random import Random

from pyspark.sql import functions as F

from tallymill.functions.parsing import (
    split_csv_fields,
    is_csv_record,
    parse_json_object,
    extract_json_scalar,
    unquote,
)


def parse_records(spark, lines, field_count):
    line = F.col("line")
    fields = split_csv_fields(line)
    record = F.when(
        is_csv_record(line, fields, field_count), F.transform(fields, unquote)
    )
    return [
        row[0]
        for row in spark.createDataFrame(list(zip(lines)), "line string")
        .select(record)
        .collect()
    ]


def test_csv_writer_output_round_trips(spark):
    rng = Random(0)
    records = [
        ["".join(rng.choices('a," \\é\n', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert parse_records(spark, lines, 3) == records


def test_rejects_malformed_quoting_and_wrong_field_counts(spark):
    lines = ["a", "a,b,c", 'a,"b', 'a,b"', 'a,"b"c', 'a, "b"', '"a""",b,"']
    assert parse_records(spark, lines, 2) == [None] * len(lines)


def test_parses_long_field_without_truncation(spark):
    assert parse_records(spark, ['a,"' + 'x""' * 100_000 + '"'], 2) == [
        ["a", 'x"' * 100_000]
    ]


def test_json_extraction_requires_single_valid_object_and_matching_type(spark):
    expected = {
        ' {"n": 7} ': 7,
        '{"n": -9223372036854775808}': -(2**63),
        '{"n": 9223372036854775808}': None,
        '{"n": 7.0}': None,
        '{"n": "7"}': None,
        '{"n": 7': None,
        '{"n": 7} x': None,
        '{"n": 7},{"n": 8}': None,
        '[{"n": 7}]': None,
        "{'n': 7}": None,
    }
    parsed_value = extract_json_scalar(
        parse_json_object(F.col("text"), "n: variant")["n"], "BIGINT"
    )
    assert (
        dict(
            spark.createDataFrame(list(zip(expected)), "text string")
            .select("text", parsed_value)
            .collect()
        )
        == expected
    )
