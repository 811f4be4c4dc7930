"""Strict CSV and JSON parsing for string columns.

Spark's parsers are deliberately permissive: they repair malformed quotes and ignore trailing text
after a JSON value. These expressions provide the strict validation needed to quarantine bad records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one RFC 4180 field and its comma. Possessive quantifiers avoid a JVM stack overflow on long fields.
CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes and stopping at the first field with malformed quoting."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1)


def is_csv_record(line: Column, fields: Column, expected_count: int) -> Column:
    """Check that ``fields``, from :func:`split_csv_fields`, has the expected size and covers the entire line."""
    return (F.size(fields) == expected_count) & (F.array_join(fields, ",") == line)


def unquote(field: Column) -> Column:
    content = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct of ``fields_ddl``; return null unless it is exactly one valid JSON object.

    The text is parsed as the first element of an array whose second element is a sentinel containing
    the text's hash. The sentinel only appears at index 1 if the object is complete and has no
    trailing content. A field with a type mismatch becomes null without affecting the other fields.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    elements = F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}, _seal: bigint>>", STRICT_JSON_OPTIONS
    )
    return F.transform(
        F.array(elements),
        lambda pair: F.when(F.get(pair, 1)["_seal"] == sentinel, F.get(pair, 0)),
    )[0]


def extract_json_scalar(value: Column, sql_type: str) -> Column:
    """Extract a variant's value if its type is exactly ``sql_type`` (``STRING``, ``BIGINT``); otherwise null."""
    return F.when(
        F.schema_of_variant(value) == sql_type, F.try_variant_get(value, "$", sql_type)
    )
