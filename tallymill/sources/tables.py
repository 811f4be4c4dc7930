"""Declared schemas for the raw tables, and batch and stream readers that validate them.

A table is ``<data_dir>/<name>.parquet``, which may be one file or a folder of files at any depth.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill import settings
from tallymill.sources.files import SharedPath

TABLE_SCHEMAS = {
    "usage_log": {
        "event_id": "bigint",
        "received_ts": "timestamp_ntz",
        "event_ts": "timestamp_ntz",
        "account_id": "bigint",
        "device_id": "string",
        "event_name": "string",
        "country": "string",
        "client": "struct<platform:string,app_version:string>",
        "url": "string",
        "response_ms": "int",
        "flags": "array<string>",
        "props": "string",
    },
    "accounts": {
        "account_id": "bigint",
        "signup_ts": "timestamp_ntz",
        "plan_name": "string",
        "country": "string",
        "time_zone": "string",
        "channel": "string",
        "referrer_id": "bigint",
    },
    "account_changes": {
        "change_id": "bigint",
        "account_id": "bigint",
        "changed_ts": "timestamp_ntz",
        "received_ts": "timestamp_ntz",
        "op": "string",
        "plan_name": "string",
        "country": "string",
    },
    "payments": {
        "payment_id": "bigint",
        "paid_ts": "timestamp_ntz",
        "received_ts": "timestamp_ntz",
        "account_id": "bigint",
        "product_id": "bigint",
        "status": "string",
        "amount": "decimal(12,2)",
        "currency": "string",
        "provider_ref": "string",
    },
    "settlement_lines": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "exposures": {
        "exposure_id": "bigint",
        "exposed_ts": "timestamp_ntz",
        "account_id": "bigint",
        "experiment": "string",
        "arm": "string",
    },
    "fx_rates": {
        "rate_date": "date",
        "currency": "string",
        "usd_rate": "decimal(12,6)",
    },
    "product_tree": {"node_id": "bigint", "parent_id": "bigint", "title": "string"},
    "campaign_spend": {
        "spend_id": "bigint",
        "campaign": "string",
        "spend_date": "date",
        "reported_ts": "timestamp_ntz",
        "cost_usd": "decimal(12,2)",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_quantity": "double",
        "l_discount": "double",
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "timestamp_ntz",
    },
}

# One sentinel per type that never occurs in real data. Spark uses it as the default when a file is missing a column.
MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854770013L",
    "int": "-2147480013",
    "double": "-1.0013E308D",
    "decimal(12,2)": "-9999999913.13BD",
    "decimal(12,6)": "-999913.131313BD",
    "string": "'absent-5f1c9e7a'",
    "date": "DATE '9013-01-13'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9013-01-13 13:13:13.131313'",
    "array<string>": "array('absent-5f1c9e7a')",
    "struct<platform:string,app_version:string>": "named_struct('platform', 'absent-5f1c9e7a', 'app_version', '')",
}

GLOB_CHARACTERS = r"[\\*?\[\]{}]"


class SchemaError(ValueError):
    """A declared column is missing from an input table or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def declared_schema(name: str) -> str:
    return ", ".join(
        f"{column} {sql_type}" for column, sql_type in TABLE_SCHEMAS[name].items()
    )


def get_validated_schema(spark: SparkSession, data_dir: str, name: str) -> str:
    """Validate the table against its declared schema and return that schema."""
    validate_columns(spark, _require_table_path(spark, data_dir, name), name)
    return declared_schema(name)


def validate_columns(spark: SparkSession, path: str, name: str, **options: str) -> None:
    """Raise :class:`SchemaError` unless a file or folder matches the declared schema. Extra columns are allowed.

    Without this check Spark would read a missing column as nulls, and reports would be silently
    wrong instead of failing. For a folder, Spark infers the schema from a single file by default.
    """
    actual_types = dict(
        spark.read.options(**options).parquet(path, recursiveFileLookup=True).dtypes
    )
    mismatches = [
        f"{column} should be {sql_type} but is {actual_types.get(column, 'missing')}"
        for column, sql_type in TABLE_SCHEMAS[name].items()
        if actual_types.get(column) != sql_type
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")


def read_table(
    spark: SparkSession, data_dir: str, name: str, extra: bool = False
) -> DataFrame:
    """Read the table's declared columns, or all columns if ``extra`` is set. Raises :class:`SchemaError` eagerly."""
    schema = get_validated_schema(spark, data_dir, name)
    reader = (
        spark.read.option("mergeSchema", True) if extra else spark.read.schema(schema)
    )
    return reader.parquet(table_path(data_dir, name), recursiveFileLookup=True)


def list_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the table's files without opening them, returning ``path``, ``length`` and ``modified_micros``."""
    files = spark.read.load(
        _require_table_path(spark, data_dir, name),
        format="binaryFile",
        recursiveFileLookup=True,
    )
    return files.selectExpr(
        "_metadata.file_path AS path",
        "length",
        "unix_micros(modificationTime) AS modified_micros",
    )


def read_validated_files(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start_micros: int | None,
    end_micros: int | None,
) -> DataFrame:
    """Read and validate the files modified from ``start_micros`` to ``end_micros`` inclusive, adding their ``path``.

    Executors eagerly compare the types in all their footers. A missing column only fails the
    task that uses it; see :func:`schema_errors`.
    """
    path = table_path(data_dir, name)
    if start_micros is not None:
        mtime_options = {
            "modifiedAfter": _format_utc_timestamp(start_micros, -1),
            "modifiedBefore": _format_utc_timestamp(end_micros, 1),
            "timeZone": "UTC",
        }
        with schema_errors():
            validate_columns(spark, path, name, mergeSchema="true", **mtime_options)
    df = spark.read.schema(_build_sentinel_schema(name)).parquet(
        path, recursiveFileLookup=True
    )
    in_range = df.filter(
        F.unix_micros("_metadata.file_modification_time").between(
            F.lit(start_micros), F.lit(end_micros)
        )
    )
    return in_range.selectExpr(
        *_build_sentinel_checks(name), "_metadata.file_path AS path"
    )


def validate_nested_fields(df: DataFrame, name: str) -> None:
    """Validate the schema of each file, identified by ``path``, that has non-null structs with an always-null field."""
    all_null_checks = [
        (F.count(column.name) > 0) & (F.count(f"{column.name}.{field}") == 0)
        for column in df.schema
        if isinstance(column.dataType, StructType)
        for field in column.dataType.names
    ]
    if all_null_checks:
        files = df.groupBy("path").agg(
            F.array_max(F.array(*all_null_checks)).alias("is_suspect")
        )
        for suspect_file in files.filter("is_suspect").toLocalIterator():
            validate_columns(
                df.sparkSession,
                re.sub(GLOB_CHARACTERS, r"\\\g<0>", unquote(suspect_file.path)),
                name,
            )


def enforce_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Add not-null checks to ``columns`` that fail the query when a null is read."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"A row has no {name}"))
            for name in columns
        }
    )


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table's existing and new files. The query fails if a file is missing a column it uses."""
    path = table_path(data_dir, name)
    if not SharedPath(spark, path).is_folder():
        # The file source only accepts folders and globs, so match a single file with a glob.
        path = table_path(data_dir, "{" + name + "}")
    get_validated_schema(spark, data_dir, name)
    reader = spark.readStream.option(
        "maxFilesPerTrigger", settings.get(spark, settings.STREAM_FILES_PER_BATCH)
    )
    with_sentinels = reader.schema(_build_sentinel_schema(name)).parquet(
        path, recursiveFileLookup=True
    )
    return with_sentinels.selectExpr(*_build_sentinel_checks(name))


@contextmanager
def schema_errors() -> Iterator[None]:
    """Re-raise Spark's missing-column and schema-merge failures as :class:`SchemaError`."""
    try:
        yield
    except Exception as error:
        if error_match := re.search(
            r"\w+: \w+ should be \S+ but is missing(?= SQLSTATE)|Failed to merge .*",
            str(error),
        ):
            raise SchemaError(error_match[0]) from error
        raise


def _build_sentinel_schema(name: str) -> StructType:
    schema = StructType.fromDDL(declared_schema(name))
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": MISSING_COLUMN_SENTINELS[TABLE_SCHEMAS[name][field.name]]
        }
    return schema


def _build_sentinel_checks(name: str) -> list[str]:
    return [
        f"if({column} = {MISSING_COLUMN_SENTINELS[sql_type]}, "
        f"raise_error('{name}: {column} should be {sql_type} but is missing'), {column}) AS {column}"
        for column, sql_type in TABLE_SCHEMAS[name].items()
    ]


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"no input at {path}")
    return path


def _format_utc_timestamp(micros: int, offset_seconds: int) -> str:
    return (
        datetime(1970, 1, 1) + timedelta(seconds=micros // 1_000_000 + offset_seconds)
    ).isoformat()
