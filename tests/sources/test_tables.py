import pytest
from pyspark.sql import functions as F

from tallymill.sources.tables import (
    TABLE_SCHEMAS,
    SchemaError,
    read_stream,
    read_table,
    table_path,
)


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_schema_error_lists_all_missing_and_mistyped_columns(
    spark, awkward_dir, tmp_path, read
):
    usage_log_df = read_table(spark, awkward_dir, "usage_log")
    usage_log_df.drop("url").withColumn("event_id", F.lit("1")).write.parquet(
        table_path(tmp_path, "usage_log")
    )
    expected_message = (
        "event_id should be bigint but is string; url should be string but is missing"
    )
    with pytest.raises(SchemaError, match=expected_message):
        read(spark, str(tmp_path), "usage_log")


def test_read_table_drops_extra_columns(spark, awkward_dir, tmp_path):
    accounts_df = read_table(spark, awkward_dir, "accounts")
    accounts_df.withColumn("extra", F.lit(1)).write.parquet(
        table_path(tmp_path, "accounts")
    )
    assert read_table(spark, str(tmp_path), "accounts").columns == list(
        TABLE_SCHEMAS["accounts"]
    )
