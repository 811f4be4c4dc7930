"""Tests for the tables and files that jobs write in addition to the rows they return."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallymill.catalog import JOBS
from tallymill.sources.store import Store
from tallymill.sources.tables import TABLE_SCHEMAS, SchemaError, read_table, table_path
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import make_event, make_payment, write_tables


def test_each_event_is_loaded_or_quarantined_exactly_once_after_rerun(
    spark, awkward_dir, output_dir
):
    for _ in range(2):
        JOBS["usage_log_load"](spark, awkward_dir, output_dir)
    store = Store(spark, output_dir)
    source_df = read_table(spark, awkward_dir, "usage_log").distinct()
    valid_df = store.read("events")
    quarantined_df = store.read("quarantined_events")

    passthrough_cols = [
        column
        for column in TABLE_SCHEMAS["usage_log"]
        if column not in ("event_name", "country")
    ]
    assert collect_sorted_rows(
        valid_df.select(passthrough_cols).union(quarantined_df.select(passthrough_cols))
    ) == collect_sorted_rows(source_df.select(passthrough_cols))
    assert quarantined_df.select(source_df.columns).exceptAll(source_df).isEmpty()
    assert {row.verdict for row in quarantined_df.collect()} == {
        "no_time",
        "future",
        "stale",
    }
    assert all(
        Path(partition_dir).name.startswith("event_day=2024-")
        for partition_dir in store.used_folders("events")
    )


def test_null_received_ts_fails_load_instead_of_dropping_event(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path / "raw",
        usage_log=[make_event(1, "01-01"), make_event(2, "01-01", received_ts=None)],
    )
    with pytest.raises(SparkRuntimeException, match="A row has no received_ts"):
        JOBS["usage_log_load"](spark, data_dir, output_dir)
    assert not Store(spark, output_dir).tables


def test_settlement_lines_are_stored_by_month_or_quarantined_raw(
    spark, awkward_dir, output_dir
):
    verdicts = dict(
        JOBS["settlement_file_load"](spark, awkward_dir, output_dir)
        .select("line_id", "verdict")
        .collect()
    )
    store = Store(spark, output_dir)
    lines = collect_sorted_rows(read_table(spark, awkward_dir, "settlement_lines"))

    stored_rows = store.read("settlements").collect()
    assert sorted(row.line_id for row in stored_rows) == sorted(
        line_id for line_id in verdicts if verdicts[line_id] == "ok"
    )
    assert all(
        row.settled_month == row.settled_on.replace(day=1) for row in stored_rows
    )
    invalid_rows = [
        (*line, verdicts[line[0]])
        for line in lines
        if verdicts[line[0]] in ("malformed", "bad_value")
    ]
    assert_same_rows(collect_sorted_rows(store.read("quarantined_lines")), invalid_rows)


def test_reconciliation_mismatches_are_written_to_exceptions_table(
    spark, awkward_dir, output_dir
):
    reconciliation_df = JOBS["settlement_reconciliation"](
        spark, awkward_dir, output_dir
    )
    exceptions = collect_sorted_rows(
        Store(spark, output_dir).read("settlement_exceptions")
    )
    assert exceptions == collect_sorted_rows(
        reconciliation_df.filter(F.col("outcome") != "matched")
    )
    assert len({row[-1] for row in exceptions}) == 5


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("daily_kpi_report", "daily_kpis"),
        ("campaign_return_report", "campaign_returns"),
        ("data_quality_report", "data_quality"),
    ],
)
def test_stored_report_matches_returned_rows(
    spark, awkward_dir, output_dir, job, table
):
    returned_rows = collect_sorted_rows(JOBS[job](spark, awkward_dir, output_dir))
    assert (
        returned_rows
        and collect_sorted_rows(Store(spark, output_dir).read(table)) == returned_rows
    )


def test_daily_report_writes_nothing_on_input_schema_mismatch(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path / "raw")
    rates_df = spark.createDataFrame(
        [], "rate_date date, currency string, usd_rate double"
    )
    rates_df.write.parquet(table_path(data_dir, "fx_rates"), mode="overwrite")
    with pytest.raises(SchemaError, match="usd_rate"):
        JOBS["daily_kpi_report"](spark, data_dir, output_dir)
    assert not Path(output_dir).exists()


def test_revenue_export_rerun_overwrites_all_month_partitions(
    spark, tmp_path, output_dir
):
    def run_export(dir_name, *payments):
        data_dir = write_tables(tmp_path / dir_name, payments=list(payments))
        report_df = JOBS["monthly_revenue_report"](spark, data_dir, output_dir)
        csv_df = spark.read.csv(f"{output_dir}/monthly_revenue", header=True)
        assert collect_sorted_rows(
            csv_df.select(
                [F.col(column).cast(dtype) for column, dtype in report_df.dtypes]
            )
        ) == collect_sorted_rows(report_df)
        return collect_sorted_rows(csv_df.selectExpr("string(month_start)", "net_usd"))

    assert run_export("a", make_payment(1, "01-31"), make_payment(2, "02-01")) == [
        ("2024-01-01", "10.00"),
        ("2024-02-01", "10.00"),
    ]
    assert run_export("b", make_payment(1, "01-31", "7.50")) == [("2024-01-01", "7.50")]
    assert Path(output_dir, "monthly_revenue", "month_start=2024-01-01").is_dir()


def test_each_sale_matches_exactly_one_row_per_dimension(
    spark, awkward_dir, output_dir
):
    JOBS["sales_mart_load"](spark, awkward_dir, output_dir)
    store = Store(spark, output_dir)
    facts = store.read("fact_sales").collect()
    dimension_keys = {
        "dim_date": "date_key",
        "dim_product": "product_key",
        "dim_account_version": "account_key",
    }
    for dimension, key in dimension_keys.items():
        key_counts = Counter(row[key] for row in store.read(dimension).collect())
        assert {key_counts[fact[key]] for fact in facts} == {1}
