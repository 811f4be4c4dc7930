"""Test that jobs that persist tables read every input file and reject a schema mismatch in any of them."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill.catalog import JOBS
from tallymill.sources.store import Store
from tallymill.sources.tables import SchemaError
from tests.support.compare import assert_matches_sql
from tests.support.side_by_side import run_cases_concurrently
from tests.support.tables import (
    make_account,
    add_file,
    make_change,
    make_event,
    make_payment,
    write_tables,
)

ROW_FACTORIES = {
    "usage_log": lambda n: make_event(n, "01-01", "checkout"),
    "account_changes": lambda n: make_change(n, "01-02", "pro", account_id=n),
    "payments": lambda n: make_payment(n, "01-01"),
    "settlement_lines": lambda n: {"line_id": n, "file_name": "a.csv", "line": ""},
}

# Maps each job to a source table and a column it requires from that table.
CASES = {
    "usage_log_load": ("usage_log", "flags"),
    "daily_usage_refresh": ("usage_log", "client"),
    "account_state_merge": ("account_changes", "country"),
    "account_plan_history": ("account_changes", "op"),
    "sales_mart_load": ("payments", "amount"),
    "settlement_file_load": ("settlement_lines", "line"),
    "stream_hourly_usage": ("usage_log", "event_ts"),
    "stream_account_spend": ("payments", "account_id"),
}


def a_file_in_a_subfolder_is_taken(spark, name: str, folder: Path) -> None:
    source_table, _ = CASES[name]
    data_dir = write_tables(folder, **{source_table: [ROW_FACTORIES[source_table](1)]})
    add_file(
        data_dir, source_table, [ROW_FACTORIES[source_table](2)], subfolder="day 2"
    )
    assert_matches_sql(JOBS[name](spark, data_dir), JOBS[name], data_dir)


def a_middle_file_without_a_column_stops_everything(
    spark, name: str, folder: Path
) -> None:
    (source_table, column), data_dir = CASES[name], write_tables(
        folder, accounts=[make_account(1)]
    )
    middle_file = add_file(data_dir, source_table, [ROW_FACTORIES[source_table](1)])
    pq.write_table(pq.read_table(middle_file).drop_columns(column), middle_file)
    add_file(data_dir, source_table, [ROW_FACTORIES[source_table](2)])
    with pytest.raises(
        SchemaError, match=f"{source_table}: {column} should be .* but is missing"
    ):
        JOBS[name](spark, data_dir, f"{folder}/output")
    assert Store(spark, f"{folder}/output").commits == 0


@pytest.fixture(scope="module")
def file_runs(request, spark, tmp_path_factory):
    def prepare_case(name, check):
        folder = tmp_path_factory.mktemp(name)
        return lambda: check(spark, name, folder)

    yield from run_cases_concurrently(request, prepare_case)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize(
    "check",
    [a_file_in_a_subfolder_is_taken, a_middle_file_without_a_column_stops_everything],
)
def test_reads_and_validates_all_input_files(request, file_runs, name, check):
    file_runs[request.node.nodeid].result()


@pytest.mark.parametrize(
    "wrong",
    [{"account_id": "int(account_id)"}, {"client": "struct(client.app_version)"}],
)
def test_usage_log_load_rejects_narrower_type_or_missing_field_in_middle_file(
    spark, tmp_path, output_dir, wrong
):
    data_dir = write_tables(tmp_path / "raw")
    middle_file = add_file(data_dir, "usage_log", [make_event(1, "01-01")])
    df = spark.read.parquet(str(middle_file))
    pq.write_table(
        df.selectExpr(
            *(f"{wrong.get(column, column)} AS {column}" for column in df.columns)
        ).toArrow(),
        middle_file,
    )
    add_file(data_dir, "usage_log", [make_event(2, "01-01")])
    with pytest.raises(SchemaError):
        JOBS["usage_log_load"](spark, data_dir, output_dir)
    assert Store(spark, output_dir).commits == 0
