import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill import settings
from tallymill.sources.feeds import new_rows, ingest_feed
from tallymill.sources.store import Store
from tallymill.sources.tables import SchemaError, table_path
from tests.support.tables import make_account, add_file, parse_ts, write_tables

SIX_DAYS = [(day, parse_ts(f"01-0{day} 23:59:59.999999")) for day in range(1, 7)]


def run_and_collect_batches(spark, output_dir, rows, fail_on=None):
    """Ingest the rows as a feed and return the sorted IDs of each applied batch."""
    applied_batches = []

    def apply_batch(_store, batch_df):
        applied_batches.append(sorted(row.id for row in batch_df.collect()))
        if fail_on in applied_batches[-1]:
            raise InterruptedError

    feed_df = spark.createDataFrame(rows, "id bigint, received_ts timestamp_ntz")
    ingest_feed(Store(spark, output_dir), feed_df, ["id"], apply_batch)
    return applied_batches


def test_rerun_resumes_from_failed_batch(spark, output_dir):
    with pytest.raises(InterruptedError):
        run_and_collect_batches(spark, output_dir, SIX_DAYS, fail_on=5)
    assert run_and_collect_batches(spark, output_dir, SIX_DAYS) == [[5], [6]]
    assert run_and_collect_batches(spark, output_dir, SIX_DAYS) == []


def test_reprocesses_completed_day_when_row_is_added(spark, output_dir):
    assert run_and_collect_batches(spark, output_dir, SIX_DAYS) == [
        [1, 2],
        [3, 4],
        [5, 6],
    ]
    assert run_and_collect_batches(
        spark, output_dir, [*SIX_DAYS, (9, parse_ts("01-02"))]
    ) == [[2, 9]]


def test_reprocesses_day_with_same_row_count_but_different_ids(spark, output_dir):
    assert run_and_collect_batches(spark, output_dir, [(1, parse_ts("01-01"))] * 2) == [
        [1, 1]
    ]
    assert run_and_collect_batches(spark, output_dir, [(2, parse_ts("01-01"))] * 2) == [
        [2, 2]
    ]


def ingest_new_accounts(spark, data_dir, output_dir):
    with new_rows(Store(spark, output_dir), data_dir, "accounts") as accounts_df:
        return sorted(row.account_id for row in accounts_df.collect())


def test_reads_only_new_files_even_with_older_mtime(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "raw", accounts=[make_account(1)])
    assert ingest_new_accounts(spark, data_dir, output_dir) == [1]
    assert ingest_new_accounts(spark, data_dir, output_dir) == []
    os.utime(add_file(data_dir, "accounts", [make_account(2)]), (1_000, 1_000))
    assert ingest_new_accounts(spark, data_dir, output_dir) == [2]


def test_skips_processed_file_with_mtime_between_new_files(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "raw", accounts=[make_account(1)])
    assert ingest_new_accounts(spark, data_dir, output_dir) == [1]
    os.utime(add_file(data_dir, "accounts", [make_account(2)]), (1_000, 1_000))
    add_file(data_dir, "accounts", [make_account(3)])
    assert ingest_new_accounts(spark, data_dir, output_dir) == [2, 3]


def test_reprocesses_overwritten_file(spark, tmp_path, output_dir):
    table_file = Path(table_path(tmp_path, "accounts"))
    for ids in ([1], [1, 2]):
        table_file.write_bytes(
            add_file(
                tmp_path / "drafts", "accounts", [make_account(n) for n in ids]
            ).read_bytes()
        )
        assert ingest_new_accounts(spark, str(tmp_path), output_dir) == ids


def test_rejects_new_file_with_missing_column_regardless_of_file_name(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path / "raw", accounts=[make_account(1)])
    table_dir = table_path(data_dir, "accounts")
    pq.write_table(
        pq.read_table(table_dir).drop_columns("channel"),
        f"{table_dir}/the next [100%].parquet",
    )
    with pytest.raises(SchemaError, match="channel should be string but is missing"):
        ingest_new_accounts(spark, data_dir, output_dir)


def test_failed_run_does_not_mark_files_as_processed(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "raw", accounts=[make_account(1)])
    with pytest.raises(InterruptedError), new_rows(
        Store(spark, output_dir), data_dir, "accounts"
    ):
        raise InterruptedError
    assert ingest_new_accounts(spark, data_dir, output_dir) == [1]


def test_rejects_zero_feed_batches_setting(spark, output_dir):
    session = spark.newSession()
    session.conf.set(settings.FEED_BATCHES, 0)
    with pytest.raises(ValueError, match="at least 1"):
        run_and_collect_batches(session, output_dir, SIX_DAYS)
