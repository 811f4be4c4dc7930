import pyarrow.parquet as pq
import pytest

from tallymill.plans.accounts.account_erasure import ERASED_COLUMNS, account_erasure
from tallymill.sources.store import Store
from tallymill.sources.tables import read_table
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    make_account,
    add_file,
    make_change,
    make_event,
    make_exposures,
    make_payment,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write tables where account 1 has been closed for exactly 30 days, account 2 for one second less, and account 3 was reopened."""
    closures = [(1, "01-01"), (2, "01-01 00:00:01"), (3, "01-01")]
    changes = [make_change(n, time, op="delete", account_id=n) for n, time in closures]
    visits = [
        (1, "own"),
        (None, "own"),
        (1, "shared"),
        (2, "shared"),
        (None, "shared"),
        (1, None),
        (None, None),
    ]
    input_dir = write_tables(
        tmp_path / "raw",
        account_changes=[
            *changes,
            make_change(4, "01-01", account_id=3),
            make_change(5, "01-31", op="touch"),
        ],
        usage_log=[
            make_event(n, "01-01", account_id=account_id, device_id=device)
            for n, (account_id, device) in enumerate(visits)
        ]
        * 2,
        exposures=make_exposures("banner", b=[1, 2, None]),
        payments=[make_payment(1, "01-01"), make_payment(2, "01-01", account_id=2)],
    )
    accounts_file = add_file(
        input_dir,
        "accounts",
        [
            make_account(n, referrer_id=referrer)
            for n, referrer in {1: 1, 2: 1, 3: 2}.items()
        ],
    )
    pq.write_table(
        pq.read_table(accounts_file).append_column("note", [["a", "b", "c"]]),
        accounts_file,
    )
    return input_dir


def test_erases_eligible_accounts_from_all_tables_idempotently(
    spark, data_dir, output_dir
):
    for _ in range(2):
        audit_rows, store = collect_sorted_rows(
            account_erasure(spark, data_dir, output_dir)
        ), Store(spark, output_dir)
        assert (
            audit_rows
            == collect_sorted_rows(store.read("erasure_record"))
            == [
                ("account_changes", 5, 2, 0, 3, 2),
                ("accounts", 3, 1, 1, 2, 2),
                ("exposures", 3, 1, 0, 2, 1),
                ("payments", 2, 0, 1, 2, 1),
                ("usage_log", 14, 8, 0, 6, 1),
            ]
        )
        assert collect_sorted_rows(
            store.read("accounts").select("note", "referrer_id")
        ) == [("b", None), ("c", 2)]
        assert collect_sorted_rows(
            store.read("payments").select("account_id", "amount")
        ) == [(2, 10), (None, 10)]
        assert sorted(row.event_id for row in store.read("usage_log").collect()) == [
            3,
            3,
            4,
            4,
            6,
            6,
        ]
    for table_name in ERASED_COLUMNS:
        assert (
            store.read(table_name).dtypes
            == read_table(spark, data_dir, table_name, extra=True).dtypes
        )


def test_incomplete_erasure_fails_without_publishing(
    spark, data_dir, output_dir, monkeypatch
):
    def replace_with_unerased_accounts(
        store, table, rows, original_replace=Store.replace
    ):
        raw_accounts = read_table(spark, data_dir, "accounts", extra=True)
        return original_replace(
            store, table, raw_accounts if table.name == "accounts" else rows
        )

    monkeypatch.setattr(Store, "replace", replace_with_unerased_accounts)
    with pytest.raises(RuntimeError, match="left in accounts"):
        account_erasure(spark, data_dir, output_dir)
    assert not Store(spark, output_dir).tables
