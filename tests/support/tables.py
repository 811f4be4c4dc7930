"""Helpers for building small raw tables. Rows are dicts, and omitted columns default to null."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.tables import TABLE_SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(12,6)": pa.decimal128(12, 6),
    "array<string>": pa.list_(pa.string()),
    "struct<platform:string,app_version:string>": pa.struct(
        {"platform": pa.string(), "app_version": pa.string()}
    ),
}


def write_tables(folder: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write every raw table under ``folder`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        for part in range(files):
            add_file(folder, name, tables.get(name, [])[part::files])
    return str(folder)


def add_file(
    folder: Path | str, name: str, rows: list[dict], subfolder: str = ""
) -> Path:
    """Append a Parquet file to a table and return the file's path."""
    target_dir = Path(table_path(folder, name), subfolder)
    target_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            column: ARROW_TYPES[sql_type]
            for column, sql_type in TABLE_SCHEMAS[name].items()
        }
    )
    file_path = target_dir / f"part-{len(list(target_dir.iterdir())):03}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), file_path)
    return file_path


def parse_ts(text: str) -> datetime:
    """Parse ``MM-DD`` and an optional time of day as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_event(event_id: int, ts: str, name: str = "page_view", **overrides) -> dict:
    defaults = {
        "event_ts": parse_ts(ts),
        "received_ts": parse_ts(ts),
        "account_id": 1,
        "device_id": "d1",
    }
    return (
        {"event_id": event_id, "event_name": name, "client": {"platform": "web"}}
        | defaults
        | overrides
    )


def make_payment(payment_id: int, ts: str, amount: str = "10.00", **overrides) -> dict:
    defaults = {
        "paid_ts": parse_ts(ts),
        "received_ts": parse_ts(ts),
        "account_id": 1,
        "status": "settled",
        "currency": "USD",
    }
    return {"payment_id": payment_id, "amount": Decimal(amount)} | defaults | overrides


def make_account(account_id: int, ts: str = "01-01", **overrides) -> dict:
    return {
        "account_id": account_id,
        "signup_ts": parse_ts(ts),
        "plan_name": "free",
    } | overrides


def make_change(
    change_id: int,
    ts: str,
    plan_name: str | None = None,
    op: str = "upsert",
    **overrides,
) -> dict:
    defaults = {
        "changed_ts": parse_ts(ts),
        "received_ts": parse_ts(ts),
        "account_id": 1,
    }
    return (
        {"change_id": change_id, "op": op, "plan_name": plan_name}
        | defaults
        | overrides
    )


def make_exposures(experiment: str, **accounts_by_arm: list) -> list[dict]:
    assignments = [
        (arm, account_id)
        for arm, account_ids in accounts_by_arm.items()
        for account_id in account_ids
    ]
    return [
        {
            "exposure_id": n,
            "exposed_ts": parse_ts("02-01"),
            "account_id": account_id,
            "experiment": experiment,
            "arm": arm,
        }
        for n, (arm, account_id) in enumerate(assignments)
    ]
