"""Write copies of the raw tables with closed accounts erased after their retention period."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null, scalar_aggregate
from tallymill.functions.dates import interval_days
from tallymill.functions.numbers import sums
from tallymill.operators.lookup import lookup_join, estimate_row_bytes
from tallymill.plans.inputs import is_effective_change
from tallymill.sources.scratch import short_lived_stages, stage
from tallymill.sources.store import Store, Table, get_schema_ddl
from tallymill.sources.tables import read_table

# Per table: (column where a due account id deletes the row, column where a due account id is set to null).
ERASED_COLUMNS = {
    "accounts": ("account_id", "referrer_id"),
    "account_changes": ("account_id", None),
    "usage_log": ("account_id", None),
    "exposures": ("account_id", None),
    "payments": (None, "account_id"),
}
COUNT_COLUMNS = [
    "rows_read",
    "rows_removed",
    "rows_masked",
    "rows_kept",
    "accounts_kept",
]
ERASURE_RECORD = Table(
    "erasure_record",
    f"table_name string, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}",
)


def account_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    closed_days: int = 30,
) -> DataFrame:
    """Write copies of five tables without the accounts due for erasure, and return audit counts.

    An account is due if its latest change is a delete at least ``closed_days`` days before the feed's
    latest ``received_ts``. Its rows are removed, as are signed-out events from devices used only by due
    accounts. Payments and referred accounts are kept, with the payer or referrer set to null. The
    input is not modified.

    The copies are checked for remaining due accounts, then published in one commit with the returned audit
    record: ``rows_read``, ``rows_removed``, ``rows_masked``, ``rows_kept`` and ``accounts_kept`` per ``table_name``.
    """
    store = Store(spark, output_dir)
    with short_lived_stages():
        due_accounts = _DueAccounts(
            read_table(spark, data_dir, "account_changes"), closed_days
        )
        table_counts = [
            _erase_from_table(
                store, name, read_table(spark, data_dir, name, extra=True), due_accounts
            )
            for name in ERASED_COLUMNS
        ]
        audit_record = stage(reduce(DataFrame.union, table_counts))
        if (
            failed_tables := audit_record.filter(F.col("due_ids") > 0)
            .select("table_name")
            .collect()
        ):
            raise RuntimeError(
                f"Due accounts are left in {', '.join(row.table_name for row in failed_tables)}"
            )
        store.replace(ERASURE_RECORD, audit_record)
    store.commit()
    return store.read(ERASURE_RECORD)


class _DueAccounts:
    def __init__(self, changes: DataFrame, closed_days: int):
        latest_change = F.max(F.struct("changed_ts", "change_id", "op")).alias("last")
        closed_accounts = (
            changes.filter(is_effective_change())
            .groupBy("account_id")
            .agg(latest_change)
            .filter("last.op = 'delete'")
        )
        cutoff_ts = scalar_aggregate(changes, F.max("received_ts")) - interval_days(
            closed_days
        )
        self._ids = stage(
            closed_accounts.filter(F.col("last.changed_ts") <= cutoff_ts).select(
                "account_id", F.lit(True)
            )
        )
        self._bytes = self._ids.count() * estimate_row_bytes(2)

    def flag(self, df: DataFrame, id_column: str | None, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` that is true where ``id_column`` refers to an account due for erasure."""
        if id_column is None:
            return df.withColumn(flag_column, F.lit(False))
        return lookup_join(
            df,
            self._ids.toDF(id_column, flag_column),
            id_column,
            known_bytes=self._bytes,
        ).fillna({flag_column: False})


def _erase_from_table(
    store: Store, table_name: str, source_df: DataFrame, due_accounts: _DueAccounts
) -> DataFrame:
    """Write one table's sanitized copy and return its audit row, including the count of remaining ``due_ids``."""
    delete_key, mask_column = ERASED_COLUMNS[table_name]
    is_removed = F.col("_removed")
    is_masked = F.col("_masked")

    def add_erasure_flags(df: DataFrame) -> DataFrame:
        return due_accounts.flag(
            due_accounts.flag(df, delete_key, "_removed"), mask_column, "_masked"
        )

    flagged_df = (
        _flag_exclusive_device_rows(add_erasure_flags(source_df))
        if table_name == "usage_log"
        else add_erasure_flags(source_df)
    )
    sanitized_df = flagged_df.filter(~is_removed).withColumns(
        {mask_column: F.when(~is_masked, F.col(mask_column))} if mask_column else {}
    )
    written_df = store.replace(
        Table(table_name, get_schema_ddl(source_df)), sanitized_df
    ).rows

    input_metrics = flagged_df.select(
        F.lit(1), is_removed, is_masked & ~is_removed
    ).toDF(*COUNT_COLUMNS[:3])
    output_metrics = (
        add_erasure_flags(written_df)
        .select(F.lit(1), "account_id", is_removed | is_masked)
        .toDF("rows_kept", "account_id", "due_ids")
    )
    return input_metrics.unionByName(output_metrics, allowMissingColumns=True).agg(
        F.lit(table_name).alias("table_name"),
        *sums("rows_read", "rows_kept"),
        *(
            F.count_if(flag).alias(flag)
            for flag in ("rows_removed", "rows_masked", "due_ids")
        ),
        F.count_distinct("account_id").alias("accounts_kept"),
    )


def _flag_exclusive_device_rows(usage_log: DataFrame) -> DataFrame:
    """Also flag signed-out rows for removal if only due accounts have signed in on their device."""
    signed_in = usage_log.filter(all_not_null("account_id", "device_id"))
    exclusive_devices = stage(
        signed_in.groupBy("device_id")
        .agg(F.bool_and("_removed").alias("_own"))
        .filter("_own")
    )
    is_traceable = F.col("account_id").isNull() & F.col("_own").isNotNull()
    return lookup_join(usage_log, exclusive_devices, "device_id").withColumn(
        "_removed", F.col("_removed") | is_traceable
    )
