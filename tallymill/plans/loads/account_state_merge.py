"""Maintain current account state from a change feed with late and out-of-order records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.inputs import is_effective_change
from tallymill.sources.feeds import new_rows, ingest_feed
from tallymill.sources.incremental import lookup_stored_rows
from tallymill.sources.store import Store, Table

ACCOUNT_STATES = Table(
    "account_states",
    """account_id bigint, signup_ts timestamp_ntz, plan_name string, country string,
    updated_ts timestamp_ntz, change_id bigint, deleted boolean""",
    key="account_id",
)


def account_state_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the account state table and return the open accounts.

    Each row stores the timestamp and id of its latest change, and deleted accounts remain as
    tombstones. The latest change therefore wins regardless of arrival order, replays are idempotent,
    and a stale update never restores a deleted account. A batch writes only the accounts it changes.

    Returns one row per ``account_id``, with the ``plan_name``, ``country`` and timestamp (``updated_ts``)
    of its latest change. ``signup_ts`` is null for accounts that appear only in the change feed.
    """
    store = Store(spark, output_dir)
    with new_rows(store, data_dir, "accounts") as accounts, new_rows(
        store, data_dir, "account_changes"
    ) as changes:
        if not accounts.isEmpty():
            merge_signups(store, accounts)
        ingest_feed(store, changes, ["change_id"], merge_changes)
    return read_current_accounts(store)


def read_current_accounts(store: Store) -> DataFrame:
    open_accounts = store.read(ACCOUNT_STATES).filter(~F.col("deleted"))
    return open_accounts.select(
        "account_id", "signup_ts", "plan_name", "country", "updated_ts"
    )


def merge_signups(store: Store, accounts: DataFrame) -> None:
    state_columns = {
        "updated_ts": F.col("signup_ts"),
        "change_id": F.lit(None).cast("bigint"),
        "deleted": F.lit(False),
    }
    _upsert_account_states(store, accounts.withColumns(state_columns))


def merge_changes(store: Store, changes: DataFrame) -> None:
    state_columns = {
        "signup_ts": F.lit(None).cast("timestamp_ntz"),
        "updated_ts": F.col("changed_ts"),
        "deleted": F.col("op") == "delete",
    }
    _upsert_account_states(
        store, changes.filter(is_effective_change()).withColumns(state_columns)
    )


def _upsert_account_states(store: Store, updates: DataFrame) -> None:
    """Upsert accounts for which ``updates`` contains a new sign-up or a change newer than the stored one."""
    stored = lookup_stored_rows(
        store, ACCOUNT_STATES, updates, "account_id"
    ).withColumn("is_stored", F.lit(True))
    is_change = F.col("change_id").isNotNull().alias("is_change")
    state = F.struct(
        is_change, "updated_ts", "change_id", "deleted", "plan_name", "country"
    )

    def get_latest_state(condition: Column) -> Column:
        return F.struct(
            *(
                F.max(F.when(condition, F.col(name))).alias(name)
                for name in ("signup_ts", "state")
            )
        )

    by_account = (
        stored.unionByName(updates, allowMissingColumns=True)
        .withColumn("state", state)
        .groupBy("account_id")
    )
    merged = by_account.agg(
        get_latest_state(F.lit(True)).alias("after"),
        get_latest_state(F.col("is_stored")).alias("before"),
    )
    changed = merged.filter(F.col("after") != F.col("before"))
    store.upsert(
        ACCOUNT_STATES, changed.select("account_id", "after.signup_ts", "after.state.*")
    )
