"""Maintain account plan history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.ordered import Timeline, first_after, last_before
from tallymill.plans.inputs import build_plan_entries
from tallymill.sources.feeds import new_rows, ingest_feed
from tallymill.sources.incremental import lookup_stored_rows
from tallymill.sources.store import Store, Table

ENTRY_KEY = ["account_id", "change_id"]

PLAN_ENTRIES = Table(
    "plan_entries",
    "account_id bigint, entry_ts timestamp_ntz, change_id bigint, closed boolean, plan_name string",
)
PLAN_HISTORY = Table(
    "plan_history",
    "account_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, plan_name string, is_current boolean",
    key="account_id",
)


def account_plan_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the validity intervals during which each account was open on a given plan.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive and null for the current interval. Sign-ups
    and changes are ingested in batches and stored alongside the history, because a change that was a
    no-op on arrival can become a transition once a late-arriving change is inserted before it.

    For point-in-time reporting by ``plan_name``, join facts on ``account_id`` and the validity interval.
    ``is_current`` flags the open-ended interval.
    """
    store = Store(spark, output_dir)
    with new_rows(store, data_dir, "accounts") as accounts, new_rows(
        store, data_dir, "account_changes"
    ) as changes:
        ingest_feed(
            store, build_plan_entries(accounts, changes), ENTRY_KEY, merge_entries
        )
    return store.read(PLAN_HISTORY)


def merge_entries(store: Store, batch: DataFrame) -> None:
    """Rebuild history for the batch's accounts only. New entries superseded at the same timestamp are dropped."""
    stored = lookup_stored_rows(store, PLAN_ENTRIES, batch, "account_id").withColumn(
        "is_stored", F.lit(True)
    )
    timeline = build_plan_timeline(
        stored.unionByName(batch, allowMissingColumns=True), "is_stored"
    )
    store.append(
        PLAN_ENTRIES,
        timeline.rows.filter(F.col("is_stored").isNull()).select("*", "state.*"),
    )

    transitions = timeline.scan(
        find_plan_transitions(timeline), valid_to=first_after("entry_ts")
    )
    # Write closures as tombstones, so an account's stale history is removed even if no intervals remain.
    store.upsert(
        PLAN_HISTORY,
        transitions.select(
            "account_id",
            F.col("entry_ts").alias("valid_from"),
            "valid_to",
            "state.plan_name",
            F.col("valid_to").isNull().alias("is_current"),
            F.col("state.closed").alias("withdrawn"),
        ),
    )


def build_plan_timeline(entries: DataFrame, *extra_columns: str) -> Timeline:
    """Build a timeline of ``state`` and ``extra_columns``, keeping the highest ``change_id`` per account and timestamp."""
    latest_entry = F.max(
        F.struct(
            "change_id", F.struct("closed", "plan_name").alias("state"), *extra_columns
        )
    ).alias("winner")
    states = (
        entries.groupBy("account_id", "entry_ts")
        .agg(latest_entry)
        .select("account_id", "entry_ts", "winner.*")
    )
    return Timeline(states, ["account_id"], ["entry_ts"])


def find_plan_transitions(timeline: Timeline) -> DataFrame:
    """Return rows where an account's ``state`` (``closed``, ``plan_name``) differs from the ``previous`` one."""
    with_previous = timeline.scan(timeline.rows, previous=last_before("state"))
    return with_previous.filter(~F.col("state").eqNullSafe(F.col("previous")))
