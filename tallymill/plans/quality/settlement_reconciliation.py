"""Reconciliation of the payment ledger with the provider's settlement files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.numbers import MONEY_TYPE, null_to_zero
from tallymill.plans.inputs import deduplicate_payments, is_settled
from tallymill.plans.loads.settlement_file_load import read_provider_entries
from tallymill.sources.scratch import stage
from tallymill.sources.store import publish
from tallymill.sources.tables import read_table


def settlement_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile ledger and provider entries by ``provider_ref`` and publish the mismatches.

    Payments and resent settlement lines are deduplicated. Malformed lines are excluded; the
    settlement load quarantines them.

    Returns each side's count and amount, and the first ``outcome`` that applies: ``ledger_only``,
    ``provider_only``, ``duplicate``, ``currency_differs``, ``amount_differs`` or ``matched``.
    """
    dedup_keys = ["provider_ref", "amount", "currency"]
    payments = read_table(spark, data_dir, "payments").filter(
        is_settled() & all_not_null(*dedup_keys)
    )
    ledger = _aggregate_by_provider_ref(
        deduplicate_payments(payments, *dedup_keys), "ledger", "amount"
    )
    provider = _aggregate_by_provider_ref(
        read_provider_entries(spark, data_dir), "provider", "gross"
    )

    reconciled = stage(
        ledger.join(provider, "provider_ref", "full").select(
            "provider_ref",
            null_to_zero("ledger_count").alias("ledger_count"),
            null_to_zero("provider_count").alias("provider_count"),
            "ledger_amount",
            "provider_amount",
            _reconciliation_status().alias("outcome"),
        )
    )
    publish(
        reconciled.filter(F.col("outcome") != "matched"),
        output_dir,
        "settlement_exceptions",
    )
    return reconciled


def _aggregate_by_provider_ref(
    entries: DataFrame, prefix: str, amount_col: str
) -> DataFrame:
    """Aggregate to one row per ``provider_ref``. The currency is only meaningful for single-entry groups."""
    return entries.groupBy("provider_ref").agg(
        F.count("*").alias(f"{prefix}_count"),
        F.sum(amount_col).cast(MONEY_TYPE).alias(f"{prefix}_amount"),
        F.min("currency").alias(f"{prefix}_currency"),
    )


def _reconciliation_status() -> Column:
    return (
        F.when(F.col("provider_count").isNull(), "ledger_only")
        .when(F.col("ledger_count").isNull(), "provider_only")
        .when(F.greatest("ledger_count", "provider_count") > 1, "duplicate")
        .when(
            F.col("ledger_currency") != F.col("provider_currency"), "currency_differs"
        )
        .when(F.col("ledger_amount") != F.col("provider_amount"), "amount_differs")
        .otherwise("matched")
    )
