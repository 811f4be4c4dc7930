"""Select a deterministic, stratified sample of payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import month_of
from tallymill.functions.numbers import safe_divide
from tallymill.operators.distinct import count_distinct_ids
from tallymill.operators.ranks import top_k_per_group
from tallymill.plans.inputs import deduplicate_payments, is_settled
from tallymill.sources.tables import read_table


def payment_audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25
) -> DataFrame:
    """Sample settled payments for audit, stratified by month and currency, with sampling weights.

    The payments whose IDs have the smallest SHA-256 digests are selected from each stratum, so the
    sample is reproducible and unaffected by row order or duplicates.

    Returns one row per sampled payment. ``sample_weight`` is how many of its stratum's ``stratum_size``
    payments it represents, so weighted audit results extrapolate to the whole ledger.
    """
    settled = read_table(spark, data_dir, "payments").filter(is_settled())
    # Wrapping the join key in a struct makes the join null-safe for a null currency.
    settled = settled.withColumn(
        "stratum", F.struct(month_of("paid_ts").alias("month_start"), "currency")
    )
    stratum_sizes = count_distinct_ids(settled, ["stratum"], stratum_size="payment_id")

    hash_order = [F.sha2(F.col("payment_id").cast("string"), 256), F.col("payment_id")]
    sampled = top_k_per_group(
        deduplicate_payments(settled, "stratum", "amount"),
        ["stratum"],
        hash_order,
        per_stratum,
        "draw",
    )
    weight = safe_divide("stratum_size", F.least("stratum_size", F.lit(per_stratum)))
    return sampled.join(stratum_sizes, "stratum").select(
        "payment_id",
        "stratum.*",
        "amount",
        "stratum_size",
        weight.alias("sample_weight"),
    )
