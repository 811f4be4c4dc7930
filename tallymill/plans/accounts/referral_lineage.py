"""Account referral hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.hierarchy import trace_roots
from tallymill.sources.tables import read_table


def referral_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each account to the root of its referral chain and count its descendants.

    Chains that end in a cycle, such as a self-referral, have no root and are flagged as ``looped``.

    Returns one row per account with its ``root_id``, ``chain_depth`` (distance to the root) and number
    of ``descendants`` at any depth. An account whose referrer is not in the table is itself a root.
    """
    return trace_roots(
        read_table(spark, data_dir, "accounts"), "account_id", "referrer_id"
    ).select(
        "account_id",
        F.col("root").alias("root_id"),
        F.col("depth").cast("int").alias("chain_depth"),
        "descendants",
        F.col("root").isNull().alias("looped"),
    )
