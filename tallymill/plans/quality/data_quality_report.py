"""Evaluate the data quality rules that the raw tables should meet before reports run."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.numbers import sum_if, sums
from tallymill.operators.distinct import count_distinct_ids
from tallymill.sources.store import publish
from tallymill.sources.tables import read_table


def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerated_percent: float = 1.0,
) -> DataFrame:
    """Count duplicate, incomplete, invalid and orphaned rows, by rule.

    Rows are not deduplicated first. A rule passes if at most ``tolerated_percent`` of its table's rows
    violate it. The results are stored whether or not the rules pass; ``tallymill check`` acts on them.

    Returns one row per ``rule_name``, with ``checked`` and ``failed`` row counts and a ``passed`` flag.
    """
    log, payments, accounts, product_tree = (
        read_table(spark, data_dir, name)
        for name in ("usage_log", "payments", "accounts", "product_tree")
    )
    account_ids = accounts.select("account_id")
    node_ids = product_tree.select("node_id")
    results = [
        _evaluate_rules(
            log,
            log_repeat=_count_duplicates(log, "event_id"),
            log_no_time=F.count_if(F.col("event_ts").isNull()),
            log_negative_response=F.count_if(F.col("response_ms") < 0),
            log_bad_country=F.count("*")
            - F.count_if(F.col("country").rlike(r"\A[A-Z]{2}\z")),
            log_orphan=_count_orphans(log, "account_id", account_ids),
        ),
        _evaluate_rules(
            payments,
            pay_repeat=_count_duplicates(payments, "payment_id"),
            pay_no_amount=F.count_if(F.col("amount").isNull()),
            pay_orphan=_count_orphans(payments, "account_id", account_ids),
            pay_unknown_product=_count_orphans(payments, "product_id", node_ids),
            pay_shared_ref=_count_rows_with_shared_value(
                payments, "provider_ref", "payment_id"
            ),
        ),
        _evaluate_rules(
            accounts,
            account_orphan=_count_orphans(accounts, "referrer_id", account_ids),
            account_self_referral=F.count_if(
                F.col("referrer_id") == F.col("account_id")
            ),
        ),
    ]
    passed = 100 * F.col("failed") <= tolerated_percent * F.col("checked")
    return publish(
        reduce(DataFrame.union, results).withColumn("passed", passed),
        output_dir,
        "data_quality",
    )


def _evaluate_rules(df: DataFrame, **rules: Column) -> DataFrame:
    """Return one row per rule. Each rule is an aggregate over ``df`` that counts violating rows."""
    counts = df.agg(
        F.count("*").alias("checked"),
        *(rule.alias(name) for name, rule in rules.items())
    )
    return counts.unpivot("checked", list(rules), "rule_name", "failed").select(
        "rule_name", "checked", "failed"
    )


def _count_duplicates(df: DataFrame, id_column: str) -> Column:
    return F.count("*") - count_distinct_ids(df, [], ids=id_column).scalar()


def _count_orphans(df: DataFrame, foreign_key: str, known_ids: DataFrame) -> Column:
    """Count rows whose non-null foreign key is not in ``known_ids``, pre-aggregating to avoid join skew."""
    key_counts = df.filter(all_not_null(foreign_key)).groupBy(foreign_key).count()
    return (
        key_counts.join(known_ids.toDF(foreign_key), foreign_key, "left_anti")
        .agg(*sums("count"))
        .scalar()
    )


def _count_rows_with_shared_value(df: DataFrame, column: str, id_column: str) -> Column:
    is_shared = F.min(id_column) < F.max(id_column)
    value_counts = (
        df.filter(all_not_null(column))
        .groupBy(column)
        .agg(is_shared.alias("shared"), F.count("*").alias("uses"))
    )
    return value_counts.agg(sum_if("shared", "uses")).scalar()
