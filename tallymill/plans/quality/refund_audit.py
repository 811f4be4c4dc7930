"""Audit of refunds against prior purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.numbers import to_money
from tallymill.operators.ordered import Timeline, last_before, min_before, sum_before
from tallymill.plans.inputs import deduplicate_payments, is_settled
from tallymill.sources.tables import read_table

REFUND_MATCH_KEYS = ["account_id", "product_id", "currency"]


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each refund against the refundable balance for its account, product and currency.

    ``refundable`` is prior purchases minus prior refunds, and ``purchase_id`` identifies the latest
    prior purchase. The verdict is ``no_purchase`` if there is none, ``exceeds`` if the refund is larger
    than the balance, and ``covered`` otherwise. The balance is floored at zero, so an excess refund is
    flagged once and does not affect later refunds. Guest refunds cannot be matched to purchases and
    are excluded.
    """
    amount = F.col("amount")
    payments = read_table(spark, data_dir, "payments").filter(
        is_settled() & all_not_null(*REFUND_MATCH_KEYS) & (amount != 0)
    )
    deduplicated = deduplicate_payments(payments, *REFUND_MATCH_KEYS, "paid_ts", amount)
    timeline = Timeline(deduplicated, REFUND_MATCH_KEYS, ["paid_ts", "payment_id"])
    purchase_id = last_before(F.when(amount > 0, F.col("payment_id")))
    running_totals = timeline.scan(
        timeline.rows, purchase_id=purchase_id, net=sum_before(amount)
    )
    # A running sum floored at zero equals the plain running sum minus its running minimum.
    refundable = to_money(F.col("net") - F.least("net", "lowest"))
    balances = timeline.scan(running_totals, lowest=min_before("net")).withColumn(
        "refundable", refundable
    )
    verdict = (
        F.when(F.col("purchase_id").isNull(), "no_purchase")
        .when(-amount > F.col("refundable"), "exceeds")
        .otherwise("covered")
    )
    return balances.filter(amount < 0).select(
        *deduplicated.columns, "purchase_id", "refundable", verdict.alias("verdict")
    )
