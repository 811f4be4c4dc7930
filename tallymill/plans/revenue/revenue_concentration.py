"""ABC classification of accounts by revenue share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.numbers import to_money, safe_divide
from tallymill.operators.ordered import scan_in_order, sum_after, sum_before
from tallymill.plans.inputs import read_usd_payments

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts with positive net revenue and classify them as A, B or C by cumulative share.

    An account is in class A if higher-ranked accounts make up less than 80% of the total, or else in
    class B if they make up less than 95%. The ranking is distributed across partitions.

    Returns one row per account with its ``revenue_rank`` (ties go to the lower ID) and the cumulative
    ``running_usd`` and ``running_share``, which show how much revenue depends on the largest buyers.
    """
    payments = read_usd_payments(spark, data_dir, "account_id").filter(
        all_not_null("account_id")
    )
    net_usd = F.col("net_usd")
    usd_before = to_money("usd_before")
    account_revenue = (
        payments.groupBy("account_id")
        .agg(to_money(F.sum("usd")).alias("net_usd"))
        .filter(net_usd > 0)
    )
    ranked = scan_in_order(
        account_revenue.withColumn("descending_usd", -net_usd),
        keys=[],
        order=["descending_usd", "account_id"],
        accounts_before=sum_before(F.lit(1)),
        usd_before=sum_before(net_usd),
        usd_after=sum_after(net_usd),
    )
    running_usd = usd_before + net_usd
    total_usd = running_usd + to_money("usd_after")
    abc_class = (
        F.when(100 * usd_before < CLASS_A_PERCENT * total_usd, "A")
        .when(100 * usd_before < CLASS_B_PERCENT * total_usd, "B")
        .otherwise("C")
    )
    return ranked.select(
        "account_id",
        "net_usd",
        (F.col("accounts_before") + 1).alias("revenue_rank"),
        to_money(running_usd).alias("running_usd"),
        safe_divide(running_usd, total_usd).alias("running_share"),
        abc_class.alias("abc_class"),
    )
