"""Payment provider fees and settlement times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import day_of, month_of
from tallymill.functions.numbers import to_money, safe_divide, sum_if, sums
from tallymill.plans.inputs import is_settled
from tallymill.plans.loads.settlement_file_load import read_provider_entries
from tallymill.sources.tables import read_table


def settlement_fee_report(
    spark: SparkSession, data_dir: str, agreed_days: int = 3
) -> DataFrame:
    """Report the provider's fees and days to settle, per settlement month and currency.

    ``fee_rate`` is fees divided by absolute payment volume, including refunds. Days are measured from the
    first settled payment with the same ``provider_ref``; ``overdue_lines`` counts lines that exceeded
    ``agreed_days``. Lines with no ledger match count towards the totals but not the timing metrics.
    """
    # Pre-aggregate both sides by provider_ref so a heavily reused reference cannot cause join fan-out.
    settlements = (
        read_provider_entries(spark, data_dir)
        .groupBy("provider_ref", "settled_on", "currency")
        .agg(
            F.count("*").alias("lines"),
            *sums("gross", "fee"),
            F.sum(F.abs("gross")).alias("moved")
        )
    )
    payments = read_table(spark, data_dir, "payments").filter(is_settled())
    first_payment_dates = payments.groupBy("provider_ref").agg(
        F.min(day_of("paid_ts")).alias("paid_on")
    )

    days_to_settle = F.datediff("settled_on", "paid_on")
    matched_lines = sum_if(all_not_null("paid_on"), "lines")
    return (
        settlements.join(first_payment_dates, "provider_ref", "left")
        .groupBy(month_of("settled_on").alias("month_start"), "currency")
        .agg(
            F.sum("lines").alias("line_count"),
            to_money(F.sum("gross")).alias("gross"),
            to_money(F.sum("fee")).alias("fees"),
            safe_divide(F.sum("fee"), F.sum("moved")).alias("fee_rate"),
            matched_lines.alias("known_lines"),
            safe_divide(F.sum(days_to_settle * F.col("lines")), matched_lines).alias(
                "mean_days"
            ),
            sum_if(days_to_settle > agreed_days, "lines").alias("overdue_lines"),
        )
    )
