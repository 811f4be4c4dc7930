"""Weekly conversion funnel from product view to checkout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import event_name
from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import interval_days, week_of
from tallymill.functions.numbers import safe_divide
from tallymill.operators.ordered import first_after, last_before, scan_in_order
from tallymill.plans.inputs import read_valid_usage_log

FUNNEL_STEPS = ["product_view", "cart_add", "checkout"]
VIEW, CART, CHECKOUT = 1, 2, 3
SUNDAY = 6


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts per week that viewed a product, then added to the cart, then checked out.

    A funnel sequence can start at any view, has a 24-hour conversion window, and is attributed to
    the week in which it starts.

    Sequences are never enumerated: the shortest one through a cart event runs from the latest
    preceding view to the next checkout. Only a Monday cart event can also count toward the previous
    week, via the latest Sunday view. Duplicate events do not affect the result.
    """
    step, event_ts = F.col("step"), F.col("event_ts")
    log = read_valid_usage_log(spark, data_dir, "account_id").withColumn(
        "step", F.array_position(F.lit(FUNNEL_STEPS), event_name())
    )
    funnel_events = scan_in_order(
        log.filter(step > 0).select("event_id", "account_id", event_ts, step),
        ["account_id"],
        ["event_ts", "event_id"],
        last_view=last_before(F.when(step == VIEW, event_ts)),
        last_sunday_view=last_before(
            F.when((step == VIEW) & (F.weekday(event_ts) == SUNDAY), event_ts)
        ),
        next_checkout=first_after(F.when(step == CHECKOUT, event_ts)),
    )
    start_times = F.when(step == VIEW, F.array(event_ts)).when(
        step == CART, F.array("last_view", "last_sunday_view")
    )
    sequences = funnel_events.withColumn("start", F.explode(start_times)).filter(
        all_not_null("start")
    )

    def converts_within_window(step_ts: Column) -> Column:
        return (step == CART) & (step_ts <= F.col("start") + interval_days(1))

    step_reached = (
        F.when(converts_within_window(F.col("next_checkout")), CHECKOUT)
        .when(converts_within_window(event_ts), CART)
        .otherwise(VIEW)
    )
    max_steps = sequences.groupBy(
        week_of("start").alias("week_start"), "account_id"
    ).agg(F.max(step_reached).alias("reached"))
    funnel = max_steps.groupBy("week_start").agg(
        F.count("*").alias("viewed"),
        F.count_if(F.col("reached") >= CART).alias("carted"),
        F.count_if(F.col("reached") >= CHECKOUT).alias("checked_out"),
    )
    return funnel.withColumn("conversion_rate", safe_divide("checked_out", "viewed"))
