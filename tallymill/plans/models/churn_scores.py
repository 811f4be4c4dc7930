"""Predict which active accounts will churn."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import is_event
from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import day_of
from tallymill.functions.numbers import null_to_zero, safe_divide, sum_if
from tallymill.plans.inputs import partial_event_counts
from tallymill.sources.scratch import checkpoint
from tallymill.sources.tables import read_table

PERIOD_DAYS = 28

# Training cutoffs, in days before the scoring cutoff. Each lag must be at least one period, so
# that its labels are fully observed by the scoring cutoff.
TRAINING_LAGS = (28, 35, 42)

CATEGORICAL_COLUMNS = ["plan_name", "channel"]
NUM_CATEGORY_FEATURES = 32
REGULARIZATION = 0.001


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the churn risk of accounts that were active in the four weeks before a cutoff.

    The log's last 28 days are held out, and ``churned`` is the actual outcome in that period. A
    logistic regression is trained on earlier cutoffs, so data received on or after the scoring
    cutoff cannot leak into a score.

    Returns one row per active account; ``churn_score`` is the probability of no events for four weeks.
    """
    log = read_table(spark, data_dir, "usage_log")
    last_day = log.agg(day_of(F.max("received_ts")).cast("string")).first()[0]
    cutoff = F.date_sub(F.lit(last_day).cast("date"), PERIOD_DAYS - 1)
    examples = checkpoint(
        _build_examples(log, read_table(spark, data_dir, "accounts"), cutoff)
    )
    training_set = examples.filter(F.col("lag") > 0)
    scoring_set = examples.filter(F.col("lag") == 0)

    example_count, churned_count = training_set.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if 0 < churned_count < example_count:
        scored = (
            _build_regression_pipeline()
            .fit(training_set.withColumn("label", F.col("churned").cast("double")))
            .transform(scoring_set)
        )
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        scored = scoring_set.withColumn(
            "prediction", F.lit((churned_count + 1) / (example_count + 2))
        )
    return scored.select(
        "account_id", "churned", F.col("prediction").alias("churn_score")
    )


def _build_regression_pipeline() -> Pipeline:
    """Build a logistic regression pipeline that first drops constant features.

    A constant feature, such as an unused hash bucket, would make the fit singular and its scores non-deterministic.
    """
    selector = VarianceThresholdSelector(outputCol="varying")
    logistic = GeneralizedLinearRegression(
        featuresCol="varying", family="binomial", regParam=REGULARIZATION, tol=1e-4
    )
    return Pipeline(stages=[selector, logistic])


def _build_examples(log: DataFrame, accounts: DataFrame, cutoff: Column) -> DataFrame:
    """Build ``features`` and the churn label per account and ``lag`` (days the cutoff is shifted back)."""
    lagged = _aggregate_daily_activity(log).withColumn(
        "lag", F.explode(F.lit([0, *TRAINING_LAGS]))
    )
    # An age of 1 is the day before the shifted cutoff; 0 and below are on or after it.
    lagged = lagged.withColumn("age", F.datediff(cutoff, "day") - F.col("lag"))
    activity_features = _activity_features(F.col("age"))
    churned = F.count_if(F.col("age").between(1 - PERIOD_DAYS, 0)) == 0
    account_activity = lagged.groupBy("account_id", "lag").agg(
        churned.alias("churned"),
        *(feature.alias(name) for name, feature in activity_features.items())
    )

    tenure = F.datediff(cutoff, day_of("signup_ts")) - F.col("lag")
    is_known = F.coalesce(tenure > 0, F.lit(False))
    profile_features = {
        "is_known": is_known,
        "tenure": null_to_zero(F.log1p(F.when(is_known, tenure))),
    }
    enriched = account_activity.filter(F.col("active_days") > 0).join(
        accounts, "account_id", "left"
    )
    enriched = enriched.withColumns(
        profile_features
        | {name: F.when(is_known, F.col(name)) for name in CATEGORICAL_COLUMNS}
    )

    hasher = FeatureHasher(
        inputCols=CATEGORICAL_COLUMNS,
        outputCol="categories",
        numFeatures=NUM_CATEGORY_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*activity_features, *profile_features, "categories"],
        outputCol="features",
    )
    return assembler.transform(hasher.transform(enriched)).select(
        "account_id", "lag", "churned", "features"
    )


def _aggregate_daily_activity(log: DataFrame) -> DataFrame:
    events = partial_event_counts(
        log.filter(all_not_null("account_id")),
        "account_id",
        day_of("received_ts").alias("day"),
        is_event("checkout").alias("is_checkout"),
        is_event("error").alias("is_error"),
    )
    return events.groupBy("account_id", "day").agg(
        F.sum("events").alias("events"),
        sum_if("is_checkout", "events").alias("checkouts"),
        sum_if("is_error", "events").alias("errors"),
    )


def _activity_features(age: Column) -> dict[str, Column]:
    """Return feature aggregates over an account's active days before the cutoff (positive ``age``)."""
    in_period = age.between(1, PERIOD_DAYS)
    return {
        "days_silent": F.min(F.when(in_period, age)),
        "active_days": F.log1p(F.count_if(in_period)),
        "active_days_last_week": F.log1p(F.count_if(age.between(1, 7))),
        "active_days_period_before": F.log1p(
            F.count_if(age.between(PERIOD_DAYS + 1, 2 * PERIOD_DAYS))
        ),
        "event_volume": F.log1p(sum_if(in_period, "events")),
        "checkout_volume": F.log1p(sum_if(in_period, "checkouts")),
        "error_rate": safe_divide(
            sum_if(in_period, "errors"), sum_if(in_period, "events")
        ),
    }
