"""Segment accounts by shopping behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import event_name
from tallymill.functions.columns import all_not_null
from tallymill.functions.numbers import sum_if
from tallymill.plans.inputs import partial_event_counts
from tallymill.sources.scratch import checkpoint, stage
from tallymill.sources.tables import read_table

# Events used as clustering features, mapped to their count columns.
EVENT_COUNT_COLUMNS = {
    "page_view": "page_views",
    "search": "searches",
    "product_view": "product_views",
    "cart_add": "cart_adds",
    "checkout": "checkouts",
}

MIN_INIT_RUNS = 2
MAX_INIT_RUNS = 20


def account_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster accounts into segments (five by default) by their view, search, cart-add and checkout counts.

    K-means runs on log-transformed counts so that very active accounts do not dominate the result.
    Segments are numbered from the least active to the most.

    Returns one row per account with events, holding its five counts and its ``segment_id``.
    """
    log = read_table(spark, data_dir, "usage_log").filter(all_not_null("account_id"))
    events = partial_event_counts(log, "account_id", event_name().alias("name"))
    counts = [
        sum_if(F.col("name") == event, "events").alias(column)
        for event, column in EVENT_COUNT_COLUMNS.items()
    ]
    accounts = stage(events.groupBy("account_id").agg(*counts))

    columns = list(EVENT_COUNT_COLUMNS.values())
    features = array_to_vector(F.array(*map(F.log1p, columns))).alias("features")
    # Many accounts have identical counts, so train on distinct points weighted by frequency.
    points = checkpoint(accounts.groupBy(*columns).count().select(features, "count"))
    point_count = points.count()
    if point_count < 2:
        return accounts.withColumn("segment_id", F.lit(0))

    model = _fit_best_model(points, min(segments, point_count))
    sort_keys = [(centroid.sum(), *centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(sort_keys).index(key) for key in sort_keys])
    clustered = model.transform(accounts.select("*", features))
    return clustered.select(
        *accounts.columns, segment_ids[F.col("prediction")].alias("segment_id")
    )


def _fit_best_model(points: DataFrame, k: int) -> KMeansModel:
    """Fit several seeds and return the model with the most non-empty clusters, then the lowest cost.

    Seeds beyond ``MIN_INIT_RUNS`` are tried only while every model so far has an empty cluster.
    """
    best_model, best_score = None, None
    for seed in range(MAX_INIT_RUNS):
        model = KMeans(k=k, seed=seed, weightCol="count", maxIter=100, tol=1e-3).fit(
            points
        )
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        score = (non_empty_clusters, -model.summary.trainingCost)
        if best_model is None or score > best_score:
            best_model, best_score = model, score
        if seed + 1 >= MIN_INIT_RUNS and best_score[0] == k:
            break
    return best_model
