"""Search volume and hit counts by search term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.cleaning import is_event
from tallymill.functions.columns import pushdown_barrier
from tallymill.functions.parsing import parse_json_object, extract_json_scalar
from tallymill.plans.inputs import deduplicate_events
from tallymill.sources.tables import read_table

SEARCH_PROPS_SCHEMA = "term: variant, result: struct<hits: variant>"


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, distinct devices and zero-hit searches per term.

    Terms are lowercased and trimmed, with repeated spaces collapsed and accents preserved. ``props`` must
    be a valid JSON object with a string ``term``. Hits are null unless ``result.hits`` is an integer.

    Returns one row per ``search_term``. High ``zero_hit_searches`` suggests a missing product or synonym.
    """
    usage_log = read_table(spark, data_dir, "usage_log").filter(is_event("search"))
    parsed = usage_log.withColumn(
        "search",
        pushdown_barrier(parse_json_object(F.col("props"), SEARCH_PROPS_SCHEMA)),
    )
    term = F.regexp_replace(
        F.trim(F.lower(extract_json_scalar(F.col("search.term"), "STRING"))),
        " {2,}",
        " ",
    )
    hits = extract_json_scalar(F.col("search.result.hits"), "BIGINT")
    searches = deduplicate_events(
        parsed,
        "device_id",
        pushdown_barrier(term).alias("search_term"),
        hits.alias("hits"),
    )
    return (
        searches.filter(F.col("search_term") != "")
        .groupBy("search_term")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("device_id").alias("devices"),
            F.count_if(F.col("hits") == 0).alias("zero_hit_searches"),
            F.avg("hits").alias("mean_hits"),
        )
    )
