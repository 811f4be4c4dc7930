"""Helpers for reading corpus tables and for schema-agnostic row filtering and column selection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import settings
from tallymill.operators.lookup import estimate_row_bytes
from tallymill.sources.files import SharedPath
from tallymill.sources.scratch import stage
from tallymill.sources.tables import table_path

ROW_GROUP_BYTES = 64 * 1024 * 1024
MIN_TASK_BYTES = 2 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``documents``, ``pages``, ``conversations``, ``embeddings`` or ``benchmark``."""
    path = SharedPath(spark, table_path(data_dir, table_name))
    df = spark.read.parquet(path.uri)
    parallelism = spark.sparkContext.defaultParallelism
    # A single small file has one row group, so it would be processed on one core unless repartitioned.
    num_partitions = (
        0
        if path.is_folder() or path.size() > ROW_GROUP_BYTES
        else min(path.size() // MIN_TASK_BYTES, parallelism)
    )
    return df.repartition(num_partitions) if num_partitions > 1 else df


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def valid_utf8_column(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(quoted_column(name).cast("string"))


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, compared case-insensitively as in Spark."""
    excluded = {name.lower() for name in names}
    return [quoted_column(name) for name in df.columns if name.lower() not in excluded]


def filter_by_ids(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows, using the only column of ``ids_df`` as the join key.

    The ids are counted to estimate their size. If they fit within ``spark.tallymill.broadcastMaxBytes``,
    they are broadcast to avoid shuffling the wide rows; otherwise a shuffle hash join is used.
    """
    [join_key] = ids_df.columns
    ids_df = stage(ids_df.distinct())
    can_broadcast = ids_df.count() * estimate_row_bytes(1) <= settings.get(
        df.sparkSession, settings.BROADCAST_MAX_BYTES
    )
    return df.join(
        ids_df.hint("broadcast" if can_broadcast else "shuffle_hash"),
        df[join_key] == ids_df[join_key],
        how,
    )
