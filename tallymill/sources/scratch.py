"""Intermediate results materialized on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.files import SharedPath

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_stage_folders: ContextVar[list["_OwnFolder"]] = ContextVar("stages_of_block")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may go without."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    active_dir = context.getCheckpointDir()
    if not (configured_dir or active_dir or context.master.startswith("local")):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    root = configured_dir or active_dir or _get_local_temp_dir().name
    if not (active_dir and SharedPath(spark, root).holds(active_dir)):
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/tallymill/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Intended for aggregates reused by several branches of a plan."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` as Parquet, retained until the application exits.

    This costs slightly more than :func:`checkpoint` and suits large results and loops: counts come
    from the footers, reads get column pruning, and size estimates are reset from the actual files.
    """
    folder = _OwnFolder(
        df.sparkSession, f"{get_scratch_root(df.sparkSession)}/tallymill", "stage"
    )
    df.write.parquet(folder.uri, mode="errorifexists")
    folder.remove_at_exit()
    _scoped_stage_folders.get([]).append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder.uri)


def staged_row_number() -> Column:
    """Return a staged row's index in its file. It distinguishes duplicates and is stable across task retries."""
    return F.col("_metadata.row_index")


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """On exit, delete what :func:`stage` wrote in this context, so streams do not accumulate scratch files."""
    folders: list[_OwnFolder] = []
    token = _scoped_stage_folders.set(folders)
    try:
        yield
    finally:
        _scoped_stage_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[SharedPath]:
    """Yield a temporary path under ``parent`` that is hidden from readers and deleted when the context exits."""
    folder = _OwnFolder(spark, parent, "_draft")
    try:
        yield folder
    finally:
        folder.remove()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the local fallback for shared storage, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tallymill-", ignore_cleanup_errors=True)


class _OwnFolder(SharedPath):
    """A new, randomly named folder that this object owns and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
