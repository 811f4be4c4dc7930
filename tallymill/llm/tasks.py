"""Helpers for running NumPy code in Spark tasks, on Arrow batches sliced to bound memory usage."""

import io
import uuid
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallymill
from tallymill.llm.tables import columns_except
from tallymill.sources.files import SharedPath
from tallymill.sources.scratch import new_scratch_path

SLICE_BYTES = 384 * 1024
ROW_OVERHEAD_BYTES = 128
LIST_ITEM_BYTES = 8
LARGEST_REUSED_BYTES = 24 * 1024 * 1024

ColumnBatch = dict[str, pa.Array | np.ndarray | list]


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most one row plus roughly ``slice_bytes``."""
    _raise_mmap_threshold()
    for batch in filter(len, batches):
        row_sizes = sum(
            map(_value_bytes, batch.columns), np.full(len(batch), ROW_OVERHEAD_BYTES)
        )
        split_points = np.flatnonzero(np.diff(np.cumsum(row_sizes) // slice_bytes)) + 1
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over rows as dictionaries, converting one slice at a time."""
    return (row for batch in slice_batches(batches) for row in batch.to_pylist())


def rows_to_batches(rows: Iterable[dict]) -> Iterator[ColumnBatch]:
    """Convert rows with the same fields into columnar batches of roughly ``SLICE_BYTES`` each."""
    columns, batch_bytes = defaultdict(list), 0
    for row in rows:
        batch_bytes += ROW_OVERHEAD_BYTES
        for name, value in row.items():
            columns[name].append(value)
            batch_bytes += len(value) if isinstance(value, (str, bytes)) else 0
        if batch_bytes >= SLICE_BYTES:
            yield dict(columns)
            columns, batch_bytes = defaultdict(list), 0
    if columns:
        yield dict(columns)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It may yield any number of column batches matching ``schema``."""
    arrow_schema = _prepare_arrow_task(rows, schema)

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return rows.mapInArrow(_copy_function_name(func, wrapper), schema)


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but grouped by ``key``. Groups are streamed and need not fit in memory."""
    arrow_schema = _prepare_arrow_task(rows, schema)

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict(func(batches), arrow_schema)

    return rows.groupBy(key).applyInArrow(_copy_function_name(func, wrapper), schema)


def add_columns(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``func`` to slices of ``inputs``.

    Only the input columns are serialised to Python. Existing columns with the same names are replaced.
    """
    arrow_schema = _prepare_arrow_task(rows, schema)

    def wrapper(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, structs), slice_bytes
        ):
            yield pa.RecordBatch.from_pydict(
                func(batch), arrow_schema
            ).to_struct_array()

    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))
    output_struct = F.arrow_udf(_copy_function_name(func, wrapper), schema)(
        input_struct
    )
    # Wrap the UDF in a generator (inline) so that a filter on the new columns cannot make Spark evaluate it twice.
    return rows.select(
        *columns_except(rows, *arrow_schema.names), F.inline(F.array(output_struct))
    )


@cache
def _raise_mmap_threshold() -> None:
    """Allocate and free a large block so that the C allocator reuses smaller ones instead of calling mmap per array."""
    np.empty(LARGEST_REUSED_BYTES, np.uint8)


def _value_bytes(values: pa.Array) -> np.ndarray | int:
    if isinstance(values, (pa.ListArray, pa.LargeListArray)):
        return LIST_ITEM_BYTES * values.value_lengths().fill_null(0).to_numpy().astype(
            np.int64
        )
    if isinstance(
        values,
        (pa.StringArray, pa.LargeStringArray, pa.BinaryArray, pa.LargeBinaryArray),
    ):
        return pc.binary_length(values).fill_null(0).to_numpy()
    return 0


def _copy_function_name(func: Callable, wrapper: Callable) -> Callable:
    """Name ``wrapper`` after ``func`` so that query plans show which step a Python operator runs."""
    wrapper.__name__ = func.__name__.lstrip("_")
    return wrapper


def _prepare_arrow_task(rows: DataFrame, schema: str) -> pa.Schema:
    _ship_package(rows.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it was imported from an archive and so shipped with the job."""
    package_dir = Path(tallymill.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = SharedPath(
        spark, f"{new_scratch_path(spark, 'code')}/tallymill-{uuid.uuid4().hex}.zip"
    )
    zip_path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
