"""Utilities for running vectorized code over a text column in size-limited batches."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20

T = TypeVar("T")
Columns = Sequence[pa.Array | np.ndarray | list]


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls `factory` once per Python worker, so a job's tasks share models and caches."""
    # Each worker has its own copy of a broadcast variable and releases it when it moves to another job.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            # Reference cycles can keep models and caches from earlier jobs alive after their broadcast is released.
            gc.collect()
            release_memory()
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def release_memory() -> None:
    """Release freed memory to the OS. Arrow and libc keep separate pools and cannot reuse each other's memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def annotate(
    df: DataFrame,
    source: Column,
    schema: str,
    annotator_factory: Callable[[], Callable[[pa.Array], Columns]],
) -> DataFrame:
    """Add the columns in `schema` to `df` without a shuffle, replacing any with the same names.

    Each worker calls `annotator_factory` once. The resulting function takes slices of the string or binary
    column `source` and returns the new columns for each slice. Only `source` is serialized to Python.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    get_annotator = cache_per_worker(df.sparkSession, annotator_factory)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = get_annotator()
        for values in batches:
            for row_slice in slice_by_bytes(values):
                yield _to_record_batch(
                    annotator(values[row_slice]), arrow_schema
                ).to_struct_array()
        release_memory()

    # Mark as nondeterministic so the optimizer does not inline the UDF into a later filter and evaluate it twice.
    annotate_udf = arrow_udf(compute, spark_schema).asNondeterministic()
    result_col = unique_column_name(df, "found")
    new_columns = {name: col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, annotate_udf(source))
        .withColumns(new_columns)
        .drop(result_col)
    )


def filter_by_annotations(
    docs: DataFrame,
    annotate_fn: Callable[[DataFrame], DataFrame],
    condition: Column,
    text_col: str = "text",
) -> DataFrame:
    """Apply `condition` to the columns `annotate_fn` derives from `text` and return matching rows unchanged."""
    wrapped = docs.select(col(text_col).alias("text"), struct("*").alias("original"))
    return annotate_fn(wrapped).where(condition).select("original.*")


def map_batches(
    df: DataFrame,
    schema: str,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain lists of columns in `schema` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in function(batches)
        )
        release_memory()

    return df.mapInArrow(compute, spark_schema)


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of a string or binary array, each within `max_bytes` excluding its last value."""
    _, offsets = get_bytes_and_offsets(values)
    starts = np.flatnonzero(np.diff(offsets[:-1] // max_bytes, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    ]


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches by the byte size of `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], max_bytes)
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets into that view."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array with 32-bit offsets. This is the inverse of `get_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the segments delimited by `offsets` along the last axis. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((*values.shape[:-1], len(non_empty)), values.dtype)
    sums[..., non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=-1)
    return sums


def segment_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges `[start, start + size)` of all segments."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
