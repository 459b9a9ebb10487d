"""Shared Spark utilities: session setup, scratch storage and DataFrame helpers."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context
from datetime import datetime
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from refinery import files

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_BATCH_BYTES = 256 * 2**30

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One megabyte of these narrow Parquet tables holds about 100,000 rows, enough to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
    # Loads repeat the same plans for each table and batch, and the default codegen cache is too small for them.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The settings are optional, so jobs also run on any other session."""
    builder = SparkSession.builder.appName("refinery").config(
        map={**SESSION_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with SQL config overrides, leaving the original session unchanged."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in overrides.items():
        cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override a session's SQL config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory under the cluster's checkpoint directory, removed when the application ends."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        # Use a fresh context so the directory lives as long as the application, regardless of the caller's scope.
        parent_dir = Context().run(
            files.make_temporary_folder, spark, tempfile.gettempdir(), "refinery"
        )
        spark.sparkContext.setCheckpointDir(parent_dir)
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return files.make_temporary_folder(spark, checkpoint_dir, f"refinery-{purpose}")


def materialize(df: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write `df` to shared scratch storage and read it back.

    The result is computed once, survives executor loss, and has size statistics for the optimizer.
    If `compact` is set, it uses the same compression as persistent tables.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'rows')}/data"
    (table_writer(df) if compact else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for persistent tables, using Zstandard unless the session configures a codec."""
    return df.write.option(
        "compression",
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_table_scan(df: DataFrame, allow_filters: bool = False) -> bool:
    """Return whether `df` is a plain table scan with no derived columns."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project" or (
        allow_filters and plan.nodeName() == "Filter"
    ):
        if not plan.outputSet().subsetOf(plan.child().outputSet()):
            return False
        plan = plan.child()
    return plan.children().isEmpty()


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed `df` and a callable that gets its row count after a write, without an extra scan."""
    observation = Observation()
    return (
        df.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader with bounded micro-batches, limiting the work lost on interruption."""
    # By default Spark ignores late-arriving files with a timestamp more than a week behind the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        return reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if all(df.columns == dfs[0].columns for df in dfs):
        return reduce(lambda left, right: left.union(right), dfs)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def current_time(spark: SparkSession) -> datetime:
    """Return the current time in the session time zone."""
    return spark.sql("SELECT localtimestamp()").first()[0]
