"""Run jobs against a directory of tables without modifying it or loading a warehouse first."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from refinery import files, model
from refinery.model import SILVER_TO_BRONZE, Table
from refinery.plans.cleansing import transform_to_silver
from refinery.session import (
    current_time,
    file_stream_reader,
    run_concurrently,
    create_scratch_dir,
)
from refinery.sources.archive import restore_extracts
from refinery.sources.merged import MergedLayer
from refinery.sources.warehouse import Warehouse

# Raw exports default to a fixed as-of time so that results are reproducible.
EXPORT_TIME = datetime(2025, 1, 1, 12)

_view: ContextVar[tuple[datetime | None, bool]] = ContextVar(
    "snapshot view", default=(None, False)
)


@contextmanager
def viewing(as_of: datetime | None = None, merged: bool = False) -> Iterator[None]:
    """Set the as-of time for named queries in this context. If `merged`, they read the warehouse's merged tables."""
    token = _view.set((as_of, merged))
    try:
        yield
    finally:
        _view.reset(token)


class Snapshot:
    """A read-only view of a directory containing either a loaded warehouse or a raw export.

    An export has one `<table>.parquet` file or directory per raw table and inbound feed. Its silver
    tables are derived on read.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        default_as_of, merged = _view.get()
        self._as_of = as_of or default_as_of
        self._warehouse = (
            Warehouse(spark, folder)
            if files.exists(spark, f"{self.folder}/{model.BRONZE}")
            else None
        )
        if merged and not self._warehouse:
            raise ValueError(
                f"{self.folder} is not a warehouse, so it has no merged tables"
            )
        self._stored = MergedLayer(self._warehouse) if merged else self._warehouse

    @cached_property
    def as_of(self) -> datetime:
        """The snapshot's reference time. For a warehouse, it defaults to the silver load timestamp."""
        if self._as_of or not self._warehouse:
            return self._as_of or EXPORT_TIME
        timestamp_row = (
            self._warehouse.read(model.CUSTOMERS)
            .select(model.LOAD_TIMESTAMP_COLUMN)
            .first()
        )
        return timestamp_row[0] if timestamp_row else current_time(self.spark)

    def read(self, table: Table) -> DataFrame:
        if self._stored:
            return self._stored.read(table)
        if table in SILVER_TO_BRONZE:
            return transform_to_silver(
                table, self.read(SILVER_TO_BRONZE[table]), self.as_of
            )
        return self.spark.read.schema(table.schema).parquet(self._export_path(table))

    def copied(self, tables: Iterable[Table]) -> Warehouse:
        """Copy `tables` to a temporary warehouse, for jobs that modify their input."""
        warehouse = Warehouse.temporary(self.spark)
        run_concurrently(
            self.spark,
            [
                partial(warehouse.replace, table, self.read(table), check=False)
                for table in tables
            ],
        )
        return warehouse

    def stream(self, table: Table, max_files_per_batch: int | None = None) -> DataFrame:
        """Read an exported table as a stream, including files added later."""
        reader = file_stream_reader(self.spark, max_files_per_batch).schema(
            table.schema
        )
        return reader.parquet(files.to_glob_pattern(self._export_path(table)))

    def restore_source(self, extracts: Sequence[model.Extract] = model.EXTRACTS) -> str:
        """Restore text files from the export's line archive to a temporary directory and return its path."""
        source_dir = create_scratch_dir(self.spark, "source")
        restore_extracts(self.read(model.LINE_ARCHIVE), source_dir, extracts)
        return source_dir

    def _export_path(self, table: Table) -> str:
        if self._warehouse or table not in model.BRONZE_TABLES + model.INBOUND_TABLES:
            raise ValueError(f"{self.folder} holds no export of {table}")
        return f"{self.folder}/{table.name}.parquet"


def write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    """Write `df` to `table` in a temporary warehouse and read it back."""
    warehouse = Warehouse.temporary(df.sparkSession)
    warehouse.replace(table, df)
    return warehouse.read(table)
