"""A warehouse stored under one root directory on shared storage, laid out as `<root>/<layer>/<table>`."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict
from datetime import datetime
from functools import partial
from itertools import chain
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, localtimestamp

from refinery import files
from refinery.functions.dates import timestamp_ntz_literal
from refinery.model import (
    AUDIT,
    BRONZE_TABLES,
    LAYERS,
    MAX_TEXT_WIDTH,
    SILVER_TABLES,
    LOAD_TIMESTAMP_COLUMN,
    WAREHOUSE_TABLES,
    Table,
)
from refinery.session import (
    observe_row_count,
    create_local_df,
    run_concurrently,
    create_scratch_dir,
    table_writer,
)
from refinery.sources.versioned import VersionedTable

# Tables created when a warehouse is initialized. All others are created on their job's first run.
CORE_TABLES = BRONZE_TABLES + SILVER_TABLES

MARKER_NAME = "_refinery"

_DESCRIPTION_SCHEMA = "layer string, table_name string, position int, column_name string, data_type string, row_count bigint"
_INVENTORY_SCHEMA = (
    "layer string, table_name string, row_count bigint, loaded_at timestamp_ntz"
)
_DECLARED_NAMES = {str(table) for table in WAREHOUSE_TABLES}


class StringTooLongError(ValueError):
    """Raised when a string value exceeds the maximum length. The target table is left unchanged."""

    def __init__(self, table: Table, column: str):
        super().__init__(f"{table}.{column} takes at most {MAX_TEXT_WIDTH} characters")
        self.table = table
        self.column = column


class TableSource(Protocol):
    """Interface for reading declared tables, such as from a warehouse or a snapshot."""

    def read(self, table: Table) -> DataFrame: ...


class Warehouse:
    """Reads and writes declared and user-defined tables under `root`, leaving unrelated files untouched."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        if not self.root:
            raise ValueError("a warehouse needs a folder of its own")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{_escape_file_name(table.name)}"

    def versioned(self, table: Table) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path(table), table, partial(self._claim, table)
        )

    def exists(self, table: Table) -> bool:
        return files.has_data_files(self.spark, self.path(table)) or self._is_versioned(
            table
        )

    def read(self, table: Table) -> DataFrame:
        if self._is_versioned(table):
            return self.versioned(table).read()
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.load(self.path(table), format=table.format)

    def count(self, table: Table) -> int:
        return self.read(table).count() if self.exists(table) else 0

    def replace(
        self,
        table: Table,
        df: DataFrame,
        as_of: datetime | None = None,
        *,
        check: bool = True,
    ) -> int:
        """Overwrite the table with `df`, matching columns by name, and return the row count.

        A missing load timestamp column is set to `as_of` (default: now). With `check`, strings that are too long for
        a bronze or silver table raise `StringTooLongError` before anything is written. This costs an extra scan, so
        the load jobs skip it: the extract reader has already validated lengths, and cleaning never exceeds the limit.
        """
        df, get_row_count = observe_row_count(
            _conform_to_schema(table, df, as_of, check)
        )
        self._overwriter(table, df).parquet(self.path(table))
        return get_row_count()

    def append(
        self, table: Table, df: DataFrame, as_of: datetime | None = None
    ) -> None:
        """Append `df` to the table, following the same rules as `replace`."""
        self.replace_part(table, f"added-{uuid.uuid4().hex}", df, as_of)

    def replace_part(
        self,
        table: Table,
        part_name: str,
        df: DataFrame,
        as_of: datetime | None = None,
        *,
        check: bool = True,
    ) -> None:
        """Write `df` as a named part of the table. An existing part is overwritten, so retries are idempotent."""
        if self._is_versioned(table):
            raise ValueError(
                f"{table} is published in versions, so readers would not see a loose part"
            )
        self._overwriter(table, _conform_to_schema(table, df, as_of, check)).parquet(
            f"{self.path(table)}/{part_name}"
        )

    def store(self, layer: str, name: str, df: DataFrame) -> Table:
        """Save `df` as a user-defined table, which is included in listings and resets."""
        schema = ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
        table = Table(layer, name, schema)
        if layer not in LAYERS or not name or str(table) in _DECLARED_NAMES:
            raise ValueError(f"{table} is not a free name in one of the layers")
        self.replace(table, df)
        return table

    def has_part(self, table: Table, part_name: str) -> bool:
        return files.exists(self.spark, f"{self.path(table)}/{part_name}")

    def log(self, table: Table, entry: str, records: Iterable[Mapping]) -> None:
        """Write a few records to a JSON log table. Runs on the driver, so it works even when Spark jobs fail."""
        self._claim(table)
        lines = "".join(json.dumps(record, default=str) + "\n" for record in records)
        files.write_text_atomic(self.spark, f"{self.path(table)}/{entry}.json", lines)

    def logged(self, table: Table, entry: str) -> list[dict] | None:
        """Return the records of a log table entry, or None if the entry does not exist."""
        path = f"{self.path(table)}/{entry}.json"
        if not files.exists(self.spark, path):
            return None
        return [
            json.loads(line) for line in files.read_text(self.spark, path).splitlines()
        ]

    def truncate(self, table: Table) -> None:
        """Overwrite the table with an empty one that has the declared schema."""
        self._overwriter(table, create_local_df(self.spark, [], table.schema)).parquet(
            self.path(table)
        )

    def drop(self, table: Table) -> None:
        """Remove the table's data and schema with an empty partitioned overwrite, which writes no data files."""
        if files.exists(self.spark, self.path(table)):
            empty_df = create_local_df(self.spark, [], "part int, value int")
            self._overwriter(table, empty_df).partitionBy("part").parquet(
                self.path(table)
            )

    def ensure_tables(self, tables: Iterable[Table]) -> None:
        """Create any of `tables` that do not exist yet."""
        run_concurrently(
            self.spark,
            [
                partial(self.truncate, table)
                for table in tables
                if not self.exists(table)
            ],
        )

    def ensure_layer(self, layer: str) -> None:
        """Create a layer and its core tables if missing, preserving existing data."""
        files.make_folder(self.spark, f"{self.root}/{layer}")
        self.ensure_tables(table for table in CORE_TABLES if table.layer == layer)

    def reset_layer(self, layer: str) -> None:
        """Drop a layer's tables and recreate its core tables. Other layers are unaffected."""
        files.make_folder(self.spark, f"{self.root}/{layer}")
        self._redefine(table for table in self.known_tables() if table.layer == layer)

    def reset(self) -> None:
        """Drop all declared and user-defined tables, including data and checkpoints, and recreate the core tables."""
        for layer in LAYERS:
            files.make_folder(self.spark, f"{self.root}/{layer}")
        self._redefine(self.known_tables())

    def tables(self) -> list[Table]:
        """List existing tables: declared tables first, then any others written through this class."""
        return list(filter(self.exists, self.known_tables()))

    def inventory(self) -> DataFrame:
        """Return the row count and latest load timestamp of each table stored in the three layers."""

        def compute_table_stats(table: Table) -> tuple:
            df = self._as_stored(table)
            loaded_at = (
                F.max(LOAD_TIMESTAMP_COLUMN).try_cast("timestamp_ntz")
                if LOAD_TIMESTAMP_COLUMN in df.columns
                else lit(None)
            )
            return table.layer, table.name, *df.agg(F.count("*"), loaded_at).first()

        tasks = [
            partial(compute_table_stats, table)
            for table in self.tables()
            if table.layer in LAYERS
        ]
        return create_local_df(
            self.spark, run_concurrently(self.spark, tasks), _INVENTORY_SCHEMA
        )

    def describe(self) -> DataFrame:
        """Return one row per column stored in the three layers, plus a null-filled row for each empty layer."""
        tables = [table for table in self.tables() if table.layer in LAYERS]
        descriptions = run_concurrently(
            self.spark, [partial(self._describe_table, table) for table in tables]
        )
        empty_layers = [
            layer for layer in LAYERS if all(table.layer != layer for table in tables)
        ]
        rows = [
            *chain.from_iterable(descriptions),
            *((layer, None, None, None, None, None) for layer in empty_layers),
        ]
        return create_local_df(self.spark, rows, _DESCRIPTION_SCHEMA)

    def register_views(self) -> None:
        """Register every existing table as a temporary view named `<layer>_<table>` for use in `spark.sql`."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(
                re.sub(r"(?a)\W", "_", f"{table.layer}_{table.name}")
            )

    def known_tables(self) -> list[Table]:
        """Return the declared tables and the latest registered definition of each user-defined table."""
        user_tables = []
        for name in files.list_visible_names(self.spark, f"{self.root}/{MARKER_NAME}"):
            user_tables += self._definitions(name)[-1:]
        return [*WAREHOUSE_TABLES, *user_tables]

    def _definitions(self, name: str) -> list[Table]:
        folder = f"{self.root}/{MARKER_NAME}/{name}"
        json_texts = (
            files.read_text(self.spark, f"{folder}/{file}")
            for file in files.list_visible_names(self.spark, folder)
        )
        return [
            Table(**record | {"key": tuple(record["key"])})
            for record in map(json.loads, json_texts)
        ]

    def _redefine(self, tables: Iterable[Table]) -> None:
        tasks = [
            partial(self.truncate if table in CORE_TABLES else self.drop, table)
            for table in tables
        ]
        run_concurrently(self.spark, tasks)

    def _is_versioned(self, table: Table) -> bool:
        return self.versioned(table).latest.steps > 0

    def _as_stored(self, table: Table) -> DataFrame:
        """Read a table with the schema of its files, which may have drifted from the declared schema."""
        if self._is_versioned(table):
            return self.read(table)
        return self.spark.read.parquet(self.path(table), recursiveFileLookup=True)

    def _describe_table(self, table: Table) -> list[tuple]:
        df = self._as_stored(table)
        row_count = df.count()
        return [
            (table.layer, table.name, position, *column, row_count)
            for position, column in enumerate(df.dtypes, start=1)
        ]

    def _overwriter(self, table: Table, df: DataFrame) -> DataFrameWriter:
        self._claim(table)
        return (
            table_writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )

    def _claim(self, table: Table) -> None:
        """Check or create the warehouse marker before a write, so a mistyped path cannot overwrite unrelated data.

        Undeclared tables are also registered, so that listings and resets include them.
        """
        marker = f"{self.root}/{MARKER_NAME}"
        if not files.exists(self.spark, marker):
            has_data = any(
                files.has_data_files(self.spark, f"{self.root}/{subdir}")
                for subdir in (*LAYERS, AUDIT)
            )
            # Recheck the marker: another thread may have created it and written data since the first check.
            if has_data and not files.exists(self.spark, marker):
                raise ValueError(
                    f"{self.root} holds layers that this library did not create"
                )
            files.make_folder(self.spark, marker)
        if str(table) not in _DECLARED_NAMES:
            name = _escape_file_name(str(table))
            definitions = self._definitions(name)
            if table not in definitions[-1:]:
                files.write_text_atomic(
                    self.spark,
                    f"{marker}/{name}/{len(definitions):06d}.json",
                    json.dumps(asdict(table)),
                )


def _escape_file_name(name: str) -> str:
    """Escape characters in `name` that would allow path traversal, act as a glob or hide the file from Spark."""
    return re.sub(r"\A_|[^\w-]", lambda match: f"~{match[0].encode().hex()}", name)


def _conform_to_schema(
    table: Table, df: DataFrame, as_of: datetime | None, check: bool
) -> DataFrame:
    if (
        LOAD_TIMESTAMP_COLUMN in table.columns
        and LOAD_TIMESTAMP_COLUMN not in df.columns
    ):
        df = df.withColumn(
            LOAD_TIMESTAMP_COLUMN,
            localtimestamp() if as_of is None else timestamp_ntz_literal(as_of),
        )
    if check and table in CORE_TABLES:
        string_columns = [
            name for name, data_type in table.types.items() if data_type == "string"
        ]
        for name, max_length in zip(
            string_columns,
            df.select(*(F.max(length(name)) for name in string_columns)).first(),
        ):
            if max_length and max_length > MAX_TEXT_WIDTH:
                raise StringTooLongError(table, name)
    return df.select(table.columns)
