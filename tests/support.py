"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from refinery import model
from refinery.session import create_local_df

INPUT_TABLES = model.BRONZE_TABLES + model.INBOUND_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
}

# Synthetic customer and order data.
VALID_EXTRACTS = {
    model.RAW_CUSTOMERS: "1,CU1,Ann,Lee,S,F,2020-01-01\n1,CU1,Ann,Ray,M,F,2021-01-01\n2,CU2,Bo,Kim,S,,2020-02-02\n",
    model.RAW_PRODUCTS: "10,AA-BB-K1,Bolt,5,M,2020-01-01,\n11,AA-BB-K1,Bolt,6,M,2024-01-01 08:00:00,\n",
    model.RAW_SALES: "SO1,K1,1,20230105,20230107,20230110,50,2,25\nSO2,K1,2,20240105,20240107,20240110,,1,30\n",
    model.RAW_DEMOGRAPHICS: "NASCU2,1980-05-05,Male\n",
    model.RAW_LOCATIONS: "CU-1,DE\nCU-2,US\n",
    model.RAW_CATEGORIES: "AA_BB,Parts,Bolts,Yes\n",
}


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine significant digits."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(value) if isinstance(value, list) else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}\nmissing: {missing[:5]}"


def run_sql(snapshot_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a snapshot directory with DuckDB and return the schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(snapshot_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        result = connection.sql(sql)
        columns = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ]
        return columns, result.fetchall()


def assert_matches_sql(actual: DataFrame, snapshot_dir: str, sql: str) -> None:
    columns, rows = run_sql(snapshot_dir, sql)
    assert actual.dtypes == columns
    assert_same_rows(actual, rows)


def write_rows(path: Path, table: model.Table, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema),
        path,
    )


def write_snapshot(
    snapshot_dir: Path, rows_by_table: Mapping[model.Table, Sequence[Sequence]]
) -> str:
    """Write a snapshot with the given rows and return its path. All other input tables are written empty."""
    for table in INPUT_TABLES:
        write_rows(
            snapshot_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(snapshot_dir)


def make_table_df(
    spark: SparkSession, table: model.Table, rows: Iterable[Sequence]
) -> DataFrame:
    return create_local_df(spark, rows, table.schema)


def write_source(
    source_dir: Path, overrides: Mapping[model.Table, str | None] | None = None
) -> str:
    """Write valid extracts to `source_dir`. `overrides` replaces a table's data lines; None skips its file."""
    for table, lines in {**VALID_EXTRACTS, **(overrides or {})}.items():
        if lines is not None:
            path = source_dir / model.EXTRACT_BY_TABLE[table].path
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(f"{','.join(table.columns)}\n{lines}".encode())
    return str(source_dir)


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by a local session."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head().totalShuffleWrite()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` in a local session and return the number of rows its tasks read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)
