"""Rebuild the silver layer from the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from refinery.model import SILVER_TO_BRONZE, SILVER_TABLES, LOAD_TIMESTAMP_COLUMN, Table
from refinery.plans.cleansing import transform_to_silver
from refinery.plans.steps import (
    StepResult,
    RunSettings,
    Step,
    get_layer_total,
    run_steps,
)
from refinery.session import current_time, create_local_df, run_concurrently, union_all
from refinery.sources.warehouse import TableSource, Warehouse


def build_silver_steps(
    warehouse: Warehouse,
    as_of: datetime,
    bronze: TableSource | None = None,
    tables: Sequence[Table] = SILVER_TABLES,
) -> list[Step]:
    def load_table(table: Table) -> dict[str, int]:
        raw = (bronze or warehouse).read(SILVER_TO_BRONZE[table])
        return {
            "row_count": warehouse.replace(
                table, transform_to_silver(table, raw, as_of), check=False
            )
        }

    return [Step(table, partial(load_table, table)) for table in tables]


def load_silver(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    *,
    bronze: TableSource | None = None,
    tables: Sequence[Table] = SILVER_TABLES,
    raise_on_failure: bool = True,
) -> list[StepResult]:
    """Overwrite the silver tables, reading from `bronze` if given and otherwise from the warehouse's bronze tables.

    `as_of` is the reference time for the whole run and defaults to the current time. It is used as
    every row's load timestamp and as the cutoff for future birth dates.
    """
    as_of = as_of or current_time(warehouse.spark)
    steps = build_silver_steps(warehouse, as_of, bronze, tables)
    settings = RunSettings(as_of, reads_elsewhere=bronze is not None)
    return run_steps(warehouse, steps, settings, raise_on_failure=raise_on_failure)


def summarize_silver_load(
    warehouse: Warehouse,
    results: Sequence[StepResult],
    bronze: TableSource | None = None,
) -> DataFrame:
    """Report rows read, rows written and duration for each table of a silver load, followed by a totals row."""
    bronze_dfs = {
        table.name: (bronze or warehouse).read(table)
        for table in SILVER_TO_BRONZE.values()
    }
    bronze_counts = run_concurrently(
        warehouse.spark, [bronze_dfs[result.table_name].count for result in results]
    )
    rows = [
        (
            result.step,
            result.table_name,
            result.status,
            bronze_rows,
            result.row_count,
            result.seconds,
        )
        for result, bronze_rows in zip(results, bronze_counts)
    ]
    total = get_layer_total(warehouse, results[0])
    rows.append(
        (
            len(rows) + 1,
            total.table_name,
            total.status,
            sum(bronze_counts),
            total.row_count,
            total.seconds,
        )
    )
    schema = "step int, table_name string, status string, bronze_rows bigint, row_count bigint, seconds double"
    return create_local_df(warehouse.spark, rows, schema)


def report_freshness(tables: TableSource) -> DataFrame:
    """Report each silver table's row count and latest load timestamp, to identify tables left stale by a failure."""
    return union_all(
        tables.read(table).select(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.max(LOAD_TIMESTAMP_COLUMN).alias(LOAD_TIMESTAMP_COLUMN),
        )
        for table in SILVER_TABLES
    )
