"""Write-audit-publish: a rebuilt silver table becomes visible to readers only if it passes the quality checks."""

from __future__ import annotations

import uuid
from datetime import datetime
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame

from refinery.model import PUBLICATIONS, SILVER_TO_BRONZE, SILVER, SILVER_TABLES, Table
from refinery.operators.checks import VIOLATION
from refinery.plans.cleansing import transform_to_silver
from refinery.quality.suite import build_quality_report
from refinery.session import (
    observe_row_count,
    current_time,
    create_local_df,
    run_concurrently,
)
from refinery.sources.warehouse import TableSource, Warehouse

MAX_VIOLATION_RATIO = Fraction(2, 100)


class _StagedTables:
    """A table source for the staged silver tables and the bronze tables they were built from."""

    def __init__(self, warehouse: Warehouse, bronze: TableSource, as_of: datetime):
        self._warehouse = warehouse
        self._bronze = bronze
        self.paths: dict[Table, str] = {}
        self.row_counts: dict[Table, int] = {}
        run_concurrently(
            warehouse.spark,
            [partial(self._stage, table, as_of) for table in SILVER_TABLES],
        )

    def read(self, table: Table) -> DataFrame:
        if table not in self.paths:
            return self._bronze.read(table)
        return self._warehouse.spark.read.schema(table.schema).parquet(
            self.paths[table]
        )

    def _stage(self, table: Table, as_of: datetime) -> None:
        df, get_row_count = observe_row_count(
            transform_to_silver(
                table, self._bronze.read(SILVER_TO_BRONZE[table]), as_of
            )
        )
        self.paths[table] = self._warehouse.versioned(table).stage(df)
        self.row_counts[table] = get_row_count()


def publish_silver(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    *,
    bronze: TableSource | None = None,
    allowed_share: Fraction = MAX_VIOLATION_RATIO,
) -> DataFrame:
    """Rebuild silver in staging, and publish each table whose violation ratio is at most `allowed_share`.

    Each table is published in one atomic commit, so readers see either the old version or the new one.
    A rejected table stays at its `staged_path` for inspection. The decisions are returned and logged.
    """
    as_of = as_of or current_time(warehouse.spark)
    staging = _StagedTables(warehouse, bronze or warehouse, as_of)
    report = build_quality_report(staging, as_of, kinds=[VIOLATION]).collect()

    decisions = []
    for table in SILVER_TABLES:
        staged_rows = staging.row_counts[table]
        path = staging.paths[table]
        n_violations = sum(row.n_rows for row in report if row.table_name == table.name)
        should_publish = n_violations <= allowed_share * staged_rows
        if should_publish:
            warehouse.versioned(table).publish(path)
        visible_rows = warehouse.count(table)
        decisions.append(
            (
                table.name,
                staged_rows,
                n_violations,
                should_publish,
                visible_rows,
                path,
                as_of,
            )
        )
    warehouse.ensure_layer(SILVER)
    warehouse.log(
        PUBLICATIONS,
        uuid.uuid4().hex,
        [dict(zip(PUBLICATIONS.columns, row)) for row in decisions],
    )
    return create_local_df(warehouse.spark, decisions, PUBLICATIONS.schema)
