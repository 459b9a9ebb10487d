"""End-to-end loads on small inputs: reruns, failures, restarts and quality-gated publishing."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from refinery import Warehouse, model
from refinery.plans import queries
from refinery.plans.bronze import load_bronze
from refinery.plans.publish import publish_silver
from refinery.plans.silver import load_silver, summarize_silver_load
from refinery.session import create_local_df
from refinery.sources.warehouse import StringTooLongError
from refinery.statements import load_statement
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    make_table_df,
    run_sql,
    write_source,
)

MONDAY = datetime(2025, 1, 6, 12)
TUESDAY = datetime(2025, 1, 7, 12)
BRONZE_SIZES = [3, 2, 2, 1, 2, 1]
SILVER_SIZES = [2, 2, 2, 1, 2, 1]


@pytest.fixture
def source(tmp_path) -> str:
    return write_source(tmp_path / "source")


def get_statuses_and_counts(results) -> list[tuple[str, int]]:
    return [(result.status, result.row_count) for result in results]


def get_load_timestamps(warehouse: Warehouse, table: model.Table) -> set[datetime]:
    return {row[model.LOAD_TIMESTAMP_COLUMN] for row in warehouse.read(table).collect()}


def test_inventory_and_reset_include_user_tables_and_ignore_unmanaged_dirs(
    spark, warehouse
):
    df = spark.sql("SELECT 1.5BD AS price, named_struct('a', 1, 'b', 2) AS pair")
    names = ["plain", "_hidden", "../any name [1]"]
    user_tables = [warehouse.store(model.GOLD, name, df) for name in names]
    stock = model.Table(model.SILVER, "stock", "units int")
    warehouse.versioned(stock).overwrite(make_table_df(spark, stock, [(1,)]), 0)
    df.write.parquet(f"{warehouse.root}/gold/foreign")

    reopened = Warehouse(spark, warehouse.root)
    assert_same_rows(
        reopened.inventory(),
        [(table.layer, table.name, 1, None) for table in [*user_tables, stock]],
    )
    assert reopened.read(user_tables[-1]).collect() == df.collect()
    reopened.reset()
    assert reopened.tables() == list(model.BRONZE_TABLES + model.SILVER_TABLES)
    assert {
        path.parent.name for path in list_parquet_files(f"{warehouse.root}/gold")
    } == {"foreign"}


def test_direct_write_adds_load_timestamp_and_fails_atomically_on_oversized_strings(
    spark, warehouse
):
    def make_locations_df(*rows):
        return create_local_df(spark, rows, "cid string, cntry string")

    warehouse.replace(model.LOCATIONS, make_locations_df(("é" * 50, None)), MONDAY)
    warehouse.append(
        model.LOCATIONS,
        make_table_df(spark, model.LOCATIONS, [("own stamp", None, TUESDAY)]),
        MONDAY,
    )
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(StringTooLongError, match="silver.erp_loc_a101.cid"):
            write(
                model.LOCATIONS, make_locations_df(("fits", "x" * 51), ("x" * 51, None))
            )
    warehouse.append(model.LOCATIONS, make_locations_df(("now", None)))
    first, second, third = (
        warehouse.read(model.LOCATIONS).orderBy(model.LOAD_TIMESTAMP_COLUMN).collect()
    )
    assert (
        first[model.LOAD_TIMESTAMP_COLUMN],
        second[model.LOAD_TIMESTAMP_COLUMN],
        third.cid,
    ) == (MONDAY, TUESDAY, "now")


def test_reset_rejects_non_warehouse_directory(warehouse):
    unmanaged_file = Path(warehouse.path(model.RAW_SALES), "theirs.parquet")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("not the warehouse's")
    with pytest.raises(ValueError, match="did not create"):
        warehouse.reset()
    assert unmanaged_file.exists()


def test_every_source_line_is_loaded_or_rejected(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sql = f"SELECT table_name, count(*) - count(reason), count(reason) FROM ({load_statement('judged_lines')}) GROUP BY 1"
    report_df = queries.load_bronze(spark, data_dir).filter(
        "status = 'loaded' AND seconds >= 0"
    )
    assert_same_rows(
        report_df.select("table_name", "row_count", "rejected"),
        run_sql(data_dir, sql)[1],
    )


def test_silver_load_drops_rows_only_from_customers(spark, awkward):
    *table_stats, total = queries.load_silver(spark, awkward).collect()
    _, expected = run_sql(awkward, load_statement("silver_row_counts"))
    assert_same_rows([(row.table_name, row.row_count) for row in table_stats], expected)
    assert [
        row.table_name for row in table_stats if row.row_count != row.bronze_rows
    ] == [model.CUSTOMERS.name]
    assert total.row_count == sum(row.row_count for row in table_stats)
