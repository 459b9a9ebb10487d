"""Streaming results match batch results regardless of micro-batch boundaries or batch replay after a restart."""

from __future__ import annotations

import os
import random
import time
from pathlib import Path

import pytest

from refinery import Snapshot, Warehouse, model
from refinery.statements import load_statement
from refinery.streaming import jobs
from refinery.streaming.sinks import await_all
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_rows

N_CHUNKS = 4


def uncommit_last_batch(warehouse: Warehouse, table: model.Table) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(warehouse.path(table), "_checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    for checksum in commits_dir.glob(f"*{last_commit.name}.crc"):
        checksum.unlink()


@pytest.fixture
def run_in_pieces(spark, warehouse, tmp_path):
    def run(start_query, source: model.Table, target: model.Table) -> None:
        rows = generate_edge_case_tables()[source]
        random.Random(3).shuffle(rows)
        input_dir = tmp_path / "feeds"
        for chunk_ids in (range(2), range(2, N_CHUNKS)):
            for chunk_id in chunk_ids:
                write_rows(
                    input_dir / f"{source.name}.parquet" / f"{chunk_id}.parquet",
                    source,
                    rows[chunk_id::N_CHUNKS],
                )
            query = start_query(
                warehouse,
                Snapshot(spark, str(input_dir)).stream(source, max_files_per_batch=1),
            )
            await_all([query])
            assert query.lastProgress["batchId"] == chunk_ids[-1]
            uncommit_last_batch(warehouse, target)

    return run


@pytest.mark.parametrize(
    ("start", "source", "target", "name"),
    [
        (jobs.append_clean_sales, model.RAW_SALES, model.SALES, "silver_sales"),
        (
            jobs.keep_latest_customers,
            model.RAW_CUSTOMERS,
            model.LIVE_CUSTOMERS,
            "stream_latest_customers",
        ),
        (
            jobs.keep_product_validity,
            model.RAW_PRODUCTS,
            model.LIVE_PRODUCTS,
            "stream_product_validity",
        ),
        (
            jobs.monitor_sales_quality,
            model.RAW_SALES,
            model.WEEKLY_QUALITY,
            "stream_dq_monitor",
        ),
    ],
    ids=["sales", "customers", "products", "quality"],
)
def test_stream_output_matches_batch_result(
    warehouse, awkward, run_in_pieces, start, source, target, name
):
    run_in_pieces(start, source, target)
    columns, expected = run_sql(
        awkward,
        f"SELECT COLUMNS(lambda c: c != '{model.LOAD_TIMESTAMP_COLUMN}') FROM ({load_statement(name)})",
    )
    assert_same_rows(warehouse.read(target).select(*dict(columns)), expected)
    if model.LOAD_TIMESTAMP_COLUMN in target.columns:
        assert (
            warehouse.read(target)
            .filter(f"{model.LOAD_TIMESTAMP_COLUMN} IS NULL")
            .isEmpty()
        )


def test_restated_orders_are_retracted_regardless_of_arrival_order(
    spark, warehouse, awkward, run_in_pieces
):
    read_table = Snapshot(spark, awkward).read

    def start_query(target: Warehouse, stream_df):
        return jobs.keep_country_sales(
            target, stream_df, read_table(model.CUSTOMERS), read_table(model.LOCATIONS)
        )

    run_in_pieces(start_query, model.SALES_BATCHES, model.COUNTRY_SALES)
    assert_same_rows(
        warehouse.read(model.COUNTRY_SALES),
        run_sql(awkward, load_statement("stream_sales_by_country"))[1],
    )
