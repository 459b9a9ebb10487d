"""Tests for customer erasure: scan counts and edge cases."""

from __future__ import annotations

import pytest

from refinery import model
from refinery.plans.erasure import erase_customers
from refinery.session import create_local_df, settings
from refinery.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    make_table_df,
    count_rows_read,
)

N_LINES = 200_000

# Synthetic records. Customers 1 and 2 are erased; customer 2 shares a key with customer 3, who is retained.
ERASED_RECORDS = [
    (1, "CU1"),
    (1, "CU1"),
    (1, None),
    (None, " cu1 "),
    (2, "CU2"),
    (2, " "),
]
RETAINED_RECORDS = [(3, "cu2"), (None, " "), (None, None)]
RECORDS = ERASED_RECORDS + RETAINED_RECORDS


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "sieved"])
def any_join(spark, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


@pytest.fixture
def with_records(spark, warehouse):
    warehouse.replace(
        model.RAW_CUSTOMERS,
        make_table_df(
            spark, model.RAW_CUSTOMERS, [(*row, *[None] * 5) for row in RECORDS]
        ),
    )
    return warehouse


def run_erasure(warehouse, *customer_ids: int | None) -> dict[str, tuple]:
    report = erase_customers(
        warehouse, create_local_df(warehouse.spark, zip(customer_ids), "cst_id bigint")
    )
    return {row.table_name: row[2:] for row in report.collect()}


@pytest.mark.parametrize(
    ("threshold", "n_scans"), [("10m", 2), ("-1", 3)], ids=["broadcast", "sieved"]
)
def test_counts_rows_during_rewrite_without_extra_scan(
    spark, with_records, threshold, n_scans
):
    with_records.store(
        model.GOLD,
        "lines",
        spark.range(N_LINES).selectExpr("id", "id % 100 AS sls_cust_id"),
    )
    report = {}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        n_read = count_rows_read(
            spark, lambda: report.update(run_erasure(with_records, 1))
        )
    assert report["lines"] == (0, N_LINES // 100, N_LINES)
    assert n_read // N_LINES == n_scans


def test_counts_null_blank_and_duplicate_rows_individually(
    spark, with_records, any_join
):
    schema = "cst_id bigint, cid string, sls_cust_id int, customer_sk bigint"
    deleted = [(1, None, 1, 7), (None, "cu1", 2, 7), (1, "CU1", None, 7)]
    anonymized = [(3, "CU2", 2, 7), (3, "CU2", 2, 7), (None, None, 1, None)]
    unchanged = [(None, None, None, None), (None, " ", 3, 7), (4, "", None, 7)]
    table = with_records.store(
        model.GOLD,
        "mixed",
        create_local_df(spark, deleted + anonymized + unchanged, schema),
    )
    with_records.truncate(model.SALES)
    with_records.versioned(model.MERGED_SALES).overwrite(
        make_table_df(spark, model.MERGED_SALES, []), 0
    )

    assert run_erasure(with_records, 1, 1, 2, None) == {
        "crm_cust_info": (6, 0, 3),
        "mixed": (3, 3, 6),
        "crm_sales_details": (0, 0, 0),
        "merged_sales": (0, 0, 0),
    }
    assert_same_rows(
        with_records.read(model.RAW_CUSTOMERS).select("cst_id", "cst_key"),
        RETAINED_RECORDS,
    )
    assert_same_rows(
        with_records.read(table),
        [(*row[:2], None, None) for row in anonymized] + unchanged,
    )


def test_id_collisions_in_narrower_type_do_not_duplicate_rows(spark, with_records):
    table = with_records.store(
        model.GOLD,
        "lines",
        create_local_df(spark, [(2.0**30,), (5.0,)], "sls_cust_id float"),
    )
    assert run_erasure(with_records, 2**30, 2**30 + 1)["lines"] == (0, 1, 2)
    assert_same_rows(with_records.read(table), [(None,), (5.0,)])


def test_tables_without_matching_rows_are_not_rewritten(
    spark, with_records, any_join, monkeypatch
):
    with_records.store(model.GOLD, "lines", spark.range(5).toDF("sls_cust_id"))
    files_before = list_parquet_files(with_records.root)
    monkeypatch.setattr(
        VersionedTable, "stage", lambda *_: pytest.fail("a table was staged")
    )
    assert run_erasure(with_records, 99) == {
        "crm_cust_info": (0, 0, len(RECORDS)),
        "lines": (0, 0, 5),
    }
    assert list_parquet_files(with_records.root) == files_before
