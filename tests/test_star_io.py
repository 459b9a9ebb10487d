"""Shuffle and write behavior when loading, erasing and storing table data."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from refinery import model, session
from refinery.gold.customers import build_customer_profiles
from refinery.plans.erasure import erase_customers
from refinery.session import settings
from tests.support import assert_same_rows, list_parquet_files, get_physical_plan

N_LINES = 100_000


def generate_table_df(
    spark, table: model.Table, n_rows: int, **column_exprs: str
) -> DataFrame:
    columns = (
        f"cast({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in table.types.items()
    )
    return spark.range(n_rows).selectExpr(*columns)


def large_sales_df(spark) -> DataFrame:
    join_key_exprs = {
        "sls_cust_id": "id % 50",
        "sls_prd_key": "id % 20",
        "sls_order_dt": "'2024-01-01'",
    }
    return generate_table_df(
        spark, model.SALES, N_LINES, sls_ord_num="md5(string(id))", **join_key_exprs
    )


def get_compression_codecs(directory: str) -> set[str]:
    footers = map(pq.read_metadata, list_parquet_files(directory))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_erasure_rewrites_remaining_rows_with_zstd(spark, warehouse):
    warehouse.replace(
        model.RAW_CUSTOMERS,
        generate_table_df(spark, model.RAW_CUSTOMERS, 9, cst_id="id"),
    )
    erase_customers(warehouse, spark.range(2).toDF("cst_id"))
    assert warehouse.count(model.RAW_CUSTOMERS) == 7
    assert get_compression_codecs(warehouse.path(model.RAW_CUSTOMERS)) == {"ZSTD"}


def test_tables_use_zstd_unless_session_overrides_codec(spark, warehouse):
    assert get_compression_codecs(
        warehouse.path(warehouse.store(model.GOLD, "own", spark.range(9)))
    ) == {"ZSTD"}
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert get_compression_codecs(
            warehouse.path(warehouse.store(model.GOLD, "own", spark.range(9)))
        ) == {"SNAPPY"}


def test_customer_profiles_use_single_join_for_both_erp_tables(spark, no_broadcast):
    customers_df = generate_table_df(
        spark, model.CUSTOMERS, 4, cst_id="id", cst_key="id"
    )
    demographics_df = generate_table_df(
        spark, model.DEMOGRAPHICS, 4, cid="id % 2", gen="if(id < 2, 'n/a', 'Male')"
    )
    locations_df = generate_table_df(
        spark, model.LOCATIONS, 4, cid="id % 2 + 1", cntry="if(id < 2, 'Peru', 'Chad')"
    )
    profiles_df = build_customer_profiles(customers_df, demographics_df, locations_df)
    assert get_physical_plan(profiles_df).count("SortMergeJoin") == 1
    expected = [
        (0, "Male", "n/a"),
        (1, "Male", "Chad"),
        (2, "n/a", "Chad"),
        (3, "n/a", "n/a"),
    ]
    assert_same_rows(profiles_df.select("cst_id", "gender", "country"), expected)
