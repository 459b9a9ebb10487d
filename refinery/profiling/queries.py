"""Entry points for running profiling queries against a snapshot folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from refinery import model
from refinery.profiling import columns, sales
from refinery.snapshot import Snapshot

ALL_COLUMNS = {table: table.columns for table in model.BRONZE_TABLES}
TEXT_KEYS = {
    model.RAW_CUSTOMERS: ["cst_key"],
    model.RAW_PRODUCTS: ["prd_key"],
    model.RAW_SALES: ["sls_ord_num", "sls_prd_key"],
    model.RAW_DEMOGRAPHICS: ["cid"],
    model.RAW_LOCATIONS: ["cid"],
    model.RAW_CATEGORIES: ["id"],
}
SHUFFLE_KEYS = {
    model.RAW_CUSTOMERS: ["cst_id"],
    model.RAW_PRODUCTS: ["prd_key"],
    model.RAW_SALES: ["sls_ord_num", "sls_prd_key", "sls_cust_id"],
}


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null count, distinct count, min, max and most frequent value of every raw column."""
    return columns.profile_columns(_read_raw_columns(spark, folder, ALL_COLUMNS))


def key_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile raw key formats to reveal prefixes and padding that no cleansing rule handles yet."""
    return columns.profile_formats(_read_raw_columns(spark, folder, TEXT_KEYS))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of every raw column. Cheap enough to run after each load."""
    return columns.estimate_cardinality(_read_raw_columns(spark, folder, ALL_COLUMNS))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find skewed grouping and join keys, such as catch-all accounts, placeholders and nulls."""
    return columns.find_hot_keys(_read_raw_columns(spark, folder, SHUFFLE_KEYS)).drop(
        "table_name"
    )


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly quantiles of amount, quantity and price, for setting validation ranges."""
    return sales.estimate_sales_quantiles(Snapshot(spark, folder).read(model.SALES))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate rolling 30-day and 365-day active customer counts for each order date."""
    return sales.estimate_active_customers(Snapshot(spark, folder).read(model.SALES))


def _read_raw_columns(
    spark: SparkSession, folder: str, chosen: Mapping[model.Table, Sequence[str]]
) -> dict[str, DataFrame]:
    snapshot = Snapshot(spark, folder)
    return {
        table.name: snapshot.read(table).select(*column_names)
        for table, column_names in chosen.items()
    }
