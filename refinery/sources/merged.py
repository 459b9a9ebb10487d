"""The silver layer with incremental batches merged in, for quality checks, the star schema and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from refinery import model
from refinery.sources.warehouse import Warehouse

SILVER_TO_MERGED = {
    model.CUSTOMERS: model.MERGED_CUSTOMERS,
    model.PRODUCTS: model.MERGED_PRODUCTS,
    model.SALES: model.MERGED_SALES,
}


class MergedLayer:
    """A table source that redirects reads to a warehouse's merged tables and passes other reads through.

    A row's load timestamp is its batch date, or null if it did not come from a batch. Reading raw sales
    returns the current order lines with their original source values.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def read(self, table: model.Table) -> DataFrame:
        if table == model.RAW_SALES:
            merged_columns = model.MERGED_SALES.columns
            select_exprs = (
                f"raw_{name} AS {name}" if f"raw_{name}" in merged_columns else name
                for name in table.columns
            )
            return self._warehouse.read(model.MERGED_SALES).selectExpr(*select_exprs)
        if table in SILVER_TO_MERGED:
            load_timestamp = (
                col("batch_date")
                .cast("timestamp_ntz")
                .alias(model.LOAD_TIMESTAMP_COLUMN)
            )
            return self._warehouse.read(SILVER_TO_MERGED[table]).select(
                *table.data_columns, load_timestamp
            )
        return self._warehouse.read(table)
