"""Intermediate materialization and product identity in the margin report."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from refinery import model, session
from refinery.gold.reports import product_margins
from refinery.session import create_local_df
from tests.support import make_table_df

SALES_LINE_SCHEMA = (
    "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int"
)


def version(
    category: str | None, product_key: str | None, cost: int, start_year: int
) -> tuple:
    return (
        1,
        category,
        product_key,
        None,
        cost,
        None,
        date(start_year, 1, 1),
        None,
        None,
    )


def test_returns_no_rows_when_products_table_is_empty(spark):
    sales_df = create_local_df(
        spark, [("K1", date(2010, 6, 1), 10, 1)], SALES_LINE_SCHEMA
    )
    assert (
        product_margins(sales_df, make_table_df(spark, model.PRODUCTS, [])).collect()
        == []
    )
