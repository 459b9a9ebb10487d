"""Tests for the cube's partition sizing and distinct counts, using Spark's built-in cube as the reference."""

from __future__ import annotations

from pyspark.sql.functions import count, count_distinct, grouping_id

from refinery.gold.reports import CUBE_DIMENSIONS, _aggregate_cube, total_amount
from refinery.operators import grouping
from tests.support import assert_same_rows, get_physical_plan


def test_counts_distinct_orders_and_customers_with_bounded_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 300)
    sales_df = spark.range(9000).selectExpr(
        "int(nullif(id % 3, 0)) AS order_year",
        "string(id % 2) AS country",
        "string(id % 5) AS category",
        "string(nullif(id div 2, 4)) AS order",
        "if(id % 7 = 0, 0, nullif(id % 4001, 4)) AS customer",
        "int(nullif(id % 11, 3)) AS sls_sales",
    )
    measures = (
        count("*"),
        count_distinct("order"),
        count_distinct("customer"),
        total_amount(),
    )
    expected_df = sales_df.cube(*CUBE_DIMENSIONS).agg(
        *measures, grouping_id().alias("rolled_up")
    )
    cube_df = _aggregate_cube(sales_df)
    assert (
        f", {max(30, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in get_physical_plan(cube_df)
    )
    assert_same_rows(
        cube_df, expected_df.select("rolled_up", *expected_df.columns[:-1])
    )
