"""Tests for customer activity partition sizing and results, using a plain aggregation as the reference."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from refinery.gold.reports import customer_activity, total_amount
from refinery.operators import grouping
from tests.support import assert_same_rows, get_physical_plan


def test_aggregates_skewed_customer_keys_with_bounded_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 600)
    sales_df = spark.range(18_000).selectExpr(
        "if(id % 3 = 0, 0, id div 4) AS sls_cust_id",
        "string(nullif(id div 7, 2)) AS sls_ord_num",
        "string(nullif(id % 13, 2)) AS sls_prd_key",
        "int(nullif(id % 11, 3)) AS sls_sales",
        "date_from_unix_date(int(nullif(id % 17, 3))) AS sls_order_dt",
    )
    counts = map(count_distinct, ["sls_ord_num", "sls_prd_key"])
    expected_df = sales_df.groupBy("sls_cust_id").agg(
        *counts, total_amount(), F.min("sls_order_dt"), F.max("sls_order_dt")
    )
    activity_df = customer_activity(
        spark.range(-1, 4500).toDF("cst_id"), sales_df, date(2025, 1, 1)
    )
    assert (
        f", {max(30, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in get_physical_plan(activity_df)
    )
    assert_same_rows(
        activity_df.drop("idle_days"),
        [*expected_df.collect(), (-1, 0, 0, 0, None, None)],
    )
