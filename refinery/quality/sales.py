"""Extended sales quality checks: quarantine, violation sampling, duplicates and price outliers."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from refinery import model
from refinery.functions.text import normalize_key
from refinery.operators.copies import sample_per_group
from refinery.operators.filters import filter_without_pushdown
from refinery.operators.joins import lookup
from refinery.operators.ranking import lower_medians
from refinery.plans.cleansing import (
    SALES_DATES,
    SALES_MEASURES,
    clean_sales,
    with_load_timestamp,
)
from refinery.quality.suite import bad_amounts, bad_date_order, bad_due_date
from refinery.session import run_concurrently
from refinery.sources.warehouse import Warehouse

FLAGS = ("bad_due_date", "bad_date_order", "bad_amounts")
SAMPLE_SIZE = 20
OUTLIER_FACTOR = 5


def flag_sales(raw_df: DataFrame) -> DataFrame:
    """Clean raw order lines and add the three `FLAGS` columns, which are never null."""
    default_flag = lit(False)
    clean_df = clean_sales(
        raw_df.withColumn("bad_due_date", coalesce(bad_due_date(), default_flag))
    )
    return clean_df.withColumns(
        {
            "bad_date_order": coalesce(bad_date_order(), default_flag),
            "bad_amounts": bad_amounts(),
        }
    )


def has_any_flag() -> Column:
    return greatest(*FLAGS)


def quarantine_sales(
    warehouse: Warehouse, raw_df: DataFrame, as_of: datetime | None = None
) -> tuple[int, int]:
    """Overwrite the accepted and quarantined sales tables and return their row counts.

    Each write scans the raw data once without a shuffle, which is cheaper than caching it.
    """
    flagged_df = with_load_timestamp(flag_sales(raw_df), as_of)
    accepted_count, quarantined_count = run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.replace,
                model.ACCEPTED_SALES,
                filter_without_pushdown(flagged_df, ~has_any_flag()),
            ),
            partial(
                warehouse.replace,
                model.QUARANTINED_SALES,
                filter_without_pushdown(flagged_df, has_any_flag()),
            ),
        ],
    )
    return accepted_count, quarantined_count


def sample_violations(
    flagged_df: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of failing order lines per check and order year."""
    group_keys = ["check_name", "order_year"]
    sales_columns = model.RAW_SALES.columns
    failed_checks = explode(array(*(when(col(flag), flag) for flag in FLAGS)))
    violations_df = (
        filter_without_pushdown(flagged_df, has_any_flag())
        .select(
            failed_checks.alias("check_name"),
            year("sls_order_dt").alias("order_year"),
            *sales_columns,
        )
        .filter("check_name IS NOT NULL")
    )
    return sample_per_group(violations_df, group_keys, sample_size, seed).select(
        *group_keys, "draw", "group_rows", *sales_columns
    )


def find_duplicate_lines(sales_df: DataFrame) -> DataFrame:
    """Find products that occur more than once in an order. `n_variants` is 1 for exact duplicates.

    Duplicates are rare, so a first pass shuffles only a key hash per line to find the candidates.
    """
    keys = ["order_number", "product_key"]
    lines_df = (
        sales_df.dropna(subset=["sls_ord_num", "sls_prd_key"])
        .withColumns(
            {
                "order_number": normalize_key("sls_ord_num"),
                "product_key": normalize_key("sls_prd_key"),
            }
        )
        .withColumn("fingerprint", xxhash64(*keys))
    )
    duplicate_hashes_df = (
        lines_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    return (
        lookup(lines_df, duplicate_hashes_df, ["fingerprint"], "left_semi")
        .groupBy(*keys, "sls_cust_id", *SALES_DATES, *SALES_MEASURES)
        .agg(count("*").alias("copies"))
        .groupBy(keys)
        .agg(
            F.sum("copies").alias("n_lines"),
            count("*").alias("n_variants"),
            F.sum(col("copies") * zeroifnull("sls_sales")).alias("amount"),
        )
        .filter("n_lines > 1")
    )


def find_price_outliers(sales_df: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Find order lines priced more than `factor` times above or below their product's median price."""
    priced_df = filter_without_pushdown(
        sales_df.filter("sls_prd_key IS NOT NULL"), col("sls_price") > 0
    )
    priced_df = priced_df.withColumn("product", normalize_key("sls_prd_key"))
    medians_df = lower_medians(priced_df, ["product"], "sls_price", "median_price")
    lines_df = priced_df.select(
        "product",
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_price",
    )
    price = col("sls_price").cast("bigint")
    median = col("median_price").cast("bigint")
    is_outlier = (price > median * factor) | (price * factor < median)
    return lookup(
        lines_df, medians_df, ["product"], "inner", condition=is_outlier
    ).drop("product")
