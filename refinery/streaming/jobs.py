"""Streaming jobs. Each returns its running query; `every` is the trigger interval (see `start_stream`)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, trunc
from pyspark.sql.streaming import StreamingQuery

from refinery import model
from refinery.gold.reports import UNKNOWN_LABEL, customer_countries
from refinery.incremental.batches import undated
from refinery.incremental.products import add_versions
from refinery.incremental.sales import OrderTotals
from refinery.operators.joins import lookup
from refinery.plans.bronze import ParsedExtract
from refinery.plans.cleansing import clean_customers, clean_sales, with_load_timestamp
from refinery.quality.sales import FLAGS, has_any_flag, flag_sales
from refinery.session import materialize, run_concurrently
from refinery.sources.extracts import ExtractReader, locate_lines
from refinery.sources.warehouse import Warehouse
from refinery.streaming.sinks import (
    batch_part_name,
    require_empty_or_checkpointed,
    start_aggregation,
    start_stream,
)


def ingest_extracts(
    warehouse: Warehouse,
    source_dir: str,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Append files to the bronze tables as they land in `source_dir`, with one query per extract.

    Raises if a table was populated by a full load, since there is no record of which files its rows came from.
    """
    require_empty_or_checkpointed(warehouse, model.BRONZE_TABLES)
    reader = ExtractReader(warehouse.spark)
    return [
        start_stream(
            reader.stream(f"{source_dir}/{extract.path}", max_files_per_batch),
            warehouse,
            extract.table,
            partial(_append_files, warehouse, extract),
            every,
        )
        for extract in model.EXTRACTS
    ]


def _append_files(
    warehouse: Warehouse, extract: model.Extract, lines: DataFrame, number: int
) -> None:
    part_name = f"{extract.table.name}/{batch_part_name(number)}"
    parsed = ParsedExtract(locate_lines(lines), extract)
    counts = parsed.store_rows(
        partial(
            warehouse.replace_part, extract.table, batch_part_name(number), check=False
        )
    )
    writes = [
        partial(
            warehouse.replace_part,
            model.INGESTED_FILES,
            part_name,
            parsed.file_counts(),
        )
    ]
    if counts["rejected"]:
        writes.append(
            partial(warehouse.replace_part, model.REJECTS, part_name, parsed.rejects())
        )
    run_concurrently(warehouse.spark, writes)


def append_clean_sales(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Clean incoming order lines and append them to the silver table with a load timestamp."""
    require_empty_or_checkpointed(warehouse, [model.SALES])

    def write_batch(batch_df: DataFrame, number: int) -> None:
        warehouse.replace_part(
            model.SALES, batch_part_name(number), batch_df, check=False
        )

    return start_stream(
        with_load_timestamp(clean_sales(raw)),
        warehouse,
        model.SALES,
        write_batch,
        every,
    )


def keep_latest_customers(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest record for each customer. State holds one raw record and one count per customer."""
    latest_df = clean_customers(raw, count("*").alias("n_records"))
    return start_aggregation(latest_df, warehouse, model.LIVE_CUSTOMERS, every)


def keep_product_validity(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge incoming versions into the product history, updating the end dates of existing versions."""
    target = warehouse.versioned(model.LIVE_PRODUCTS)

    def write_batch(batch_df: DataFrame, number: int) -> None:
        add_versions(target, number, undated(batch_df), corrects_ids=False)

    return start_stream(raw, warehouse, model.LIVE_PRODUCTS, write_batch, every)


def monitor_sales_quality(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count the lines that fail each sales quality check per order week. State holds one row per week."""
    weekly_df = (
        flag_sales(raw)
        .groupBy(trunc("sls_order_dt", "week").alias("week_start"))
        .agg(
            count("*").alias("n_lines"),
            *(count_if(flag).alias(f"n_{flag}") for flag in FLAGS),
            count_if(has_any_flag()).alias("n_bad"),
        )
        .withColumn("bad_share", col("n_bad") / col("n_lines"))
    )
    return start_aggregation(weekly_df, warehouse, model.WEEKLY_QUALITY, every)


def keep_country_sales(
    warehouse: Warehouse,
    batches: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily sales per country from order batches, where a restated order replaces its previous version.

    The customer-to-country lookup is materialized when the query starts. A replaced order is subtracted from
    the country it was originally attributed to, even if the customer has since moved.
    """
    countries_df = materialize(customer_countries(customers, locations))
    totals = OrderTotals(warehouse, model.COUNTRY_SALES, model.COUNTRY_SALES_LEDGER)

    def write_batch(batch_df: DataFrame, number: int) -> None:
        totals.apply(
            lookup(batch_df, countries_df, ["sls_cust_id"]).fillna(
                {"country": UNKNOWN_LABEL}
            ),
            number,
        )

    order_lines_df = clean_sales(batches).selectExpr(
        "sls_ord_num",
        "sls_cust_id",
        "sls_order_dt AS order_date",
        "sls_sales",
        "batch_date",
    )
    return start_stream(
        order_lines_df, warehouse, model.COUNTRY_SALES, write_batch, every
    )
