"""Wrappers that run each streaming job to completion over a snapshot and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery import model
from refinery.snapshot import Snapshot
from refinery.sources.warehouse import Warehouse
from refinery.streaming import jobs
from refinery.streaming.sinks import await_all


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and rejected count for each ingested file."""
    warehouse = Warehouse.temporary(spark)
    await_all(jobs.ingest_extracts(warehouse, Snapshot(spark, folder).restore_source()))
    warehouse.ensure_tables([model.INGESTED_FILES])
    grouped_by_file = warehouse.read(model.INGESTED_FILES).groupBy(
        "table_name", "file_id"
    )
    return grouped_by_file.agg(
        F.sum("row_count").alias("row_count"), F.sum("rejected").alias("rejected")
    )


def stream_silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver sales table, loaded from a stream of raw order lines."""
    warehouse = Warehouse.temporary(spark)
    jobs.append_clean_sales(
        warehouse, Snapshot(spark, folder).stream(model.RAW_SALES)
    ).awaitTermination()
    return warehouse.read(model.SALES)


def stream_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest record and record count from a possibly out-of-order stream."""
    warehouse = Warehouse.temporary(spark)
    jobs.keep_latest_customers(
        warehouse, Snapshot(spark, folder).stream(model.RAW_CUSTOMERS)
    ).awaitTermination()
    return warehouse.read(model.LIVE_CUSTOMERS)


def stream_product_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Return product versions with their validity dates from a possibly out-of-order stream."""
    warehouse = Warehouse.temporary(spark)
    jobs.keep_product_validity(
        warehouse, Snapshot(spark, folder).stream(model.RAW_PRODUCTS)
    ).awaitTermination()
    return warehouse.read(model.LIVE_PRODUCTS).select(model.PRODUCTS.data_columns)


def stream_dq_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return failure counts per order week for the three sales quality checks, from a stream of raw order lines."""
    warehouse = Warehouse.temporary(spark)
    jobs.monitor_sales_quality(
        warehouse, Snapshot(spark, folder).stream(model.RAW_SALES)
    ).awaitTermination()
    return warehouse.read(model.WEEKLY_QUALITY)


def stream_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales per country from a stream of order batches."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.temporary(spark)
    customers_df = snapshot.read(model.CUSTOMERS)
    locations_df = snapshot.read(model.LOCATIONS)
    jobs.keep_country_sales(
        warehouse, snapshot.stream(model.SALES_BATCHES), customers_df, locations_df
    ).awaitTermination()
    return warehouse.read(model.COUNTRY_SALES)
