"""Named queries that build gold tables and reports from a snapshot folder."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from refinery import model
from refinery.gold import customers, reports
from refinery.model import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from refinery.session import run_concurrently
from refinery.snapshot import Snapshot, write_and_read_back

CATALOG_FROM = date(2020, 1, 1)
CATALOG_TO = date(2024, 12, 31)


def gold_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension: one row per CRM customer, with ERP birth date, gender and country."""
    read = Snapshot(spark, folder).read
    dimension = customers.build_customer_dimension(
        read(CUSTOMERS), read(DEMOGRAPHICS), read(LOCATIONS)
    )
    return write_and_read_back(model.DIM_CUSTOMERS, dimension)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 customer history, including versions that the silver layer discards."""
    history = customers.build_customer_history(
        Snapshot(spark, folder).read(model.RAW_CUSTOMERS)
    )
    return write_and_read_back(model.CUSTOMER_HISTORY, history)


def report_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales, orders and customers by year, country and category, with all subtotals."""
    read = Snapshot(spark, folder).read
    return reports.sales_cube(
        read(SALES), read(CUSTOMERS), read(LOCATIONS), read(PRODUCTS), read(CATEGORIES)
    )


def report_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly sales trend."""
    return reports.monthly_sales(Snapshot(spark, folder).read(SALES))


def report_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Report each customer's purchase activity and rank by total spend."""
    snapshot = Snapshot(spark, folder)
    return reports.customer_report(
        snapshot.read(CUSTOMERS), snapshot.read(SALES), snapshot.as_of.date()
    )


def report_customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Report retention and cumulative spend by monthly acquisition cohort."""
    return reports.customer_cohorts(Snapshot(spark, folder).read(SALES))


def report_product_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Report product margins using the cost in effect on the order date, ranked within each category."""
    read = Snapshot(spark, folder).read
    return reports.product_margins(read(SALES), read(PRODUCTS))


def report_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Report shipping lead times and late shipments by country and year."""
    read = Snapshot(spark, folder).read
    return reports.shipping_times(read(SALES), read(CUSTOMERS), read(LOCATIONS))
