"""Cleansing rules that transform bronze tables into silver tables.

A table's rules map column names to expressions over the raw row. They are applied in a single
projection, so no rule sees another's result. Columns without a rule pass through. The expressions
are cached per process, because merges and streams reuse them for every batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, localtimestamp, trim

from refinery import model
from refinery.functions.amounts import repair_amount, repair_price
from refinery.functions.dates import (
    timestamp_ntz_literal,
    null_if_future,
    parse_int_date,
)
from refinery.functions.text import (
    decode,
    normalize_key,
    extract_key_prefix,
    extract_key_suffix,
    remove_chars,
    clean_text,
    standardize,
    strip_prefix,
)
from refinery.operators.versions import latest_per_key, with_validity_end

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Key formats: a raw product key is a category id, one separator and the product's own key; most ERP
# customer keys have a prefix.
CATEGORY_ID_WIDTH = 5
PRODUCT_KEY_START = 7
ERP_ID_PREFIX = "NAS"

# Raw columns used as tiebreakers between versions with the same date.
CUSTOMER_DETAILS = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
PRODUCT_TIEBREAKERS = (
    "prd_id",
    "prd_key",
    "prd_nm",
    "prd_cost",
    "prd_line",
    "prd_end_dt",
)

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")


@cache
def customer_rules() -> dict[str, Column]:
    return {
        "cst_firstname": trim("cst_firstname"),
        "cst_lastname": trim("cst_lastname"),
        "cst_marital_status": decode("cst_marital_status", MARITAL_STATUSES),
        "cst_gndr": decode("cst_gndr", CRM_GENDERS),
    }


@cache
def product_rules() -> dict[str, Column]:
    """Return rules for `build_product_histories` output. The derived end date replaces the manually entered one."""
    return {
        "cat_id": extract_key_prefix("prd_key", CATEGORY_ID_WIDTH),
        "prd_key": extract_key_suffix("prd_key", PRODUCT_KEY_START),
        "prd_cost": coalesce("prd_cost", lit(0)),
        "prd_line": decode("prd_line", PRODUCT_LINES),
        "prd_start_dt": col("prd_start_dt").cast("date"),
        "prd_end_dt": col("valid_to"),
    }


@cache
def sales_rules() -> dict[str, Column]:
    measures = [col(name) for name in SALES_MEASURES]
    date_rules = {name: parse_int_date(col(name)) for name in SALES_DATES}
    return {
        **date_rules,
        "sls_sales": repair_amount(*measures),
        "sls_price": repair_price(*measures),
    }


def demographic_rules(as_of: datetime) -> dict[str, Column]:
    return {
        "cid": strip_prefix(col("cid"), ERP_ID_PREFIX),
        "bdate": null_if_future(col("bdate"), as_of),
        "gen": decode("gen", ERP_GENDERS),
    }


@cache
def location_rules() -> dict[str, Column]:
    return {
        "cid": remove_chars("cid", "-"),
        "cntry": standardize(clean_text("cntry"), COUNTRIES),
    }


def get_latest_customers(raw: DataFrame, *measures: Column) -> DataFrame:
    """Return the latest raw record for each customer, dropping records with a null id."""
    records_with_id = raw.filter("cst_id IS NOT NULL")
    return latest_per_key(
        records_with_id, ["cst_id"], "cst_create_date", CUSTOMER_DETAILS, *measures
    )


def build_product_histories(raw: DataFrame, more_ties: Sequence[str] = ()) -> DataFrame:
    """Add `valid_to` to raw product versions, partitioning by the full raw key including its category prefix."""
    return with_validity_end(
        raw,
        normalize_key("prd_key"),
        "prd_start_dt",
        [*PRODUCT_TIEBREAKERS, *more_ties],
        "valid_to",
    )


def clean_customers(raw: DataFrame, *measures: Column) -> DataFrame:
    """Return one cleaned row per customer, with any `measures` aggregated over all of the customer's records."""
    return get_latest_customers(raw, *measures).withColumns(customer_rules())


def clean_products(raw: DataFrame, more_ties: Sequence[str] = ()) -> DataFrame:
    return (
        build_product_histories(raw, more_ties)
        .withColumns(product_rules())
        .drop("valid_to")
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    return raw.withColumns(sales_rules())


def clean_demographics(raw: DataFrame, as_of: datetime) -> DataFrame:
    return raw.withColumns(demographic_rules(as_of))


def clean_locations(raw: DataFrame) -> DataFrame:
    return raw.withColumns(location_rules())


def with_load_timestamp(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add the load timestamp column, set to `as_of` or, by default, the query execution time."""
    return df.withColumn(
        model.LOAD_TIMESTAMP_COLUMN,
        localtimestamp() if as_of is None else timestamp_ntz_literal(as_of),
    )


def transform_to_silver(
    table: model.Table, raw: DataFrame, as_of: datetime
) -> DataFrame:
    """Clean the bronze rows for the given silver table and add the load timestamp."""
    clean = {
        model.CUSTOMERS: clean_customers,
        model.PRODUCTS: clean_products,
        model.SALES: clean_sales,
        model.DEMOGRAPHICS: lambda df: clean_demographics(df, as_of),
        model.LOCATIONS: clean_locations,
        model.CATEGORIES: lambda df: df,
    }[table]
    return with_load_timestamp(clean(raw), as_of).select(table.columns)
