"""Queries that show the raw inputs and cleansed outputs of individual cleansing rules.

`cleansing_impact` reports how many values each rule changes. Use these queries to drill down into
which codes map to unknown, or to review a rule's behavior before changing it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from refinery import model
from refinery.functions.text import clean_text
from refinery.plans.cleansing import (
    SALES_DATES,
    SALES_MEASURES,
    get_latest_customers,
    build_product_histories,
)
from refinery.quality.impact import compute_rule_effects, get_rule_inputs
from refinery.snapshot import Snapshot


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest raw record for each customer."""
    return get_latest_customers(Snapshot(spark, folder).read(model.RAW_CUSTOMERS))


def validity_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return every raw product version with both the derived `valid_to` and the manually entered end date."""
    return build_product_histories(Snapshot(spark, folder).read(model.RAW_PRODUCTS))


def trim_names(spark: SparkSession, folder: str) -> DataFrame:
    """Show names before and after trimming leading and trailing spaces."""
    return _query_rule_effects(
        spark, folder, model.RAW_CUSTOMERS, ["cst_firstname", "cst_lastname"]
    )


def decode_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Show CRM marital status codes and their labels."""
    return _query_rule_effects(
        spark, folder, model.RAW_CUSTOMERS, ["cst_marital_status"]
    )


def decode_crm_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Show CRM gender codes and their labels. Full words are not valid CRM codes."""
    return _query_rule_effects(spark, folder, model.RAW_CUSTOMERS, ["cst_gndr"])


def decode_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Show CRM product line codes and their labels."""
    return _query_rule_effects(spark, folder, model.RAW_PRODUCTS, ["prd_line"])


def decode_erp_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Show ERP gender values, both codes and full words, and their labels."""
    return _query_rule_effects(spark, folder, model.RAW_DEMOGRAPHICS, ["gen"])


def derive_category_id(spark: SparkSession, folder: str) -> DataFrame:
    """Show the category ID extracted from each raw product key."""
    return _query_rule_effects(
        spark, folder, model.RAW_PRODUCTS, ["cat_id"], ["prd_key"]
    )


def derive_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Show the sales join key extracted from each raw product key."""
    return _query_rule_effects(spark, folder, model.RAW_PRODUCTS, ["prd_key"])


def default_missing_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Show costs before and after filling nulls with zero."""
    return _query_rule_effects(spark, folder, model.RAW_PRODUCTS, ["prd_cost"])


def truncate_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Show start timestamps before and after truncating to a date."""
    return _query_rule_effects(spark, folder, model.RAW_PRODUCTS, ["prd_start_dt"])


def parse_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Show the date parsed from each integer in the three date columns, or null if it is invalid."""
    return _query_rule_effects(spark, folder, model.RAW_SALES, SALES_DATES)


def repair_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Show the cleansed amount for each raw combination of amount, quantity and price."""
    return _query_rule_effects(
        spark, folder, model.RAW_SALES, ["sls_sales"], SALES_MEASURES
    )


def repair_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Show the cleansed price for each raw combination of amount, quantity and price."""
    return _query_rule_effects(
        spark, folder, model.RAW_SALES, ["sls_price"], SALES_MEASURES
    )


def strip_id_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Show ERP customer IDs before and after stripping the prefix."""
    return _query_rule_effects(spark, folder, model.RAW_DEMOGRAPHICS, ["cid"])


def null_future_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Show birth dates before and after setting future dates to null."""
    return _query_rule_effects(spark, folder, model.RAW_DEMOGRAPHICS, ["bdate"])


def strip_id_separators(spark: SparkSession, folder: str) -> DataFrame:
    """Show the location table's customer IDs before and after removing hyphens."""
    return _query_rule_effects(spark, folder, model.RAW_LOCATIONS, ["cid"])


def standardize_country(spark: SparkSession, folder: str) -> DataFrame:
    """Show each raw ERP country value and its standardized name."""
    return _query_rule_effects(spark, folder, model.RAW_LOCATIONS, ["cntry"])


def scrub_control_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Show countries after removing line breaks and non-breaking spaces, but before mapping codes to names."""
    locations_df = Snapshot(spark, folder).read(model.RAW_LOCATIONS)
    return compute_rule_effects(locations_df, {"cntry": clean_text("cntry")}, ["cntry"])


def _query_rule_effects(
    spark: SparkSession,
    folder: str,
    table: model.Table,
    outputs: Sequence[str],
    inputs: Sequence[str] = (),
) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    return compute_rule_effects(
        *get_rule_inputs(snapshot, table, snapshot.as_of), outputs, inputs
    )
