"""The sixteen standard data quality checks run after a silver load, and their summary report."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, when

from refinery import model
from refinery.functions.amounts import is_inconsistent
from refinery.functions.text import is_padded
from refinery.operators.checks import (
    PROFILE,
    VIOLATION,
    InvalidRowsCheck,
    InvalidValuesCheck,
    Check,
    DomainCheck,
    UniqueKeyCheck,
    count_findings,
)
from refinery.plans.cleansing import SALES_MEASURES
from refinery.session import union_all
from refinery.sources.warehouse import TableSource

# Valid date ranges; bounds are inclusive.
EARLIEST_DUE_DATE = 19000101
LATEST_DUE_DATE = 20500101
EARLIEST_BIRTH_DATE = date(1924, 1, 1)


@cache
def bad_due_date() -> Column:
    """Flag out-of-range raw due dates, including zero, negative numbers and the wrong number of digits."""
    return ~col("sls_due_dt").between(EARLIEST_DUE_DATE, LATEST_DUE_DATE)


@cache
def bad_date_order() -> Column:
    """Flag cleaned order lines whose order date is after the ship date or due date."""
    return col("sls_order_dt") > least("sls_ship_dt", "sls_due_dt")


@cache
def bad_amounts() -> Column:
    """Flag order lines whose sales, quantity and price are still inconsistent after cleansing."""
    return is_inconsistent(*map(col, SALES_MEASURES))


@lru_cache(maxsize=1)
def standard_checks(as_of: datetime) -> dict[model.Table, dict[str, Check]]:
    """Return the checks by table. Due dates are checked on raw data because cleansing nulls invalid ones."""
    cost = col("prd_cost")
    due_date = col("sls_due_dt")
    has_padded_label = (
        is_padded(col("cat")) | is_padded(col("subcat")) | is_padded(col("maintenance"))
    )
    is_invalid_birth_date = ~col("bdate").between(EARLIEST_BIRTH_DATE, as_of.date())
    return {
        model.CUSTOMERS: {
            "dq_customer_key": UniqueKeyCheck("cst_id"),
            "dq_customer_key_spaces": InvalidRowsCheck(
                is_padded(col("cst_key")), ["cst_key"]
            ),
            "dq_marital_status_domain": DomainCheck("cst_marital_status"),
        },
        model.PRODUCTS: {
            "dq_product_key": UniqueKeyCheck("prd_id"),
            "dq_product_name_spaces": InvalidRowsCheck(
                is_padded(col("prd_nm")), ["prd_nm"]
            ),
            "dq_product_cost": InvalidRowsCheck(
                cost.isNull() | (cost < 0), ["prd_cost"]
            ),
            "dq_product_line_domain": DomainCheck("prd_line"),
            "dq_product_date_order": InvalidRowsCheck(
                col("prd_start_dt") > col("prd_end_dt")
            ),
        },
        model.RAW_SALES: {
            "dq_raw_due_date": InvalidRowsCheck(
                bad_due_date(), [when(due_date != 0, due_date).alias("sls_due_dt")]
            ),
        },
        model.SALES: {
            "dq_sales_date_order": InvalidRowsCheck(bad_date_order(), costly=True),
            "dq_sales_consistency": InvalidValuesCheck(
                bad_amounts(), SALES_MEASURES, ordered=True, costly=True
            ),
        },
        model.DEMOGRAPHICS: {
            "dq_birthdate_range": InvalidValuesCheck(is_invalid_birth_date, ["bdate"]),
            "dq_gender_domain": DomainCheck("gen"),
        },
        model.LOCATIONS: {
            "dq_country_domain": DomainCheck("cntry", ordered=True),
        },
        model.CATEGORIES: {
            "dq_category_spaces": InvalidRowsCheck(has_padded_label),
            "dq_maintenance_domain": DomainCheck("maintenance"),
        },
    }


def run_check(source: TableSource, check_name: str, as_of: datetime) -> DataFrame:
    """Return the findings of the named standard check."""
    for table, checks in standard_checks(as_of).items():
        if check_name in checks:
            return checks[check_name].findings(source.read(table))
    raise ValueError(f"there is no check named {check_name}")


def build_quality_report(
    source: TableSource, as_of: datetime, kinds: Collection[str] = (VIOLATION, PROFILE)
) -> DataFrame:
    """Return one summary row per check, scanning each table once. `passed` is null for profiling checks."""
    summary_dfs, profile_names = [], []
    for table, checks in standard_checks(as_of).items():
        selected_checks = {
            name: check for name, check in checks.items() if check.kind in kinds
        }
        profile_names += [
            name for name, check in selected_checks.items() if check.kind == PROFILE
        ]
        if selected_checks:
            summary_dfs.append(
                count_findings(source.read(table), selected_checks).withColumn(
                    "table_name", lit(table.name)
                )
            )
    is_profile = col("check_name").isin(profile_names)
    return union_all(summary_dfs).select(
        "check_name",
        "table_name",
        when(is_profile, PROFILE).otherwise(VIOLATION).alias("kind"),
        "n_rows",
        when(~is_profile, col("n_rows") == 0).alias("passed"),
    )
