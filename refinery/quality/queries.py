"""Entry points for running data quality checks against a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from refinery import model
from refinery.operators.checks import UniqueKeyCheck
from refinery.quality import drift, impact, links, sales, suite
from refinery.session import union_all
from refinery.snapshot import Snapshot, write_and_read_back
from refinery.sources.warehouse import Warehouse


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sixteen standard checks and return a pass/fail report."""
    snapshot = Snapshot(spark, folder)
    return suite.build_quality_report(snapshot, snapshot.as_of)


def dq_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return null or duplicate customer IDs in bronze and silver. Silver should have none."""
    snapshot = Snapshot(spark, folder)
    return union_all(
        UniqueKeyCheck("cst_id")
        .findings(snapshot.read(table))
        .select(lit(table.layer).alias("layer"), "*")
        for table in (model.RAW_CUSTOMERS, model.CUSTOMERS)
    )


def dq_customer_key_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer keys with a leading space, which fail to join to their ERP rows."""
    return _check(spark, folder, "dq_customer_key_spaces")


def dq_marital_status_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct marital status values."""
    return _check(spark, folder, "dq_marital_status_domain")


def dq_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return null or duplicate product IDs."""
    return _check(spark, folder, "dq_product_key")


def dq_product_name_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return product names with a leading space."""
    return _check(spark, folder, "dq_product_name_spaces")


def dq_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return negative or null product costs."""
    return _check(spark, folder, "dq_product_cost")


def dq_product_line_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct product lines."""
    return _check(spark, folder, "dq_product_line_domain")


def dq_product_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return product versions that end before they start because they were superseded on their start date."""
    return _check(spark, folder, "dq_product_date_order")


def dq_raw_due_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-range raw due dates, with zero shown as null."""
    return _check(spark, folder, "dq_raw_due_date")


def dq_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales lines whose ship date or due date precedes the order date."""
    return _check(spark, folder, "dq_sales_date_order")


def dq_sales_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Return sorted combinations of amount, quantity and price that remain inconsistent after cleansing."""
    return _check(spark, folder, "dq_sales_consistency")


def dq_birthdate_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return birth dates that are implausibly old or in the future."""
    return _check(spark, folder, "dq_birthdate_range")


def dq_gender_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct ERP gender values."""
    return _check(spark, folder, "dq_gender_domain")


def dq_country_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct countries, sorted to make nonstandard spellings easy to spot."""
    return _check(spark, folder, "dq_country_domain")


def dq_category_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return categories with a leading space in any label."""
    return _check(spark, folder, "dq_category_spaces")


def dq_maintenance_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct maintenance values."""
    return _check(spark, folder, "dq_maintenance_domain")


def dq_broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphan keys for each of the five foreign key relationships between the silver tables."""
    return links.find_orphan_keys(Snapshot(spark, folder))


def dq_gender_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers with conflicting gender values across source records."""
    snapshot = Snapshot(spark, folder)
    return links.find_gender_conflicts(
        snapshot.read(model.CUSTOMERS), snapshot.read(model.DEMOGRAPHICS)
    )


def dq_product_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return periods in which multiple versions of the same product are valid."""
    return links.find_product_overlaps(Snapshot(spark, folder).read(model.PRODUCTS))


def dq_repeated_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that appear more than once in an order."""
    return sales.find_duplicate_lines(Snapshot(spark, folder).read(model.SALES))


def dq_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales lines whose price is an outlier relative to the product's median."""
    return sales.find_price_outliers(Snapshot(spark, folder).read(model.SALES))


def dq_violation_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of twenty failing lines per sales check and order year."""
    return sales.sample_violations(
        sales.flag_sales(Snapshot(spark, folder).read(model.RAW_SALES))
    )


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split sales into accepted and quarantined lines, and return the quarantined lines with their flags."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.temporary(spark)
    sales.quarantine_sales(warehouse, snapshot.read(model.RAW_SALES), snapshot.as_of)
    return warehouse.read(model.QUARANTINED_SALES)


def cleansing_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values each rule fills, sets to null, changes or leaves unknown."""
    snapshot = Snapshot(spark, folder)
    return impact.compute_cleansing_impact(snapshot, snapshot.as_of)


def customer_discards(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw customer rows excluded from silver, with the discard reason."""
    discarded_df = impact.find_discarded_customers(
        Snapshot(spark, folder).read(model.RAW_CUSTOMERS)
    )
    return write_and_read_back(model.CUSTOMER_DISCARDS, discarded_df)


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw and cleansed sales totals by month."""
    return impact.reconcile_sales(Snapshot(spark, folder).read(model.RAW_SALES))


def dq_batch_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure categorical and numeric drift between each weekly batch and the loaded data."""
    return drift.compute_batch_drift(Snapshot(spark, folder))


def _check(spark: SparkSession, folder: str, name: str) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    return suite.run_check(snapshot, name, snapshot.as_of)
