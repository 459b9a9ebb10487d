"""Entry points that run each load from a snapshot folder into a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery import model
from refinery.plans import bronze, deliveries, erasure, publish, silver
from refinery.plans.steps import LoadFailedError, results_to_df
from refinery.snapshot import Snapshot, write_and_read_back
from refinery.sources.extracts import split_fields
from refinery.sources.warehouse import CORE_TABLES, Warehouse


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six extracts, and report each table's row count, reject count and duration."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.temporary(spark)
    results = bronze.load_bronze(
        warehouse, snapshot.restore_source(), raise_on_failure=False
    )
    report = results_to_df(warehouse, results)
    return report.select(
        "step", "table_name", "status", "row_count", "rejected", "seconds"
    )


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all six silver tables, and report row counts and durations per table and in total."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.temporary(spark)
    results = silver.load_silver(
        warehouse, snapshot.as_of, bronze=snapshot, raise_on_failure=False
    )
    return silver.summarize_silver_load(warehouse, results, snapshot)


def load_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count and latest load timestamp of each silver table."""
    return silver.report_freshness(Snapshot(spark, folder))


def silver_gated_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver, and report which tables passed the quality checks and were published."""
    snapshot = Snapshot(spark, folder)
    decisions = publish.publish_silver(
        Warehouse.temporary(spark), snapshot.as_of, bronze=snapshot
    )
    return decisions.drop("staged_path", "as_of")


def extract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rejected line with its source location and reject reason."""
    rejects = deliveries.find_rejects(Snapshot(spark, folder).read(model.LINE_ARCHIVE))
    return write_and_read_back(model.REJECTS, rejects).drop("source_file")


def extract_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the header, line endings, field counts and line lengths of every delivered file."""
    return deliveries.check_files(Snapshot(spark, folder).read(model.LINE_ARCHIVE))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return every data line of the delivered files, with its source location and its fields as strings."""
    lines = deliveries.read_extract_lines(
        spark, Snapshot(spark, folder).restore_source()
    )
    return lines.filter("line_no > 1").select(
        "source_path", "file_id", "line_no", split_fields().alias("fields")
    )


def typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the type conversion, counting each extract's valid lines and its failures by reason and column."""
    return deliveries.count_parse_results(
        Snapshot(spark, folder).read(model.LINE_ARCHIVE)
    )


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load CRM customer records from their text extract."""
    return _load_raw_table(spark, folder, model.RAW_CUSTOMERS)


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load CRM product versions from their text extract."""
    return _load_raw_table(spark, folder, model.RAW_PRODUCTS)


def bronze_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load CRM order lines from their text extract."""
    return _load_raw_table(spark, folder, model.RAW_SALES)


def bronze_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Load ERP birth dates and genders from their text extract."""
    return _load_raw_table(spark, folder, model.RAW_DEMOGRAPHICS)


def bronze_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Load ERP customer countries from their text extract."""
    return _load_raw_table(spark, folder, model.RAW_LOCATIONS)


def bronze_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Load ERP product categories from their text extract."""
    return _load_raw_table(spark, folder, model.RAW_CATEGORIES)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each customer, with names trimmed and codes mapped to labels."""
    return _load_clean_table(spark, folder, model.CUSTOMERS)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return product versions with the category id split from the key and validity dates derived from version order."""
    return _load_clean_table(spark, folder, model.PRODUCTS)


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with parsed dates and repaired amounts and prices."""
    return _load_clean_table(spark, folder, model.SALES)


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return demographics keyed by CRM customer key, with future birth dates set to null."""
    return _load_clean_table(spark, folder, model.DEMOGRAPHICS)


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned countries keyed by CRM customer key, with known codes mapped to full names."""
    return _load_clean_table(spark, folder, model.LOCATIONS)


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return product categories, unchanged apart from the added load timestamp."""
    return _load_clean_table(spark, folder, model.CATEGORIES)


def _load_raw_table(spark: SparkSession, folder: str, table: model.Table) -> DataFrame:
    """Load a bronze table from the line archive. The result is empty if the archive has no file for it."""
    warehouse = Warehouse.temporary(spark)
    extracts = [model.EXTRACT_BY_TABLE[table]]
    try:
        bronze.load_bronze(
            warehouse,
            Snapshot(spark, folder).restore_source(extracts),
            extracts=extracts,
        )
    except LoadFailedError as error:
        if not isinstance(error.__cause__, bronze.MissingExtractError):
            raise
    return warehouse.read(table)


def _load_clean_table(
    spark: SparkSession, folder: str, table: model.Table
) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.temporary(spark)
    silver.load_silver(warehouse, snapshot.as_of, bronze=snapshot, tables=[table])
    return warehouse.read(table)
