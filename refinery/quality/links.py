"""Referential integrity and consistency checks across the cleansed CRM and ERP tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, expr, lit

from refinery import model
from refinery.functions.text import normalize_key, normalize_join_key
from refinery.operators.joins import lookup
from refinery.operators.timelines import overlap_runs
from refinery.session import union_all
from refinery.sources.warehouse import TableSource

# Maps each relationship to its foreign key column and the key column it references.
FOREIGN_KEYS = {
    "sales_customer": ((model.SALES, "sls_cust_id"), (model.CUSTOMERS, "cst_id")),
    "sales_product": ((model.SALES, "sls_prd_key"), (model.PRODUCTS, "prd_key")),
    "product_category": ((model.PRODUCTS, "cat_id"), (model.CATEGORIES, "id")),
    "demographics_customer": (
        (model.DEMOGRAPHICS, "cid"),
        (model.CUSTOMERS, "cst_key"),
    ),
    "location_customer": ((model.LOCATIONS, "cid"), (model.CUSTOMERS, "cst_key")),
}


def find_orphan_keys(tables: TableSource) -> DataFrame:
    """Return null or unmatched foreign keys and their row counts for each relationship.

    Both sides of all relationships go through one aggregation instead of joins, so a hot key is reduced
    to one row per task before the shuffle, and duplicate target keys cause no fan-out.
    """
    dfs_by_table = {table: tables.read(table) for table in model.SILVER_TABLES}

    def select_keys(
        relationship: str, table: model.Table, column: str, is_target: bool
    ) -> DataFrame:
        key = (
            normalize_key(column)
            if table.types[column] == "string"
            else col(column).cast("string")
        )
        return dfs_by_table[table].select(
            lit(relationship).alias("link"),
            key.alias("key_value"),
            lit(is_target).alias("is_target"),
        )

    keys_df = union_all(
        select_keys(relationship, *side, is_target)
        for relationship, (source, target) in FOREIGN_KEYS.items()
        for side, is_target in ((source, False), (target, True))
    )
    return (
        keys_df.groupBy("link", "key_value")
        .agg(
            count_if(~col("is_target")).alias("n_rows"),
            bool_or("is_target").alias("found"),
        )
        .filter("n_rows > 0 AND (key_value IS NULL OR NOT found)")
        .drop("found")
    )


def find_gender_conflicts(
    customers_df: DataFrame, demographics_df: DataFrame
) -> DataFrame:
    """Return customers with conflicting gender values across their CRM record and all their ERP records."""
    erp_df = demographics_df.groupBy(normalize_join_key("cid").alias("key")).agg(
        count_if(col("gen") == "Female").alias("erp_female"),
        count_if(col("gen") == "Male").alias("erp_male"),
    )
    crm_df = customers_df.select(
        "cst_id", "cst_gndr", normalize_join_key("cst_key").alias("key")
    )
    has_conflict = expr(
        "(cst_gndr = 'Female' OR erp_female > 0) AND (cst_gndr = 'Male' OR erp_male > 0)"
    )
    return lookup(crm_df, erp_df, ["key"], "inner", condition=has_conflict).drop("key")


def find_product_overlaps(products_df: DataFrame) -> DataFrame:
    """Return periods in which a sale would match multiple versions because product histories share a join key."""
    versions_df = products_df.withColumn("product_key", normalize_join_key("prd_key"))
    return overlap_runs(versions_df, "product_key", "prd_start_dt", "prd_end_dt")
