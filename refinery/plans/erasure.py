"""Erase customers from every table that holds their data, keeping their sales with null customer references.

A table's retained rows are staged first, then overwrite the table and its version history. If a run is interrupted
in between, the next run completes it. Customer records are deleted last, because they determine which keys to erase.

Data with no parsable customer id is out of scope: rejected lines and streaming state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from refinery import model
from refinery.functions.text import normalize_code, null_if_empty, strip_prefix
from refinery.model import Table
from refinery.operators.joins import lookup, sparse_lookup
from refinery.plans.cleansing import ERP_ID_PREFIX, location_rules
from refinery.session import create_local_df, materialize, run_concurrently, union_all
from refinery.sources.warehouse import Warehouse

_REPORT_SCHEMA = "layer string, table_name string, n_deleted bigint, n_blanked bigint, row_count bigint"
_PERSONAL_COLUMNS = {"cst_id", "cst_key", "cid", "sls_cust_id"}
_STAGING_PREFIX = "erasing_"


def erase_customers(warehouse: Warehouse, ids: DataFrame) -> DataFrame:
    """Erase the customers in column `cst_id` of `ids`, and report the affected row counts for each stored table.

    Rows are deleted if they match one of the ids, or a CRM key used only by those ids. Key matching ignores case
    and surrounding spaces. User-defined tables are handled like the declared ones, based on column names. Master
    records merge several customers, so they are dropped and must be rebuilt.
    """
    tables = [
        table
        for table in warehouse.known_tables()
        if table.format == "parquet" and not _is_staging(table)
    ]
    for table in tables:
        _commit_staged_rows(warehouse, table)
    ids = materialize(ids.select(col("cst_id").cast("bigint")).dropna().distinct())
    customer_tables = [
        model.RAW_CUSTOMERS,
        *filter(warehouse.exists, (model.MERGED_CUSTOMERS, model.LIVE_CUSTOMERS)),
    ]
    keys = materialize(
        _find_exclusive_keys(union_all(map(warehouse.read, customer_tables)), ids)
    )

    has_master_ids = warehouse.exists(model.MASTER_IDS)
    if (
        has_master_ids
        and not sparse_lookup(
            warehouse.read(model.MASTER_IDS), ids, ["cst_id"]
        ).isEmpty()
    ):
        warehouse.drop(model.CUSTOMER_MASTER)
        warehouse.drop(model.MASTER_IDS)

    erase = partial(_erase_from, warehouse, ids, keys)
    tasks = [
        partial(erase, table)
        for table in tables
        if table not in customer_tables and warehouse.exists(table)
    ]
    return create_local_df(
        warehouse.spark,
        [*run_concurrently(warehouse.spark, tasks), *map(erase, customer_tables)],
        _REPORT_SCHEMA,
    )


def find_purged_ids(raw: DataFrame, next_raw: DataFrame) -> DataFrame:
    """Return the customer ids in `raw` that are missing from the next full extract."""
    return (
        raw.select("cst_id")
        .dropna()
        .distinct()
        .join(next_raw.select("cst_id").distinct(), "cst_id", "left_anti")
    )


def _normalize_key(key: Column) -> Column:
    return null_if_empty(normalize_code(key)).alias("_key")


def _find_exclusive_keys(customers: DataFrame, ids: DataFrame) -> DataFrame:
    id_key_pairs = customers.select("cst_id", _normalize_key(col("cst_key"))).dropna()
    candidate_keys = materialize(
        sparse_lookup(id_key_pairs, ids, ["cst_id"]).select("_key").distinct()
    )
    shared_keys = (
        lookup(
            sparse_lookup(id_key_pairs, candidate_keys, ["_key"]),
            ids,
            ["cst_id"],
            "left_anti",
        )
        .select("_key")
        .distinct()
    )
    return candidate_keys.join(shared_keys, "_key", "left_anti")


def _customer_key_column(table: Table) -> Column | None:
    """Return an expression for the table's cleaned customer key, or None if it has no such column."""
    if table == model.RAW_DEMOGRAPHICS:
        return strip_prefix(col("cid"), ERP_ID_PREFIX)
    if table == model.RAW_LOCATIONS:
        return location_rules()["cid"]
    return next(
        (col(name) for name in ("cst_key", "cid") if name in table.columns), None
    )


def _erase_from(
    warehouse: Warehouse, ids: DataFrame, keys: DataFrame, table: Table
) -> tuple:
    df = warehouse.read(table)
    flagged, is_deleted, is_blanked = _mark_for_erasure(table, df, ids, keys)
    # Old and rejected versions may hold rows that the current one does not. The scan stops at the first match.
    is_affected = _PERSONAL_COLUMNS & set(table.columns) and (
        warehouse.versioned(table).has_files()
        or not flagged.filter(is_deleted | is_blanked).isEmpty()
    )
    if not is_affected:
        return table.layer, table.name, 0, 0, df.count()

    metrics = {
        "n_deleted": is_deleted,
        "n_blanked": is_blanked & ~is_deleted,
        "row_count": ~is_deleted,
    }
    foreign_keys = [
        name for name in ("sls_cust_id", "customer_sk") if name in table.columns
    ]
    observation = Observation()
    retained = (
        flagged.observe(
            observation,
            *(count_if(condition).alias(name) for name, condition in metrics.items()),
        )
        .filter(~is_deleted)
        .withColumns({name: when(~is_blanked, col(name)) for name in foreign_keys})
    )
    warehouse.versioned(_staging_table(table)).overwrite(retained, 0)
    _commit_staged_rows(warehouse, table)
    return table.layer, table.name, *(observation.get[name] for name in metrics)


def _mark_for_erasure(
    table: Table, df: DataFrame, ids: DataFrame, keys: DataFrame
) -> tuple[DataFrame, Column, Column]:
    """Return `df` with helper columns, plus predicates for deleting a row and for nulling its customer references."""
    is_deleted = is_blanked = lit(False)
    if "cst_id" in table.columns:
        df, is_deleted = _with_match(df, "cst_id", ids)
    if (key := _customer_key_column(table)) is not None:
        df, matches_key = _with_match(df.select("*", _normalize_key(key)), "_key", keys)
        is_deleted |= matches_key
    if "sls_cust_id" in table.columns:
        df, is_blanked = _with_match(df, "sls_cust_id", ids)
    return df, is_deleted, is_blanked


def _with_match(
    df: DataFrame, column: str, values: DataFrame
) -> tuple[DataFrame, Column]:
    """Return `df` with a match flag, plus a predicate that is true where `column` is in the distinct `values`."""
    values = values.toDF(column)
    data_type = df.schema[column].dataType
    flag_col = f"_erasing_{column}"
    if values.schema[column].dataType != data_type:
        # Casting to a user table's narrower type can create duplicates; deduplicate so that no row matches twice.
        values = values.select(col(column).cast(data_type)).distinct()
    return sparse_lookup(
        df, values.withColumn(flag_col, lit(True)), [column], "left"
    ), isnotnull(flag_col)


def _staging_table(table: Table) -> Table:
    return Table(
        model.AUDIT, f"{_STAGING_PREFIX}{table.layer}_{table.name}", table.schema
    )


def _is_staging(table: Table) -> bool:
    return table.layer == model.AUDIT and table.name.startswith(_STAGING_PREFIX)


def _commit_staged_rows(warehouse: Warehouse, table: Table) -> None:
    """Overwrite a table from its staging table, if one exists. Incrementally loaded tables keep their batch progress."""
    staging = _staging_table(table)
    if not warehouse.exists(staging):
        return
    if table.key and warehouse.versioned(table).latest.steps:
        warehouse.versioned(table).replace_history(warehouse.read(staging))
    else:
        warehouse.replace(table, warehouse.read(staging), check=False)
    warehouse.drop(staging)
