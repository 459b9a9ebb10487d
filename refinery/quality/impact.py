"""Reconcile bronze with silver by reporting changed values, dropped rows and adjusted amounts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from refinery import model
from refinery.functions.text import UNKNOWN
from refinery.operators.copies import repeat_rows
from refinery.operators.joins import lookup
from refinery.operators.versions import latest_per_key
from refinery.plans import cleansing
from refinery.session import materialize, union_all
from refinery.sources.warehouse import TableSource


def get_rule_inputs(
    tables: TableSource, table: model.Table, as_of: datetime
) -> tuple[DataFrame, Mapping[str, Column]]:
    """Return all rows of a raw table, prepared for cleansing, along with its column rules."""
    raw_df = tables.read(table)
    if table == model.RAW_CUSTOMERS:
        return raw_df, cleansing.customer_rules()
    if table == model.RAW_PRODUCTS:
        return cleansing.build_product_histories(raw_df), cleansing.product_rules()
    if table == model.RAW_DEMOGRAPHICS:
        return raw_df, cleansing.demographic_rules(as_of)
    return (
        raw_df,
        {
            model.RAW_SALES: cleansing.sales_rules,
            model.RAW_LOCATIONS: cleansing.location_rules,
        }[table](),
    )


def compute_cleansing_impact(tables: TableSource, as_of: datetime) -> DataFrame:
    """Count the values that are filled, set to null, changed or left unknown in each cleansed column.

    Splitting the product key and truncating the start timestamp to a date only reformat data, so they are
    excluded. Customer records are counted after deduplication.
    """
    reformatted_cols = ("cat_id", "prd_key", "prd_start_dt")
    impact_dfs = []
    for table in model.BRONZE_TABLES:
        if table != model.RAW_CATEGORIES:
            df, rules = get_rule_inputs(tables, table, as_of)
            if table == model.RAW_CUSTOMERS:
                df = cleansing.get_latest_customers(df)
            repair_rules = {
                name: rule
                for name, rule in rules.items()
                if name not in reformatted_cols
            }
            impact_dfs.append(_compute_table_impact(table, df, repair_rules))
    return union_all(impact_dfs)


def _compute_table_impact(
    table: model.Table, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    comparison_df = df.withColumns(
        {f"clean_{name}": rule for name, rule in rules.items()}
    )
    dtypes = dict(comparison_df.dtypes)

    def build_counts_expr(raw_col: str) -> str:
        clean_col = f"clean_{raw_col}"
        # A successfully parsed integer date represents the same day, so it does not count as changed.
        is_date_conversion = (dtypes[raw_col], dtypes[clean_col]) == ("int", "date")
        changed_expr = (
            "false"
            if is_date_conversion
            else f"CAST({raw_col} AS {dtypes[clean_col]}) != {clean_col}"
        )
        unknown_expr = (
            f"{clean_col} = '{UNKNOWN}'" if dtypes[clean_col] == "string" else "false"
        )
        return f"""struct(
            '{table.name}' AS table_name, '{raw_col}' AS column_name, count(*) AS n_rows,
            count_if({raw_col} IS NULL AND {clean_col} IS NOT NULL) AS n_filled,
            count_if({raw_col} IS NOT NULL AND {clean_col} IS NULL) AS n_nulled,
            count_if({changed_expr}) AS n_changed, count_if({unknown_expr}) AS n_unknown)"""

    return comparison_df.selectExpr(
        f"array({', '.join(map(build_counts_expr, rules))}) AS counts"
    ).select(inline("counts"))


def compute_rule_effects(
    df: DataFrame,
    rules: Mapping[str, Column],
    outputs: Sequence[str],
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Return each raw value, its cleansed value and its row count for the columns in `outputs`.

    `inputs` lists the raw columns a rule reads. It defaults to the column the rule replaces.
    """

    def build_effect_struct(output_col: str) -> Column:
        raw_cols = [col(name).alias(f"raw_{name}") for name in inputs] or [
            col(output_col).alias("raw_value")
        ]
        return struct(
            lit(output_col).alias("column_name"),
            *raw_cols,
            rules[output_col].alias("clean_value"),
        )

    effects_df = df.select(inline(array(*map(build_effect_struct, outputs))))
    return effects_df.groupBy(effects_df.columns).agg(count("*").alias("n_rows"))


def find_discarded_customers(raw_df: DataFrame) -> DataFrame:
    """Return raw customer rows excluded from silver, with the reason and the retained row's create date."""
    record_cols = [*cleansing.CUSTOMER_DETAILS, "cst_create_date"]
    non_null_id_df = raw_df.filter("cst_id IS NOT NULL")
    distinct_df = non_null_id_df.groupBy("cst_id", *record_cols).agg(
        count("*").alias("copies")
    )
    tiebreakers = [*cleansing.CUSTOMER_DETAILS, "copies"]
    latest_df = latest_per_key(
        distinct_df,
        ["cst_id"],
        "cst_create_date",
        tiebreakers,
        F.sum("copies").alias("records"),
    )
    retained_df = materialize(latest_df.filter("records > 1").drop("records"))
    retained_df = retained_df.withColumn("kept_create_date", col("cst_create_date"))

    retained_lookup_df = retained_df.select(
        "cst_id", "kept_create_date", struct(*record_cols).alias("winner")
    )
    superseded_df = lookup(
        non_null_id_df,
        retained_lookup_df,
        ["cst_id"],
        "inner",
        condition=struct(*record_cols) != col("winner"),
    )
    discard_reason = when(
        expr("cst_create_date <=> kept_create_date"), "tie"
    ).otherwise("older")
    duplicates_df = repeat_rows(
        retained_df.withColumn("copies", col("copies") - 1), "copies"
    )
    return union_all(
        [
            superseded_df.withColumn("reason", discard_reason),
            duplicates_df.withColumn("reason", lit("repeat")),
            raw_df.filter("cst_id IS NULL").withColumn("reason", lit("null_id")),
        ]
    ).select(model.CUSTOMER_DISCARDS.columns)


def reconcile_sales(raw_df: DataFrame) -> DataFrame:
    """Return raw and cleansed sales totals per order month, with upward and downward adjustments."""
    rules = cleansing.sales_rules()
    amounts_df = raw_df.select(
        trunc(rules["sls_order_dt"], "month").alias("order_month"),
        col("sls_sales").alias("raw"),
        rules["sls_sales"].alias("clean"),
    )
    raw_amount = zeroifnull("raw").cast("bigint")
    clean_amount = zeroifnull("clean").cast("bigint")
    return amounts_df.groupBy("order_month").agg(
        count("*").alias("n_lines"),
        count_if(expr("raw IS DISTINCT FROM clean")).alias("n_repaired"),
        F.sum(raw_amount).alias("raw_amount"),
        F.sum(clean_amount).alias("clean_amount"),
        F.sum(greatest(clean_amount - raw_amount, lit(0))).alias("raised"),
        F.sum(greatest(raw_amount - clean_amount, lit(0))).alias("lowered"),
    )
