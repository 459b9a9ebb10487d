"""Measure categorical and numeric drift between each batch and the loaded data, which row-level checks miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from refinery import model
from refinery.incremental.batches import undated
from refinery.operators.joins import lookup
from refinery.operators.ranking import cumulative_counts
from refinery.plans.cleansing import SALES_MEASURES
from refinery.session import materialize, union_all
from refinery.sources.warehouse import TableSource

# Maps each batch feed to its raw baseline table and the columns to monitor.
MONITORED_COLUMNS = {
    model.CUSTOMER_BATCHES: (model.RAW_CUSTOMERS, ("cst_marital_status", "cst_gndr")),
    model.PRODUCT_BATCHES: (model.RAW_PRODUCTS, ("prd_line", "prd_cost")),
    model.SALES_BATCHES: (model.RAW_SALES, SALES_MEASURES),
}

_COLUMN_KEYS = ["table_name", "column_name"]
_BATCH_KEYS = ["table_name", "batch_date", "column_name"]


def compute_batch_drift(tables: TableSource) -> DataFrame:
    """Compute unseen-value counts, batch and baseline null rates, and an exact distance per batch and monitored column.

    The metric is total variation distance for strings and the Kolmogorov-Smirnov statistic for numbers. Each table is
    scanned once to build value counts. Both metrics only need evaluating at values present in the batch, so baseline
    values are never replicated per batch.
    """
    counts_df = materialize(_value_counts(tables))
    baseline_df = counts_df.groupBy(*_COLUMN_KEYS, "text", "number").agg(
        expr("sum(if(batch_date IS NULL, n, 0)) AS base_n")
    )
    baseline_totals_df = baseline_df.groupBy(_COLUMN_KEYS).agg(
        F.sum("base_n").alias("base_rows"),
        expr("sum(if(text IS NULL AND number IS NULL, 0, base_n)) AS base_filled"),
    )
    batches_df = counts_df.filter("batch_date IS NOT NULL")
    totals_df = batches_df.groupBy(_BATCH_KEYS).agg(
        F.sum("n").alias("n_rows"),
        expr("sum(if(text IS NULL AND number IS NULL, 0, n)) AS filled"),
    )
    totals_df = materialize(totals_df.join(baseline_totals_df, _COLUMN_KEYS))

    categorical_df = batches_df.drop("number").join(
        baseline_df.drop("number"), [*_COLUMN_KEYS, "text"]
    )
    numeric_df = _cumulative_value_counts(batches_df, _BATCH_KEYS, "n").join(
        _cumulative_value_counts(baseline_df, _COLUMN_KEYS, "base_n"),
        [*_COLUMN_KEYS, "number"],
    )
    distances_df = (
        lookup(union_all([categorical_df, numeric_df]), totals_df, _BATCH_KEYS)
        .groupBy(_BATCH_KEYS)
        .agg(
            expr("sum(if(base_n = 0, n, 0)) AS n_unseen"),
            expr(
                "sum(if(text IS NULL, NULL, greatest(n / filled - try_divide(base_n, base_filled), 0))) AS surplus"
            ),
            expr(
                "max(n_up_to / filled - try_divide(base_n_up_to, base_filled)) AS ahead"
            ),
            expr(
                "max(try_divide(base_n_up_to - base_n, base_filled) - (n_up_to - n) / filled) AS behind"
            ),
        )
    )
    return totals_df.join(distances_df, _BATCH_KEYS, "left").selectExpr(
        *_BATCH_KEYS,
        "n_rows",
        "coalesce(n_unseen, 0) AS n_unseen",
        "(n_rows - filled) / n_rows AS null_share",
        "try_divide(base_rows - base_filled, base_rows) AS base_null_share",
        "if(base_filled > 0, greatest(surplus, ahead, behind), NULL) AS distance",
    )


def _value_counts(tables: TableSource) -> DataFrame:
    """Count rows per value, stored in `text` or `number`. Baseline rows have a null `batch_date`."""
    unpivoted_dfs = []
    for feed, (table, columns) in MONITORED_COLUMNS.items():
        stack_args = (
            (
                f"'{name}', {name}, int(NULL)"
                if table.types[name] == "string"
                else f"'{name}', string(NULL), {name}"
            )
            for name in columns
        )
        stack_expr = f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_name, text, number)"
        combined_df = undated(tables.read(table)).unionByName(tables.read(feed))
        unpivoted_dfs.append(
            combined_df.selectExpr(
                f"'{table.name}' AS table_name", "batch_date", stack_expr
            )
        )
    return (
        union_all(unpivoted_dfs)
        .groupBy(*_BATCH_KEYS, "text", "number")
        .agg(count("*").alias("n"))
    )


def _cumulative_value_counts(
    counts_df: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    cumulative_df = cumulative_counts(
        counts_df.filter("number IS NOT NULL"), keys, "number", weight=count_col
    )
    return cumulative_df.select(
        *keys,
        "number",
        col("n_equal").alias(count_col),
        col("n_up_to").alias(f"{count_col}_up_to"),
    )
