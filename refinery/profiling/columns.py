"""Column profilers. Each takes DataFrames keyed by table name and aggregates same-typed columns together."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    substring_index,
    translate,
    xxhash64,
)

from refinery.session import create_local_df, union_all

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14

HOT_KEY_MIN_FRACTION = 0.005
HOT_KEY_BUCKETS = 4096


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact null count, distinct count, min, max and most frequent value of every column."""

    def profile(values_df: DataFrame) -> DataFrame:
        most_frequent = expr(
            "min(struct(-count AS rarity, value)) FILTER (WHERE value IS NOT NULL)"
        )
        counts_df = values_df.groupBy("position", "value").count()
        return counts_df.groupBy("position").agg(
            F.sum("count").alias("n_rows"),
            expr("sum(count) FILTER (WHERE value IS NULL)").alias("n_null"),
            count("value").alias("n_distinct"),
            _as_text(F.min("value"), values_df).alias("min_value"),
            _as_text(F.max("value"), values_df).alias("max_value"),
            _as_text(most_frequent["value"], values_df).alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )

    return _profile_per_column(tables, profile, keep_empty=True).fillna(0)


def profile_formats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count format patterns in string columns, masking digits as 9 and letters as A or a."""
    characters = string.digits + string.ascii_uppercase + string.ascii_lowercase
    pattern = translate("value", characters, "9" * 10 + "A" * 26 + "a" * 26).alias(
        "pattern"
    )
    agg_exprs = count("*").alias("n_rows"), F.min("value").alias("example")
    return _profile_per_column(
        tables, lambda values_df: values_df.groupBy("position", pattern).agg(*agg_exprs)
    )


def find_hot_keys(
    tables: Mapping[str, DataFrame], min_fraction: float = HOT_KEY_MIN_FRACTION
) -> DataFrame:
    """Return exact counts for values, including null, that make up at least `min_fraction` of a column.

    Counting every value would shuffle all distinct keys, so the first pass counts hash buckets. A hot
    key must be in a hot bucket, and a column has at most 1 / `min_fraction` hot buckets, so they are
    broadcast and the second pass counts only the values in them.
    """
    is_hot = col("count") / col("table_rows") >= min_fraction

    def profile(values_df: DataFrame) -> DataFrame:
        bucketed_df = values_df.withColumn(
            "slot", pmod(xxhash64("value"), lit(HOT_KEY_BUCKETS))
        )
        hot_buckets_df = (
            bucketed_df.groupBy("position", "slot")
            .count()
            .withColumn("table_rows", expr("sum(count) OVER (PARTITION BY position)"))
            .filter(is_hot)
            .drop("count")
        )
        return (
            bucketed_df.join(broadcast(hot_buckets_df), ["position", "slot"])
            .groupBy("position", "table_rows", "value")
            .count()
            .filter(is_hot)
            .withColumns(
                {"key_value": _as_text(col("value"), values_df), "n_rows": col("count")}
            )
            .select("position", "key_value", "n_rows", "table_rows")
        )

    return _profile_per_column(tables, profile)


def estimate_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct count of every column. Only one HyperLogLog sketch per task is shuffled."""

    def build_estimate_expr(table_name: str, column_name: str) -> str:
        # Hash first to support all data types and to count empty strings, which the sketch would skip.
        hash_expr = (
            f"CASE WHEN `{column_name}` IS NOT NULL THEN xxhash64(`{column_name}`) END"
        )
        non_null_count = f"count(`{column_name}`)"
        return f"""struct(
            '{table_name}' AS table_name, '{column_name}' AS column_name, {non_null_count} AS n_filled,
            least(hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS})), {non_null_count}) AS n_distinct)"""

    summary_dfs = (
        df.selectExpr(
            f"array({', '.join(build_estimate_expr(name, column) for column in df.columns)}) AS columns"
        )
        for name, df in tables.items()
    )
    return union_all(summary_dfs).select(inline("columns"))


def _profile_per_column(
    tables: Mapping[str, DataFrame],
    profile_fn: Callable[[DataFrame], DataFrame],
    keep_empty: bool = False,
) -> DataFrame:
    """Unpivot columns into (`position`, `value`) rows and apply `profile_fn` once per data type.

    `position` identifies the source column and is replaced by `table_name` and `column_name` in the
    output. With `keep_empty`, a column with no results gets one row of nulls.
    """
    column_index, dfs_by_type = [], defaultdict(list)
    for table_name, df in tables.items():
        columns_by_type = defaultdict(list)
        for column_name, data_type in df.dtypes:
            columns_by_type[data_type].append(column_name)
        for data_type, columns in columns_by_type.items():
            exploded_df = df.select(posexplode(array(*columns)))
            dfs_by_type[data_type].append(
                exploded_df.selectExpr(
                    f"pos + {len(column_index)} AS position", "col AS value"
                )
            )
            column_index += [
                (position, table_name, name)
                for position, name in enumerate(columns, start=len(column_index))
            ]

    results_df = union_all(profile_fn(union_all(dfs)) for dfs in dfs_by_type.values())
    index_df = create_local_df(
        results_df.sparkSession,
        column_index,
        "position int, table_name string, column_name string",
    )
    return index_df.join(
        results_df, "position", "left" if keep_empty else "inner"
    ).drop("position")


def _as_text(value: Column, values_df: DataFrame) -> Column:
    """Cast to string, truncating timestamps to seconds. Unlike formatting, casting ignores the session time zone."""
    text = value.cast("string")
    return (
        substring_index(text, ".", 1)
        if dict(values_df.dtypes)["value"].startswith("timestamp")
        else text
    )
