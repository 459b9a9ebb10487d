"""Exact row numbers, ranks and medians that never move a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from refinery.operators.joins import lookup
from refinery.session import materialize, union_all

# `monotonically_increasing_id` stores a row's position within its partition in the lower 33 bits.
POSITION_BITS = 33
POSITION_MASK = (1 << POSITION_BITS) - 1

BLOCK_BITS = 14


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Prepend `output_col` with consecutive 1-based row numbers, sorted ascending by `order_by` with nulls first.

    Rows are range-partitioned and numbered within each partition, then offset using the partition row counts.
    Equal rows from different input partitions may land in different ranges, so duplicates do not cause skew.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    indexed = partitioned.sortWithinPartitions(*order_by).withColumn(
        "_id", monotonically_increasing_id()
    )
    materialized = materialize(indexed.drop("_origin"))

    partition_id = shiftright("_id", POSITION_BITS).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = get(
        expr(f"array({', '.join(f'{start}L' for start in starts)})"), partition_id
    )
    return materialized.select(
        (offset + col("_id").bitwiseAND(POSITION_MASK)).alias(output_col), *df.columns
    )


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute the cumulative distribution of a non-null integer column within each group of `keys`.

    Returns one row per group and distinct value, with its count `n_equal`, inclusive cumulative count
    `n_up_to` and group size `n_total`. Counts are first accumulated across blocks of 2**`BLOCK_BITS`
    consecutive integers and then within each block, so no window partition holds all values of a group.
    If `weight` is given, rows are weighted by that column.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        (F.sum(weight) if weight else count("*")).alias("n_equal")
    )
    histogram = histogram.withColumn("_block", shiftright(value_col, BLOCK_BITS))

    group_window = Window.partitionBy(*keys)
    block_offsets = (
        histogram.groupBy(*keys, "_block")
        .agg(F.sum("n_equal").alias("_size"))
        .select(
            *keys,
            "_block",
            (F.sum("_size").over(group_window.orderBy("_block")) - col("_size")).alias(
                "n_equal"
            ),
            F.sum("_size").over(group_window).alias("n_total"),
        )
    )
    # An offset row has a null value, so it sorts first and seeds the running sum with the total of earlier blocks.
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([histogram, block_offsets])
        .withColumns(
            {
                "n_up_to": F.sum("n_equal").over(block_window),
                "n_total": F.max("n_total").over(block_window),
            }
        )
        .filter(col(value_col).isNotNull())
        .drop("_block")
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with each row's SQL `RANK` within its group, ordered by the integer `value_col` descending.

    `df` is read more than once, so materialize it first if it is expensive to compute.
    """
    rank = (col("n_total") - col("n_up_to") + 1).alias(output_col)
    ranks = cumulative_counts(df, keys, value_col).select(*keys, value_col, rank)
    return lookup(df, ranks, [*keys, value_col], nulls_match=True)


def lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median of the integer `value_col` as `output_col`, using the lower median for even counts."""
    counts = cumulative_counts(df, keys, value_col)
    is_median = expr("2 * n_up_to >= n_total AND 2 * (n_up_to - n_equal) < n_total")
    return counts.filter(is_median).select(*keys, col(value_col).alias(output_col))
