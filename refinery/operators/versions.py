"""Deduplication and validity-period operators for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from refinery.functions.dates import date_desc_sort_key

MAX_SLICES = 1024


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tiebreakers: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Deduplicate to the row with the latest `date_col` per key, treating null dates as oldest.

    Ties are broken by `tiebreakers`, ascending with nulls first. The result contains the keys,
    `tiebreakers`, `date_col` and any extra `aggregates`. Because this is an aggregation, it shuffles
    one row per key and input partition, and it also supports streaming DataFrames.
    """
    latest = F.min(
        struct(date_desc_sort_key(date_col).alias("_age"), *tiebreakers, date_col)
    ).alias("_winner")
    grouped = df.groupBy(*keys).agg(latest, *aggregates)
    aggregate_cols = grouped.columns[len(keys) + 1 :]
    return grouped.select(
        *keys,
        *(f"_winner.{name}" for name in [*tiebreakers, date_col]),
        *aggregate_cols,
    )


def with_validity_end(
    df: DataFrame, key: Column, start_col: str, tiebreakers: Sequence[str], end_col: str
) -> DataFrame:
    """Add `end_col`: the day before the next version of the same `key` starts, or null if there is none.

    Versions are ordered by `start_col`, then `tiebreakers`, ascending with nulls first. Null keys form one group.

    A single window over `key` would sort a key's entire history in one task, so two windows are used.
    The first partitions by key, day and input slice, which resolves every row but the last, as its
    successor starts on the same day. The second groups only the unresolved rows by key, so each such
    partition holds at most `MAX_SLICES` rows per calendar day, however long the history is.
    """
    start_date = col(start_col).cast("date")
    salted = df.withColumns({"_key": key, "_slice": spark_partition_id() % MAX_SLICES})
    slice_window = Window.partitionBy("_key", start_date, "_slice").orderBy(
        start_col, *tiebreakers
    )
    flagged = salted.withColumn(
        "_settled", lead(lit(True), 1, False).over(slice_window)
    )

    is_resolved = col("_settled")
    key_window = Window.partitionBy(
        "_key", when(is_resolved, F.hash(start_date, "_slice"))
    ).orderBy(start_col, *tiebreakers)
    next_start_date = when(is_resolved, start_date).otherwise(
        lead(start_date).over(key_window)
    )
    return flagged.withColumn(end_col, date_sub(next_start_date, 1)).drop(
        "_key", "_slice", "_settled"
    )
