"""Filtering on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, when

from refinery.session import is_table_scan


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `df.where(condition)`, but compute derived columns only once, before the predicate.

    Spark pushes a filter below a projection by inlining each column's expression wherever the predicate
    references it. For cleansing rules this prunes no input, repeats their evaluation, and generates a
    method too large for the JIT compiler, which runs ten times slower. A generator is not pushed down.
    Table scans use a regular filter, so the predicate still reaches the scan.
    """
    if is_table_scan(df, allow_filters=True):
        return df.filter(condition)
    return df.withColumn("_passes", explode(when(condition, lit([True])))).drop(
        "_passes"
    )
