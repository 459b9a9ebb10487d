"""Grouping by high-cardinality keys.

Spark partially aggregates each input split before a shuffle. With nearly unique keys that saves little, and uses memory
or spills in proportion to the split size. These helpers repartition first, scaling the task count with the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from refinery.operators.joins import SkewProfile

ROWS_PER_TASK = 250_000


def repartition_by_keys(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition about `n_rows` rows by `keys`, so grouping by those keys or a superset needs no further shuffle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(n_rows / ROWS_PER_TASK), n_cores), *keys)


def distinct_by_key(df: DataFrame, key: str, skew: SkewProfile) -> DataFrame:
    """Return the distinct rows, partitioned by `key`. Rows with hot keys are deduplicated before repartitioning."""
    annotated, n_salts = skew.with_pieces(df, [key])
    hot, cold = (
        annotated.filter(cond).select(df.columns)
        for cond in (n_salts.isNotNull(), n_salts.isNull())
    )
    return repartition_by_keys(cold.union(hot.distinct()), skew.n_rows, key).distinct()
