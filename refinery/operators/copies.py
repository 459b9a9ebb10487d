"""Operators that represent duplicate rows as one row and a count, to avoid shuffling the duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

COPIES_PER_TASK = 10_000


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, distributing large counts across tasks."""
    starts = sequence(lit(0), col(count_col) - 1, lit(COPIES_PER_TASK))
    chunks = df.filter(col(count_col) > 0).withColumn("_start", explode(starts))
    size = least(col(count_col) - col("_start"), lit(COPIES_PER_TASK)).cast("int")
    # Set the partition count explicitly: chunks are tiny until exploded, so AQE would coalesce the partitions.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = chunks.repartition(n_partitions, *chunks.columns)
    return shuffled.withColumn("_copy", explode(array_repeat(lit(0), size))).drop(
        count_col, "_start", "_copy"
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` rows per group without replacement, adding `draw` and `group_rows` columns.

    Sampling is uniform, counts duplicates as separate rows, and depends only on the values and `seed`.
    Each row gets an exponentially distributed arrival time, and the earliest arrivals form the sample.
    For n duplicates, the inter-arrival times have rates n, n - 1 and so on, so only the first
    `sample_size` arrivals of each distinct row need to be computed.
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    # xxhash64 skips nulls, so also hash a null flag for each column.
    fingerprint = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))

    def add_interarrival_time(acc, copy_index):
        uniform = (
            shiftrightunsigned(xxhash64("_fingerprint", copy_index), 11) + 1
        ) / 2.0**53
        return acc - log(uniform) / (col("_copies") - copy_index)

    arrivals = (
        row_counts.withColumn("_fingerprint", fingerprint)
        .withColumn(
            "_copy", explode(sequence(lit(0), least("_copies", lit(sample_size)) - 1))
        )
        .withColumn(
            "_arrival",
            aggregate(sequence(lit(0), "_copy"), lit(0.0), add_interarrival_time),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy("_arrival", "_fingerprint")
    )
    # Spark turns a filter on the row number into a limit that each task applies before the shuffle.
    sample = arrivals.select(*df.columns, row_number.alias("draw")).filter(
        col("draw") <= sample_size
    )
    group_sizes = row_counts.groupBy(struct(*keys).alias("_group")).agg(
        F.sum("_copies").alias("group_rows")
    )
    return sample.join(group_sizes, struct(*keys) == col("_group")).drop("_group")
