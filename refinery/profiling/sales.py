"""Estimate distributions and customer activity from cleansed sales using mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    struct,
    unix_date,
    when,
    year,
)

from refinery.operators.filters import filter_without_pushdown
from refinery.plans.cleansing import SALES_MEASURES
from refinery.profiling.columns import SKETCH_BITS

PERCENTILES = (1, 25, 50, 75, 99)
RANK_ACCURACY = 10_000
ACTIVITY_WINDOW_DAYS = (30, 365)


def estimate_sales_quantiles(
    sales_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate yearly amount, quantity and price percentiles. Relative rank error is about 1 / `RANK_ACCURACY`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary_exprs = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("n"),
            percentile_approx(measure, probabilities, RANK_ACCURACY).alias("estimates"),
        )
        for measure in SALES_MEASURES
    ]
    return (
        sales_df.groupBy(year("sls_order_dt").alias("order_year"))
        .agg(array(*summary_exprs).alias("summaries"))
        .select("order_year", inline("summaries"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .select(
            "order_year",
            "measure",
            get(lit(list(percentiles)), "index").alias("pct"),
            "n",
            "estimate",
        )
    )


def estimate_active_customers(
    sales_df: DataFrame, window_sizes: Sequence[int] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Estimate rolling distinct customer counts for each order date and window size in days.

    Sales are aggregated to one HyperLogLog sketch per day, and dates are split into window-sized blocks.
    The window ending on a date is then a prefix (head) of its block plus a suffix (tail) of the previous
    block. Both are cumulative unions, so each sketch is merged twice rather than once per day of the
    window, and blocks are processed in parallel.
    """
    daily_df = (
        filter_without_pushdown(
            sales_df.filter("sls_cust_id IS NOT NULL"), isnotnull("sls_order_dt")
        )
        .groupBy(col("sls_order_dt").alias("order_date"))
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("sls_cust_id", SKETCH_BITS).alias("sketch"),
        )
    )
    epoch_day = unix_date("order_date")
    window_size = col("span")
    is_tail = col("is_tail")
    blocks_df = (
        daily_df.withColumn("span", explode(lit(list(window_sizes))))
        .withColumn("is_tail", explode(lit([False, True])))
        .withColumns(
            {
                "block": floor(epoch_day / window_size) + is_tail.cast("int"),
                "offset": pmod(epoch_day, window_size),
            }
        )
    )
    block_window = Window.partitionBy("span", "block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    head = hll_union_agg(when(~is_tail, col("sketch"))).over(
        block_window.orderBy("offset")
    )
    tail = hll_union_agg(when(is_tail, col("sketch"))).over(
        block_window.orderBy(desc("offset"), "is_tail")
    )
    # Skip empty tails: an empty union has the default precision, which would lower the head's precision.
    merged_sketch = when(
        hll_sketch_estimate("tail") > 0, hll_union("head", "tail")
    ).otherwise(col("head"))
    return (
        blocks_df.withColumns({"head": head, "tail": tail})
        .filter(~is_tail)
        .withColumn("active", hll_sketch_estimate(merged_sketch))
        .groupBy("order_date", "n_lines")
        .agg(
            *(
                F.max(when(window_size == days, col("active"))).alias(f"active_{days}")
                for days in window_sizes
            )
        )
    )
