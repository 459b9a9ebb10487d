"""Business reports built on the silver tables.

Reports reuse the star schema's customer and product version lookups, so their results are consistent
with it. They need no surrogate keys and select only the required columns before joining.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    months_between,
    pmod,
    size,
    trunc,
    try_divide,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from refinery.functions.text import UNKNOWN, normalize_code, normalize_key
from refinery.gold.customers import with_country
from refinery.gold.products import (
    ruling_versions,
    skew_of_lines,
    with_category,
    with_version,
)
from refinery.operators.dimensions import dimension_lookup
from refinery.operators.filters import filter_without_pushdown
from refinery.operators.grouping import repartition_by_keys, distinct_by_key
from refinery.operators.joins import SkewProfile, lookup
from refinery.operators.ranking import with_rank
from refinery.session import materialize, union_all

UNKNOWN_LABEL = UNKNOWN.upper()
CUBE_DIMENSIONS = ("order_year", "country", "category")


def total_amount() -> Column:
    return F.sum(zeroifnull("sls_sales")).alias("amount")


def customer_countries(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each customer's normalized `country`, keyed by `sls_cust_id` for joining to order lines."""
    enriched = with_country(customers.select("cst_id", "cst_key"), locations)
    return enriched.select(
        col("cst_id").alias("sls_cust_id"), normalize_code("country").alias("country")
    )


def sales_cube(
    sales: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Aggregate line, order and customer counts and sales amount by year, country and category, with all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for year, 2 for country and 1 for category.
    """
    versions = with_category(ruling_versions(products), categories).withColumn(
        "category", normalize_code("cat")
    )
    countries = customer_countries(customers, locations).withColumn(
        "customer", col("sls_cust_id")
    )
    lines = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales"
    )
    skew = skew_of_lines(sales)
    lines = with_version(lines, versions, ["category"], skew=skew)
    lines = dimension_lookup(lines, countries, "sls_cust_id", skew)
    lines = lines.withColumns(
        {"order_year": year("sls_order_dt"), "order": normalize_key("sls_ord_num")}
    )
    return _aggregate_cube(lines.fillna(UNKNOWN_LABEL, ["country", "category"]))


def _aggregate_cube(lines: DataFrame) -> DataFrame:
    """Compute the cube, shuffling at most two rows per order line versus 24 for `cube` with two distinct counts.

    Lines are deduplicated to the dimension combinations of each order and each customer. Once partitioned by
    that key, the rows can be expanded into grouping sets and deduplicated without another shuffle.
    """
    dims = list(CUBE_DIMENSIONS)
    distinct_cols = ["order", "customer"]
    dim_bits = {name: 1 << position for position, name in enumerate(reversed(dims))}
    masked_dims = {
        name: F.expr(f"CASE WHEN rolled_up & {bit} = 0 THEN {name} END")
        for name, bit in dim_bits.items()
    }
    n_lines = F.sum("n_lines").alias("n_lines")
    amount = F.sum("amount").alias("amount")
    lines = materialize(lines.select(*dims, *distinct_cols, "sls_sales"))
    skew = SkewProfile(lines, *([key] for key in distinct_cols))

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "rolled_up", explode(lit(list(range(1 << len(dims)))))
        ).withColumns(masked_dims)

    def count_distinct(key: str) -> DataFrame:
        deduped = distinct_by_key(
            lines.select(*dims, key).filter(isnotnull(key)), key, skew
        )
        return (
            expand_grouping_sets(deduped)
            .distinct()
            .groupBy("rolled_up", *dims)
            .agg(count("*").alias(f"n_{key}s"))
        )

    sums = expand_grouping_sets(
        lines.groupBy(dims).agg(count("*").alias("n_lines"), total_amount())
    )
    counts = (
        zeroifnull(F.sum(f"n_{key}s")).alias(f"n_{key}s") for key in distinct_cols
    )
    return (
        union_all([sums, *map(count_distinct, distinct_cols)])
        .groupBy("rolled_up", *dims)
        .agg(n_lines, *counts, amount)
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Return gap-filled monthly sales with new customer counts, a running total and the prior-year amount."""
    lines = filter_without_pushdown(sales, isnotnull("sls_order_dt")).withColumn(
        "month", trunc("sls_order_dt", "month")
    )
    orders = lines.groupBy("month", normalize_key("sls_ord_num").alias("order")).agg(
        total_amount()
    )
    is_first_month = col("month") == F.min("month").over(
        Window.partitionBy("sls_cust_id")
    )
    buyers = (
        lines.select("month", "sls_cust_id")
        .dropna()
        .distinct()
        .withColumn("is_new", is_first_month)
    )
    measures = {
        "amount": F.sum("amount"),
        "n_orders": count("order"),
        "n_customers": count("sls_cust_id"),
        "new_customers": count_if("is_new"),
    }
    monthly = (
        union_all([orders, buyers])
        .groupBy("month")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )

    # There is only one row per calendar month from here on, so unpartitioned windows are safe.
    month_gap = months_between(
        lead("month").over(Window.orderBy("month")), "month"
    ).cast("int")
    gap_filled = (
        monthly.withColumn("gap", coalesce(month_gap, lit(1)))
        .withColumn("later", explode(F.expr("sequence(0, gap - 1)")))
        .select(
            add_months("month", "later").alias("order_month"),
            *(F.expr(f"if(later = 0, {name}, 0)").alias(name) for name in measures),
        )
    )
    window = Window.orderBy("order_month")
    return gap_filled.withColumns(
        {
            "running_amount": F.sum("amount").over(window),
            "prior_year_amount": lag("amount", 12).over(window),
        }
    )


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative spend per customer for each acquisition cohort.

    Lines are first aggregated by customer and month, so each window partition has at most one row per month.
    """
    lines = filter_without_pushdown(
        sales.filter("sls_cust_id IS NOT NULL"), isnotnull("sls_order_dt")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_no")
    return (
        lines.groupBy("sls_cust_id", trunc("sls_order_dt", "month").alias("month"))
        .agg(total_amount())
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("month_no"),
        )
        .agg(count("*").alias("n_active"), F.sum("amount").alias("amount"))
        .withColumn("cohort_size", first("n_active").over(cohort_window))
        .select(
            "cohort_month",
            "month_no",
            "cohort_size",
            "n_active",
            (col("n_active") / col("cohort_size")).alias("retention"),
            "amount",
            (F.sum("amount").over(cohort_window) / col("cohort_size")).alias(
                "value_to_date"
            ),
        )
    )


def customer_activity(
    customers: DataFrame, sales: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute order and product counts, spend, and first and last order dates for all customers, including non-buyers.

    Lines for skewed customer keys are salted twice, by order and by product, so the per-bucket distinct counts
    can be summed. All other lines are shuffled once.
    """
    lines = sales.filter("sls_cust_id IS NOT NULL").withColumnRenamed(
        "sls_cust_id", "cst_id"
    )
    skew = SkewProfile(lines, ["cst_id"])
    annotated, n_buckets = skew.with_pieces(lines, ["cst_id"])
    agg_targets = when(n_buckets.isNull(), lit(["both"])).otherwise(
        lit(["orders", "products"])
    )
    for_orders = col("use") != "products"
    for_products = col("use") != "orders"
    salted = annotated.withColumn("use", explode(agg_targets)).select(
        "cst_id",
        when(for_orders, normalize_key("sls_ord_num")).alias("order"),
        when(for_products, normalize_key("sls_prd_key")).alias("product"),
        when(for_orders, col("sls_sales")).alias("sls_sales"),
        "sls_order_dt",
        n_buckets.alias("piece"),
    )
    salted = salted.withColumn("piece", pmod(xxhash64("order", "product"), "piece"))
    buckets = repartition_by_keys(salted, skew.n_rows, "cst_id", "piece").groupBy(
        "cst_id", "piece"
    )
    partial_aggs = buckets.agg(
        size(collect_set("order")).alias("n_orders"),
        size(collect_set("product")).alias("n_products"),
        total_amount(),
        F.min("sls_order_dt").alias("first_order"),
        F.max("sls_order_dt").alias("last_order"),
    )
    activity = partial_aggs.groupBy("cst_id").agg(
        *(F.sum(name).alias(name) for name in ("n_orders", "n_products", "amount")),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )
    return (
        customers.select("cst_id")
        .join(activity, "cst_id", "left")
        .fillna(0, ["n_orders", "n_products", "amount"])
        .withColumn("idle_days", datediff(lit(as_of_date), "last_order"))
    )


def customer_report(
    customers: DataFrame, sales: DataFrame, as_of_date: date
) -> DataFrame:
    """Return `customer_activity` with each customer's rank by sales amount."""
    return with_rank(
        materialize(customer_activity(customers, sales, as_of_date)),
        [],
        "amount",
        "amount_rank",
    )


def product_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's sales and margin, with its margin rank and share of sales within its category.

    A zero cost means the cost is unknown, so those lines count toward the amount but not the margin.
    """
    versions = ruling_versions(products).withColumn(
        "category_id", normalize_key("cat_id")
    )
    lines = sales.select("sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity")
    margin = F.expr(
        "CASE WHEN prd_cost > 0 THEN sls_sales - bigint(sls_quantity) * prd_cost END"
    )

    def agg_by_product(matched_lines: DataFrame) -> DataFrame:
        return matched_lines.groupBy("category_id", "product_key").agg(
            count("*").alias("n_lines"),
            total_amount(),
            count(margin).alias("n_costed"),
            F.sum(zeroifnull(margin)).alias("margin"),
        )

    totals = materialize(
        with_version(
            lines,
            versions,
            ["category_id", "prd_cost"],
            "inner",
            per_key=agg_by_product,
        )
    )
    category_totals = totals.groupBy("category_id").agg(
        F.sum("amount").alias("category_amount")
    )
    ranked = with_rank(totals, ["category_id"], "margin", "margin_rank")
    joined = lookup(
        ranked,
        category_totals,
        ["category_id"],
        skew=SkewProfile(totals, ["category_id"]),
    )
    return joined.withColumn(
        "amount_share", try_divide("amount", "category_amount")
    ).drop("category_amount")


def shipping_times(
    sales: DataFrame, customers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute order-to-ship lead times in days and late shipment counts by country and order year.

    Percentiles are exact. They are computed from a histogram of lead times, whose size is bounded by the date range.
    """
    has_valid_dates = F.expr(
        "sls_order_dt <= sls_ship_dt AND sls_order_dt <= sls_due_dt"
    )
    lines = filter_without_pushdown(sales, has_valid_dates).select(
        "sls_cust_id",
        year("sls_order_dt").alias("order_year"),
        datediff("sls_ship_dt", "sls_order_dt").alias("days"),
        F.expr("sls_ship_dt > sls_due_dt").alias("is_late"),
    )
    window = Window.partitionBy("country", "order_year")

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("n_up_to") >= percent * col("n_total"), col("days"))
        )

    return (
        dimension_lookup(lines, customer_countries(customers, locations), "sls_cust_id")
        .fillna({"country": UNKNOWN_LABEL})
        .groupBy("country", "order_year", "days")
        .agg(count("*").alias("n"), count_if("is_late").alias("n_late"))
        .withColumns(
            {
                "n_up_to": F.sum("n").over(window.orderBy("days")),
                "n_total": F.sum("n").over(window),
            }
        )
        .groupBy("country", "order_year")
        .agg(
            F.sum("n").alias("n_lines"),
            F.sum("n_late").alias("n_late"),
            F.expr("sum(n * days) / sum(n)").alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(95).alias("p95_days"),
        )
    )
