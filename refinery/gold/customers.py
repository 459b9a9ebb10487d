"""Customer dimension (CRM records enriched with ERP attributes) and customer history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lag, lead, lit, struct, when

from refinery import model
from refinery.functions.text import UNKNOWN, normalize_join_key
from refinery.operators.joins import lookup
from refinery.operators.ranking import number_rows
from refinery.plans.cleansing import CUSTOMER_DETAILS, customer_rules
from refinery.session import union_all


def _null_if_unknown(col_name: str) -> Column:
    return when(col(col_name) != UNKNOWN, col(col_name))


def _join_erp_aggregates(
    customers: DataFrame, erp: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Join ERP attributes to customers, aggregating first so duplicate ERP keys cannot fan out the join."""
    erp_agg = erp.groupBy(normalize_join_key("cid").alias("_erp_key")).agg(*agg_exprs)
    return lookup(
        customers.withColumn("_erp_key", normalize_join_key("cst_key")),
        erp_agg,
        ["_erp_key"],
    ).drop("_erp_key")


def _erp_demographics_aggs() -> list[Column]:
    return [
        F.max("bdate").alias("birth_date"),
        F.min(_null_if_unknown("gen")).alias("gender"),
    ]


def _erp_country_agg() -> Column:
    return F.min(_null_if_unknown("cntry")).alias("country")


def _with_resolved_gender(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn(
        "gender", coalesce(_null_if_unknown("cst_gndr"), "gender", lit(UNKNOWN))
    )


def with_demographics(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add `birth_date` and `gender`. The CRM gender takes precedence, with the ERP value as a fallback."""
    return _with_resolved_gender(
        _join_erp_aggregates(customers, demographics, *_erp_demographics_aggs())
    )


def with_country(customers: DataFrame, locations: DataFrame) -> DataFrame:
    return _join_erp_aggregates(customers, locations, _erp_country_agg()).fillna(
        {"country": UNKNOWN}
    )


def build_customer_profiles(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the customer dimension without its surrogate key. The ERP tables share a key, so one join is enough."""
    erp = union_all(
        [demographics.select("cid", "bdate", "gen"), locations.select("cid", "cntry")]
    )
    enriched = _join_erp_aggregates(
        customers, erp, *_erp_demographics_aggs(), _erp_country_agg()
    )
    return (
        _with_resolved_gender(enriched)
        .fillna({"country": UNKNOWN})
        .select(model.DIM_CUSTOMERS.columns[1:])
    )


def add_customer_surrogate_key(customers: DataFrame) -> DataFrame:
    return number_rows(customers, ["cst_id"], "customer_sk")


def build_customer_dimension(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    return add_customer_surrogate_key(
        build_customer_profiles(customers, demographics, locations)
    )


def build_customer_history(raw_customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from dated customer records, skipping unchanged versions.

    Records are first deduplicated by customer and day, so each window partition has at most one row per date.
    """
    daily_records = (
        raw_customers.dropna(subset=["cst_id", "cst_create_date"])
        .groupBy("cst_id", col("cst_create_date").alias("valid_from"))
        .agg(F.min(struct(*CUSTOMER_DETAILS)).alias("record"))
        .select("cst_id", "record.*", "valid_from")
        .withColumns(customer_rules())
    )
    customer_window = Window.partitionBy("cst_id").orderBy("valid_from")
    record = struct(*CUSTOMER_DETAILS)
    return (
        daily_records.withColumn(
            "unchanged", lag(record).over(customer_window).eqNullSafe(record)
        )
        .filter("NOT unchanged")
        .withColumn("valid_to", date_sub(lead("valid_from").over(customer_window), 1))
        .drop("unchanged")
    )
