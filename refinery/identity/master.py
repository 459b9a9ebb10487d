"""Build one master record per person from customer ids linked by shared keys or fuzzy-matched details."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, count, struct, when

from refinery import model
from refinery.functions.text import UNKNOWN
from refinery.gold.customers import build_customer_profiles
from refinery.identity.duplicates import (
    PERSON_COLUMNS,
    extract_customer_keys,
    with_normalized_person_columns,
)
from refinery.operators.components import connected_components, build_star_edges
from refinery.operators.similarity import find_similar_pairs
from refinery.session import materialize, run_concurrently, union_all
from refinery.sources.warehouse import TableSource, Warehouse

LABEL_COLUMNS = ("cst_marital_status", "gender", "country")
ATTRIBUTE_COLUMNS = model.CUSTOMER_MASTER.columns[2:]


def build_master(warehouse: Warehouse, source: TableSource | None = None) -> None:
    """Rebuild the master records and the mapping of each id to its person's lowest id, from `source` if given."""
    read = (source or warehouse).read
    profiles = materialize(
        build_customer_profiles(
            read(model.CUSTOMERS), read(model.DEMOGRAPHICS), read(model.LOCATIONS)
        )
    )
    master_ids = connected_components(
        _build_match_edges(read(model.RAW_CUSTOMERS), profiles)
    ).toDF("cst_id", "master_id")
    mapped_profiles = profiles.join(master_ids, "cst_id", "left").withColumn(
        "master_id", coalesce("master_id", "cst_id")
    )
    master_records = mapped_profiles.groupBy("master_id").agg(
        count("*").alias("n_ids"), *map(_latest_known_value, ATTRIBUTE_COLUMNS)
    )
    outputs = {
        model.CUSTOMER_MASTER: master_records.fillna(UNKNOWN, LABEL_COLUMNS),
        model.MASTER_IDS: mapped_profiles,
    }
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.replace, *entry) for entry in outputs.items()],
    )


def _build_match_edges(raw_customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the match graph. Exact matches use star edges, which give the same components as all pairs would."""
    customers = (
        with_normalized_person_columns(profiles)
        .select("cst_id", *PERSON_COLUMNS)
        .dropna()
    )
    spellings = customers.groupBy(*PERSON_COLUMNS).agg(F.min("cst_id").alias("cst_id"))
    fuzzy_edges = find_similar_pairs(
        spellings, ["birth_date"], ["last_name", "first_name"]
    ).selectExpr(
        "greatest(a.cst_id, b.cst_id) AS high", "least(a.cst_id, b.cst_id) AS low"
    )
    key_edges = build_star_edges(
        extract_customer_keys(raw_customers), ["key"], "cst_id"
    )
    name_edges = build_star_edges(customers, PERSON_COLUMNS, "cst_id")
    return union_all([key_edges, name_edges, fuzzy_edges])


def _latest_known_value(name: str) -> Column:
    """Aggregate a column to its latest known value, breaking ties by lowest id."""
    is_known = (
        ~col(name).cast("string").isin("", UNKNOWN if name in LABEL_COLUMNS else "")
    )
    candidate = struct(
        "cst_create_date", bitwise_not("cst_id"), col(name).alias("value")
    )
    return F.max(when(is_known, candidate))["value"].alias(name)
