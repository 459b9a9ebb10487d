"""Deterministic rules for identifying customer ids that belong to the same entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct, upper, when

from refinery.functions.text import normalize_code, null_if_empty
from refinery.operators.components import connected_components, build_star_edges
from refinery.operators.joins import lookup
from refinery.operators.similarity import find_similar_pairs
from refinery.quality.suite import EARLIEST_BIRTH_DATE
from refinery.session import materialize

PERSON_COLUMNS = ("birth_date", "first_name", "last_name")


def extract_customer_keys(raw_customers: DataFrame) -> DataFrame:
    """Return the `cst_id` and normalized `key` of every raw record with a non-null id."""
    return raw_customers.filter("cst_id IS NOT NULL").select(
        "cst_id", null_if_empty(normalize_code("cst_key")).alias("key")
    )


def find_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Group ids that are linked directly or transitively by shared keys, including keys in historical records."""
    customer_keys = extract_customer_keys(raw_customers)
    members = connected_components(
        build_star_edges(customer_keys, ["key"], "cst_id")
    ).toDF("cst_id", "group_id")
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    grouped = lookup(members, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn("cst_id", col("group_id"))
    )
    all_customers = (
        customer_keys.select("cst_id").distinct().join(grouped, "cst_id", "left")
    )
    return all_customers.selectExpr(
        "cst_id",
        "coalesce(group_id, cst_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def with_normalized_person_columns(profiles: DataFrame) -> DataFrame:
    """Add normalized `PERSON_COLUMNS`. Empty names and placeholder birth dates become null."""
    return profiles.withColumns(
        {
            "birth_date": when(
                col("birth_date") >= EARLIEST_BIRTH_DATE, col("birth_date")
            ),
            "first_name": upper(null_if_empty(col("cst_firstname"))),
            "last_name": upper(null_if_empty(col("cst_lastname"))),
        }
    )


def find_near_duplicates(profiles: DataFrame) -> DataFrame:
    """Return all customer pairs with the same birth date and first and last names each within edit distance 1.

    The similarity search runs over distinct spellings. Customer ids are joined only to the matches, so the
    remaining work scales with the size of the result.
    """
    customers = materialize(
        with_normalized_person_columns(profiles)
        .select("cst_id", *PERSON_COLUMNS)
        .dropna()
    )
    spellings = customers.groupBy(*PERSON_COLUMNS).count()
    person_struct = struct(*PERSON_COLUMNS)
    exact_matches = spellings.filter("count > 1").select(
        person_struct.alias("a"), person_struct.alias("b")
    )
    matches = find_similar_pairs(
        spellings.drop("count"), ["birth_date"], ["last_name", "first_name"]
    ).union(exact_matches)

    matches_with_id_a = lookup(
        customers.select(col("cst_id").alias("id_a"), person_struct.alias("a")),
        matches,
        ["a"],
        "inner",
    )
    customers_b = customers.select(
        col("cst_id").alias("id_b"), person_struct.alias("b")
    )
    return lookup(
        customers_b,
        matches_with_id_a,
        ["b"],
        "inner",
        condition=expr("a != b OR id_a < id_b"),
    ).selectExpr(
        "least(id_a, id_b) AS cst_id_a",
        "greatest(id_a, id_b) AS cst_id_b",
        "a.birth_date",
        "levenshtein(a.first_name, b.first_name) AS first_distance",
        "levenshtein(a.last_name, b.last_name) AS last_distance",
    )
