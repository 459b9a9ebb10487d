"""Entry points for running customer identity resolution on a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.gold.customers import build_customer_profiles, with_demographics
from refinery.identity import duplicates, master, matching
from refinery.model import (
    CUSTOMER_MASTER,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    MASTER_IDS,
    RAW_CUSTOMERS,
)
from refinery.operators.joins import lookup
from refinery.snapshot import Snapshot
from refinery.sources.warehouse import Warehouse


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer id to a group of ids that represent the same account, based on shared keys."""
    return duplicates.find_identity_groups(Snapshot(spark, folder).read(RAW_CUSTOMERS))


def customer_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate sign-ups: customers with the same birth date and near-identical names."""
    read = Snapshot(spark, folder).read
    return duplicates.find_near_duplicates(
        with_demographics(read(CUSTOMERS), read(DEMOGRAPHICS))
    )


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer id joined to its master record."""
    warehouse = Warehouse.temporary(spark)
    master.build_master(warehouse, Snapshot(spark, folder))
    return lookup(
        warehouse.read(MASTER_IDS), warehouse.read(CUSTOMER_MASTER), ["master_id"]
    )


def learn_customer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate customer pairs with their per-field agreement levels and match probability."""
    model, pairs = matching.fit_match_model(_load_profiles(spark, folder))
    return model.score(pairs)


def learn_matching_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match weight, in bits, for each field and agreement level."""
    model, _ = matching.fit_match_model(_load_profiles(spark, folder))
    return model.describe(spark)


def _load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    read = Snapshot(spark, folder).read
    return build_customer_profiles(read(CUSTOMERS), read(DEMOGRAPHICS), read(LOCATIONS))
