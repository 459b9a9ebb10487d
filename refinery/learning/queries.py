"""Entry points that train and apply each model on a snapshot folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from refinery.gold.reports import customer_activity
from refinery.learning import products, segments, volume
from refinery.model import CUSTOMERS, PRODUCTS, SALES
from refinery.snapshot import Snapshot

PRODUCT_CUTOFF = date(2024, 1, 1)
VOLUME_HISTORY_START = date(2020, 1, 1)
VOLUME_FORECAST_PERIOD = (date(2024, 9, 1), date(2024, 11, 30))


def learn_product_line(
    spark: SparkSession, folder: str, *, cutoff: date = PRODUCT_CUTOFF
) -> DataFrame:
    """Predict the product line for each product version that is recent or has no known line."""
    return products.predict_lines(Snapshot(spark, folder).read(PRODUCTS), cutoff).rows


def learn_missing_cost(
    spark: SparkSession, folder: str, *, cutoff: date = PRODUCT_CUTOFF
) -> DataFrame:
    """Estimate the cost of each product version that is recent or has no cost, so margins are not overstated."""
    return products.estimate_costs(Snapshot(spark, folder).read(PRODUCTS), cutoff).rows


def learn_daily_volume(
    spark: SparkSession,
    folder: str,
    *,
    history_from: date = VOLUME_HISTORY_START,
    first_day: date = VOLUME_FORECAST_PERIOD[0],
    last_day: date = VOLUME_FORECAST_PERIOD[1],
) -> DataFrame:
    """Return expected and actual order line counts for each day in a period, with anomalies flagged."""
    return volume.forecast_daily_volume(
        Snapshot(spark, folder).read(SALES), history_from, first_day, last_day
    )


def learn_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment customers with orders by recency, frequency and monetary value (RFM)."""
    snapshot = Snapshot(spark, folder)
    activity = customer_activity(
        snapshot.read(CUSTOMERS), snapshot.read(SALES), snapshot.as_of.date()
    )
    return segments.segment_customers(activity)
