"""Forecast daily order line counts to detect incomplete or duplicated extracts.

Spark aggregates the order lines to daily counts and the model is fitted to those, so the size of the
training set depends on the date range rather than the size of the table.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from refinery.operators.filters import filter_without_pushdown
from refinery.session import create_local_df

DAYS_PER_YEAR = 365.25
FOURIER_ORDER = 3
PREDICTION_INTERVAL_QUANTILES = (0.025, 0.975)

FIT_ITERATIONS = 30
RIDGE_PENALTY = 1.0
# Down-weight days beyond this multiple of the typical residual, since the history also contains bad extracts.
OUTLIER_DEVIATIONS = 3.0


def forecast_daily_volume(
    sales: DataFrame, first_day: date, forecast_from: date, last_day: date
) -> DataFrame:
    """Train on [`first_day`, `forecast_from`), then forecast and flag anomalies for each day through `last_day`."""
    n_days = (last_day - first_day).days + 1
    n_training = (forecast_from - first_day).days
    if not 0 < n_training < n_days:
        raise ValueError(
            "forecast_from must lie after first_day and not after last_day"
        )
    order_lines = filter_without_pushdown(
        sales, col("sls_order_dt").between(first_day, last_day)
    )
    counts = np.zeros(n_days, dtype=np.int64)
    for day, count in order_lines.groupBy("sls_order_dt").count().collect():
        counts[(day - first_day).days] = count

    features = _calendar_features(n_days, n_training)
    expected = _fit_and_predict(features, counts[:n_training])
    residuals = ((counts - expected) / np.sqrt(expected))[:n_training]
    lower_quantile, upper_quantile = np.quantile(
        residuals, PREDICTION_INTERVAL_QUANTILES
    )
    # Allow at least one standard deviation of Poisson noise on each side, even if the history is very stable.
    lower = np.maximum(expected + min(lower_quantile, -1) * np.sqrt(expected), 0)
    upper = expected + max(upper_quantile, 1) * np.sqrt(expected)

    days = [first_day + timedelta(day) for day in range(n_days)]
    rows = list(
        zip(days, counts.tolist(), expected.tolist(), lower.tolist(), upper.tolist())
    )[n_training:]
    schema = "order_date date, n_lines bigint, expected double, lower_bound double, upper_bound double"
    forecast = create_local_df(sales.sparkSession, rows, schema)
    return forecast.withColumn(
        "unusual", expr("n_lines NOT BETWEEN lower_bound AND upper_bound")
    )


def _calendar_features(n_days: int, n_training: int) -> np.ndarray:
    """Build weekday, seasonality and trend features, with yearly changepoints except in the last training year."""
    day = np.arange(n_days)
    years = (day - n_training) / DAYS_PER_YEAR
    weekdays = [day % 7 == weekday for weekday in range(7)]
    fourier_terms = [
        trig_fn(2 * np.pi * k * years)
        for k in range(1, FOURIER_ORDER + 1)
        for trig_fn in (np.sin, np.cos)
    ]
    changepoint_terms = [
        np.minimum(years + years_back, 0)
        for years_back in range(2, int(n_training / DAYS_PER_YEAR) + 1)
    ]
    return np.column_stack(
        [*weekdays, *fourier_terms, years, *changepoint_terms]
    ).astype(float)


def _fit_and_predict(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a robust Poisson regression by IRLS on the first `len(counts)` rows, then predict all rows."""
    log_baseline = np.log(counts.mean() + 1e-3)
    train_features = features[: len(counts)]
    penalty = RIDGE_PENALTY * np.eye(features.shape[1])
    fitted = (counts + np.exp(log_baseline)) / 2
    for _ in range(FIT_ITERATIONS):
        abs_residuals = np.abs(counts - fitted) / np.sqrt(fitted)
        threshold = OUTLIER_DEVIATIONS * max(np.median(abs_residuals), 1.0)
        weighted_features = (
            train_features.T
            * fitted
            * (threshold / np.maximum(abs_residuals, threshold))
        )
        target = np.log(fitted) - log_baseline + (counts - fitted) / fitted
        coefficients = np.linalg.solve(
            weighted_features @ train_features + penalty, weighted_features @ target
        )
        expected = np.exp(log_baseline + np.clip(features @ coefficients, -20, 20))
        fitted = expected[: len(counts)]
    return expected
