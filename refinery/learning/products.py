"""Predict the product line and cost of product versions from those with known values.

Versions that start before a cutoff form the training set. Later versions are held out for
evaluation and are scored along with those whose value is unknown.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    split,
    when,
    zeroifnull,
)

from refinery.functions.text import UNKNOWN, normalize_code
from refinery.session import materialize

# Terms are feature-hashed. Reaching `MAX_FEATURES` increases collisions but never drops a term.
FEATURES_PER_TERM = 16
MAX_FEATURES = 2**22
# One pseudo-count per term, spread over its share of the features.
SMOOTHING = 1 / FEATURES_PER_TERM
RIDGE_PENALTY = 0.01
MAX_ITERATIONS = 200
ROWS_PER_TASK = 1_000_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictions:
    """Scored rows, with holdout metrics for the model (`score`) and a constant predictor (`baseline`)."""

    rows: DataFrame
    held_out: int = 0
    score: float | None = None
    baseline: float | None = None


def predict_lines(products: DataFrame, cutoff: date) -> Predictions:
    """Predict product lines with naive Bayes on name tokens, category and cost band. The metric is accuracy."""
    cost_band = floor(log2(when(col("prd_cost") > 0, col("prd_cost"))))
    output_cols = ["prd_id", "prd_key", "prd_start_dt", "prd_line"]
    features_df = products.select(
        *output_cols, _extract_terms(category=normalize_code("cat_id"), cost=cost_band)
    )
    has_label = col("prd_line") != UNKNOWN
    train_df, scoring_df = _train_test_split(features_df, has_label, cutoff)

    class_counts = dict(train_df.groupBy("prd_line").count().collect())
    if not class_counts:
        return Predictions(
            scoring_df.selectExpr(
                *output_cols,
                "string(NULL) AS predicted_line",
                "double(NULL) AS confidence",
            )
        )
    classes = sorted(class_counts, key=lambda line: (-class_counts[line], line))
    vectorizer = _build_vectorizer(train_df)
    labelled_df = train_df.withColumn(
        "label", array_position(lit(classes), col("prd_line")) - 1.0
    )
    model = NaiveBayes(featuresCol="term_vector", smoothing=SMOOTHING).fit(
        vectorizer.transform(labelled_df)
    )
    predictions_df = model.transform(vectorizer.transform(scoring_df)).select(
        *output_cols,
        get(lit(classes), col("prediction").cast("int")).alias("predicted_line"),
        F.round(array_max(vector_to_array("probability")), 6).alias("confidence"),
    )

    def accuracy(prediction: Column) -> Column:
        return avg((prediction == col("prd_line")).cast("double"))

    metrics_df = predictions_df.filter(has_label).agg(
        count("*"), accuracy(col("predicted_line")), accuracy(lit(classes[0]))
    )
    result = Predictions(predictions_df, *metrics_df.first())
    log.info(
        "Line accuracy on %d held-out rows: %s, against %s",
        result.held_out,
        result.score,
        result.baseline,
    )
    return result


def estimate_costs(
    products: DataFrame,
    cutoff: date,
    *,
    max_years: float = 15,
    max_beyond_seen: float = 1,
) -> Predictions:
    """Estimate costs with ridge regression of log cost on name tokens, category, product line and start date.

    The metric is median relative error. Start dates are clamped to within `max_years` of the cutoff so that
    typos and placeholder dates cannot distort the trend. Estimates are clamped to within a factor of
    `max_beyond_seen` of the training cost range.
    """
    years = zeroifnull(datediff("prd_start_dt", lit(cutoff))) / 365.25
    output_cols = ["prd_id", "prd_key", "prd_start_dt", "prd_cost"]
    features_df = products.select(
        *output_cols,
        _extract_terms(category=normalize_code("cat_id"), line=col("prd_line")),
        _clamp(years, -max_years, max_years).alias("years"),
    )
    has_label = col("prd_cost") > 0
    train_df, scoring_df = _train_test_split(features_df, has_label, cutoff)

    n_rows, min_cost, median_cost, max_cost = train_df.selectExpr(
        "count(*)", "min(prd_cost)", "percentile_approx(prd_cost, 0.5)", "max(prd_cost)"
    ).first()
    if median_cost is None:
        return Predictions(
            scoring_df.selectExpr(*output_cols, "double(NULL) AS estimated_cost")
        )
    vectorizer = _build_vectorizer(train_df)
    assembler = VectorAssembler(
        inputCols=["term_vector", "years"], outputCol="features"
    )
    # The solver's floating-point sums depend on row order, so make that order independent of the storage layout.
    sort_cols = ["terms", "years", "prd_cost", "prd_id"]
    sorted_df = train_df.repartition(
        n_rows // ROWS_PER_TASK + 1, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    labelled_df = assembler.transform(vectorizer.transform(sorted_df)).withColumn(
        "label", F.log("prd_cost")
    )
    model = LinearRegression(
        solver="l-bfgs", regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS
    ).fit(labelled_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "The cost model was still changing after %d iterations", MAX_ITERATIONS
        )
    bounds = min_cost / max_beyond_seen, max_cost * max_beyond_seen
    estimate = F.round(_clamp(exp("prediction"), *bounds), 2).alias("estimated_cost")
    predictions_df = model.transform(
        assembler.transform(vectorizer.transform(scoring_df))
    ).select(*output_cols, estimate)

    def median_relative_error(prediction: Column) -> Column:
        return percentile_approx(F.abs(prediction / col("prd_cost") - 1), 0.5)

    metrics_df = predictions_df.filter(has_label).agg(
        count("*"),
        median_relative_error(col("estimated_cost")),
        median_relative_error(lit(median_cost)),
    )
    result = Predictions(predictions_df, *metrics_df.first())
    log.info(
        "Median cost error on %d held-out rows: %s, against %s",
        result.held_out,
        result.score,
        result.baseline,
    )
    return result


def _extract_terms(**attributes: Column) -> Column:
    """Return the distinct tokens in the product name, plus a `name=value` term for each attribute."""
    tokens = array_remove(split(F.lower(coalesce("prd_nm", lit(""))), " "), "")
    attribute_terms = [
        concat_ws("", lit(f"{name}="), value.cast("string"))
        for name, value in attributes.items()
    ]
    return array_union(tokens, array(*attribute_terms)).alias("terms")


def _train_test_split(
    products: DataFrame, has_label: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    is_train = coalesce(has_label & (col("prd_start_dt") < cutoff), lit(False))
    products = materialize(products)
    return products.filter(is_train), products.filter(~is_train)


def _build_vectorizer(train_df: DataFrame) -> HashingTF:
    n_terms = train_df.select(explode("terms")).distinct().count()
    n_features = min(FEATURES_PER_TERM * n_terms, MAX_FEATURES)
    return HashingTF(inputCol="terms", outputCol="term_vector", numFeatures=n_features)


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(float(lower))), lit(float(upper)))
