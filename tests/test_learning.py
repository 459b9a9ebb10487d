"""Tests for the ML models on holdout data, injected ground truth and degenerate input. All customers are synthetic."""

from __future__ import annotations

import math
import random
import string
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from refinery import Snapshot, model
from refinery.identity.matching import fit_match_model
from refinery.identity.queries import learn_customer_matching
from refinery.learning import queries
from refinery.learning.products import estimate_costs, predict_lines
from refinery.learning.segments import segment_customers
from refinery.learning.volume import forecast_daily_volume
from refinery.session import create_local_df
from tests.support import assert_same_rows, make_table_df

CUTOFF = queries.PRODUCT_CUTOFF
ACTIVITY_SCHEMA = (
    "cst_id bigint, idle_days int, n_orders bigint, amount bigint, last_order date"
)


@pytest.fixture(scope="module")
def products(spark, data_root):
    return Snapshot(spark, f"{data_root}/sf0.01").read(model.PRODUCTS)


def version(name, cost, product_line, start_date) -> tuple:
    return 1, None, None, name, cost, product_line, start_date, None, None


def test_product_line_model_beats_majority_baseline_without_label_leakage(products):
    result = predict_lines(products, CUTOFF)
    rows = result.rows.collect()
    labeled_rows = [row for row in rows if row.prd_line != "n/a"]
    assert result.held_out == len(labeled_rows) >= 100
    assert result.score == pytest.approx(
        np.mean([row.predicted_line == row.prd_line for row in labeled_rows])
    )
    assert result.score >= result.baseline + 0.25
    assert all(0 <= row.confidence <= 1 for row in rows)

    masked_df = products.withColumn(
        "prd_line", expr(f"if(prd_start_dt < '{CUTOFF}', prd_line, 'Road')")
    ).repartition(5)
    assert_same_rows(
        predict_lines(masked_df, CUTOFF).rows.drop("prd_line"),
        result.rows.drop("prd_line"),
    )


def test_cost_model_beats_median_baseline_without_label_leakage(products):
    result = estimate_costs(products, CUTOFF)
    rows = result.rows.collect()
    errors = [
        abs(row.estimated_cost / row.prd_cost - 1) for row in rows if row.prd_cost > 0
    ]
    assert result.held_out == len(errors) >= 100
    assert result.score == pytest.approx(np.median(errors), abs=0.005)
    assert result.score <= result.baseline / 2
    assert all(0 < row.estimated_cost < math.inf for row in rows)

    masked_df = products.withColumn(
        "prd_cost", expr(f"if(prd_start_dt < '{CUTOFF}', prd_cost, 1)")
    ).repartition(5)
    assert_same_rows(
        estimate_costs(masked_df, CUTOFF).rows.drop("prd_cost"),
        result.rows.drop("prd_cost"),
    )


def test_models_fit_single_row_and_predict_null_without_training_data(spark):
    unlabeled_rows = [
        version(None, 0, "n/a", None),
        version("Unseen", -1, "n/a", date(9999, 1, 1)),
    ]
    one_label_df = make_table_df(
        spark,
        model.PRODUCTS,
        [*unlabeled_rows, version("Bolt", 7, "Road", date(2020, 1, 1))],
    )
    assert_same_rows(
        predict_lines(one_label_df, CUTOFF).rows.select("predicted_line", "confidence"),
        [("Road", 1.0)] * 2,
    )
    assert_same_rows(
        estimate_costs(one_label_df, CUTOFF).rows.select("estimated_cost"), [(7.0,)] * 2
    )

    no_label_df = make_table_df(spark, model.PRODUCTS, unlabeled_rows)
    assert_same_rows(
        predict_lines(no_label_df, CUTOFF).rows.select("predicted_line", "confidence"),
        [(None, None)] * 2,
    )
    assert_same_rows(
        estimate_costs(no_label_df, CUTOFF).rows.select("estimated_cost"), [(None,)] * 2
    )


def test_volume_forecast_has_narrow_intervals_and_flags_anomalies(spark, data_root):
    sales_df = (
        Snapshot(spark, f"{data_root}/sf0.1").read(model.SALES).select("sls_order_dt")
    )
    forecast = queries.learn_daily_volume(spark, f"{data_root}/sf0.1").toPandas()
    recent_mean = (
        sales_df.where("sls_order_dt BETWEEN '2024-06-02' AND '2024-08-31'").count()
        / 91
    )

    assert len(forecast) == 91 and forecast.unusual.mean() <= 0.2
    assert forecast.expected.between(forecast.lower_bound, forecast.upper_bound).all()
    assert (
        forecast.upper_bound - forecast.lower_bound
    ).mean() < forecast.n_lines.mean()
    assert (forecast.n_lines - forecast.expected).abs().mean() <= (
        forecast.n_lines - recent_mean
    ).abs().mean() / 2

    missing_day = date(2024, 10, 1)
    dup_day = date(2024, 10, 2)
    corrupt_df = sales_df.where(col("sls_order_dt") != missing_day).union(
        sales_df.where(col("sls_order_dt") == dup_day)
    )
    scored = forecast_daily_volume(
        corrupt_df, queries.VOLUME_HISTORY_START, *queries.VOLUME_FORECAST_PERIOD
    ).toPandas()
    assert scored.expected.equals(forecast.expected)
    assert scored[scored.order_date.isin([missing_day, dup_day])].unusual.all()


def test_volume_forecast_is_finite_without_sales(spark, empty):
    forecast = queries.learn_daily_volume(spark, empty)
    assert (
        forecast.where(
            "lower_bound BETWEEN 0 AND expected AND upper_bound < 1 AND NOT unusual"
        ).count()
        == 91
    )


def test_segments_are_compact_and_deterministic(spark, data_root):
    segments_df = queries.learn_customer_segments(spark, f"{data_root}/sf0.01")
    pdf = segments_df.toPandas()
    points = np.column_stack(
        [pdf.idle_days, np.log1p(pdf.n_orders), np.log1p(pdf.amount.clip(0))]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = pdf.segment.to_numpy() - 1
    distances = (
        (
            points[:, None]
            - [points[labels == segment].mean(axis=0) for segment in range(5)]
        )
        ** 2
    ).sum(axis=2)

    assert distances[np.arange(len(labels)), labels].sum() <= 0.35 * (points**2).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    repartitioned_df = (
        segments_df.drop("segment").withColumn("last_order", lit(CUTOFF)).repartition(7)
    )
    assert_same_rows(segment_customers(repartitioned_df), segments_df)


@pytest.mark.parametrize(
    ("idle_days", "n_segments"),
    [([], 0), ([4, 4], 1), ([1, 2, 2, 3], 3), ([1, 2, 3, 4, 10**6], 5)],
)
def test_small_input_yields_one_segment_per_distinct_point(
    spark, idle_days, n_segments
):
    activity_df = create_local_df(
        spark,
        [(n, idle, 1, -5, CUTOFF) for n, idle in enumerate(idle_days)],
        ACTIVITY_SCHEMA,
    )
    rows = (
        segment_customers(activity_df)
        .select("idle_days", "segment")
        .distinct()
        .collect()
    )
    assert sorted(row.segment for row in rows) == list(range(1, n_segments + 1))


def test_matching_finds_injected_duplicates_with_high_precision_and_recall(spark):
    rng = random.Random(5)

    def generate_name() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    first_names = [generate_name() for _ in range(150)]
    last_names = [generate_name() for _ in range(400)]

    def generate_person() -> dict:
        return {
            "first": rng.choice(first_names),
            "last": rng.choice(last_names),
            "key": generate_name(),
            "born": date(1950, 1, 1) + timedelta(rng.randrange(15_000)),
            "gender": rng.choice(["Female", "Male", "n/a"]),
            "country": rng.choice(["Chile", "Kenya", "Japan", "n/a"]),
        }

    people = [generate_person() for _ in range(3000)]
    true_pairs = {(cst_id, 3000 + cst_id) for cst_id in range(90)}
    for person in people[:90]:
        noise = rng.choice(
            [
                {},
                {"first": person["first"][1:]},
                {"last": person["last"] + "x"},
                {"country": "Peru"},
            ]
        )
        people.append({**person, "key": generate_name(), **noise})
    people += [
        {**generate_person(), "key": person["key"], "born": person["born"]}
        for person in people[100:120]
    ]
    people.append(dict.fromkeys(generate_person()))

    schema = "cst_id long, cst_firstname string, cst_lastname string, cst_key string, birth_date date, gender string"
    rows = [(cst_id, *person.values()) for cst_id, person in enumerate(people)]
    match_model, pairs_df = fit_match_model(
        create_local_df(spark, rows, f"{schema}, country string")
    )
    matches = {
        row[:2] for row in match_model.score(pairs_df).where("is_match").collect()
    }
    assert len(matches & true_pairs) >= 0.95 * max(len(matches), len(true_pairs))
    assert (
        match_model.weight("birth_date", "same")
        > match_model.weight("gender", "same")
        > 0
    )


def make_profiles_df(spark, rows):
    """Build profiles from (id, first name, last name, key) rows, all sharing a birth date, gender and country."""
    schema = "cst_id long, cst_firstname string, cst_lastname string, cst_key string"
    constant_columns = {
        "birth_date": lit(date(1980, 5, 5)),
        "gender": lit("Male"),
        "country": lit("Chile"),
    }
    return create_local_df(spark, rows, schema).withColumns(constant_columns)


def test_candidate_pairs_are_independent_of_unrelated_ids_and_identical_names_share_a_group(
    spark,
):
    kim_rows = [
        (4, "Zed", "Kim", "D"),
        (5, "Robert", "Kim", "E"),
        (6, "Rob", "Kim", "F"),
        (7, "Roberto", "Kim", "G"),
    ]
    match_model, pairs_df = fit_match_model(
        make_profiles_df(
            spark, [*((n, "Ann", "Lee", f"K{n}") for n in (1, 2, 3)), *kim_rows]
        )
    )
    assert_same_rows(
        pairs_df.select(
            "cst_id_a", "cst_id_b", "group_id_a", "group_id_b", "first_name"
        ),
        [
            (1, 2, 1, 1, "same"),
            (1, 3, 1, 1, "same"),
            (4, 5, 4, 5, "different"),
            (4, 6, 4, 6, "different"),
            (4, 7, 4, 7, "different"),
            (5, 6, 5, 6, "different"),
            (5, 7, 5, 7, "close"),
            (6, 7, 6, 7, "different"),
        ],
    )

    # Of the 21 customer pairs, 3 match exactly on first name and 1 is a fuzzy match; each level gets +0.5 smoothing.
    weights = {
        (row.field, row.level): row for row in match_model.describe(spark).collect()
    }
    assert len(weights) == 14
    for level, n_pairs in {"same": 3, "close": 1, "different": 17}.items():
        assert weights["first_name", level].chance_if_two == pytest.approx(
            (n_pairs + 0.5) / 22.5
        )
    for field in {field for field, _ in weights}:
        assert sum(
            row.chance_if_one for row in weights.values() if row.field == field
        ) == pytest.approx(1)
    assert all(
        2**row.weight == pytest.approx(row.chance_if_one / row.chance_if_two)
        for row in weights.values()
    )
    assert (
        weights["first_name", "same"].weight
        > 0
        > weights["last_name", "different"].weight
    )


def test_pair_count_is_linear_under_profile_and_key_skew_unless_distinct_profiles_share_a_name(
    spark,
):
    rng = random.Random(2)
    names = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(1500)]
    rows = [
        [(n, "Ann", "Lee", name), (n, name, "Kim", "COUNTER"), (n, name, name, name)][
            n % 3
        ]
        for n, name in enumerate(names)
    ]
    assert fit_match_model(make_profiles_df(spark, rows))[1].count() == 499 + math.comb(
        500, 2
    )
    unrelated_rows = [
        (n, first, first[::-1] if key == "COUNTER" else last, key)
        for n, first, last, key in rows
    ]
    assert fit_match_model(make_profiles_df(spark, unrelated_rows))[1].count() == 499


def test_candidate_pairs_tolerate_one_name_mismatch_quotes_padding_and_transpositions(
    spark, no_broadcast
):
    # The names and typos are synthetic.
    cases = [
        (("Maria", "Okafor", "A"), ("Maria", "Lindqvist", "B"), ("same", "different")),
        (("William", "Tanaka", "C"), ("Bill", "Tanaka", "D"), ("different", "same")),
        (
            ("Ines", "Duarte", "UNDATED1"),
            ("Ines", "Novak", "UNDATED1"),
            ("same", "different"),
        ),
        (
            ("Margaret", "Osei", "UNDATED2"),
            ("Peggy", "Osei", "UNDATED2"),
            ("different", "same"),
        ),
        (("Brian", "Keller", "E"), ("Brain", "Kellre", "F"), ("close", "close")),
        (
            ('"Jo Ann"', "O'Hara\t", "G"),
            ("Jo\u00a0Ann", "\u00a0'O'Hara'", "H"),
            ("same", "same"),
        ),
    ]
    profiles_df = make_profiles_df(
        spark,
        [
            (2 * n + side, *case[side])
            for n, case in enumerate(cases)
            for side in (0, 1)
        ],
    )
    profiles_df = profiles_df.withColumn(
        "birth_date", expr("if(cst_key LIKE 'UNDATED%', null, birth_date)")
    )
    assert_same_rows(
        fit_match_model(profiles_df)[1].select(
            "cst_id_a", "cst_id_b", "first_name", "last_name"
        ),
        [(2 * n, 2 * n + 1, *levels) for n, (_, _, levels) in enumerate(cases)],
    )


def test_matches_duplicate_signups_with_quoted_or_padded_names(spark, data_root):
    matches = {
        row[:2]
        for row in learn_customer_matching(spark, f"{data_root}/sf0.1")
        .where("is_match")
        .collect()
    }
    assert matches >= {
        (54779, 54874),
        (15985, 48569),
        (38262, 47900),
        (30888, 56845),
        (24289, 69141),
        (47690, 69803),
    }


def test_rare_tokens_affect_predictions_with_large_vocabulary(spark):
    start, rng = date(2020, 1, 1), random.Random(3)
    names = [
        " ".join(f"w{10 * n + position}" for position in range(10)) for n in range(600)
    ]
    common_rows = [
        version(name, rng.randint(8, 12), ("Road", "Touring")[n % 2], start)
        for n, name in enumerate(names)
    ] * 3
    rare_rows = [
        version("zirconium", 900, "Touring", start),
        version("zinc", 10, "Road", start),
    ] * 2
    unlabeled_rows = [version(name, 0, "n/a", start) for name in ("zirconium", "zinc")]
    products_df = make_table_df(
        spark, model.PRODUCTS, [*common_rows, *rare_rows, *unlabeled_rows]
    ).coalesce(1)
    assert [
        row.predicted_line for row in predict_lines(products_df, CUTOFF).rows.collect()
    ] == ["Touring", "Road"]
    low_cost, high_cost = sorted(
        row.estimated_cost for row in estimate_costs(products_df, CUTOFF).rows.collect()
    )
    assert low_cost < 15 and high_cost > 500
