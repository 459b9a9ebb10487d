"""Tests for cleansing rules and standard quality checks against hand-computed results. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from refinery import Snapshot, model
from refinery.functions.dates import parse_int_date
from refinery.functions.text import is_padded
from refinery.plans.cleansing import clean_sales
from refinery.quality.rule_queries import decode_marital_status
from refinery.quality.suite import build_quality_report, run_check
from refinery.session import create_local_df, settings
from tests.support import (
    assert_same_rows,
    make_table_df,
    get_physical_plan,
    write_snapshot,
)

NOW = datetime(2025, 1, 1, 12)
day = date.fromisoformat
at = datetime.fromisoformat

# Pairs of (raw row, expected cleansed row). None means the row is dropped.
CUSTOMERS = [
    ((1, "CU1", "Old", "Row", "S", "F", day("2024-01-01")), None),
    (
        (1, "CU1", "  Ann ", "Lee\t", " m", "f ", day("2024-06-01")),
        (1, "CU1", "Ann", "Lee\t", "Married", "Female", day("2024-06-01")),
    ),
    ((1, "CU1", "No", "Date", "S", "M", None), None),
    ((None, "CU9", "No", "Id", "S", "M", day("2024-01-01")), None),
    (
        (2, " CU2", "Bo", None, "X", "Female", None),
        (2, " CU2", "Bo", None, "n/a", "n/a", None),
    ),
    (
        (3, "CU3 ", "Al", "Tie", "s", "M", day("2024-02-02")),
        (3, "CU3 ", "Al", "Tie", "Single", "Male", day("2024-02-02")),
    ),
    ((3, "CU3 ", "Zed", "Tie", None, None, day("2024-02-02")), None),
]
PRODUCTS = [
    (
        (10, "AA-BB-K-1", "Bolt", None, "m ", at("2023-01-01 08:30"), at("1999-01-01")),
        (
            10,
            "AA_BB",
            "K-1",
            "Bolt",
            0,
            "Mountain",
            day("2023-01-01"),
            day("2024-02-29"),
        ),
    ),
    (
        (11, "AA-BB-K-1", "Bolt", 12, "R", at("2024-03-01"), None),
        (11, "AA_BB", "K-1", "Bolt", 12, "Road", day("2024-03-01"), None),
    ),
    (
        (12, "CC-DD-K-1", " Nut", -5, "S", at("2023-06-01"), None),
        (12, "CC_DD", "K-1", " Nut", -5, "Other Sales", day("2023-06-01"), None),
    ),
    (
        (13, "EE-FF-K-2", "Pin ", 1, "T", at("2023-05-05 01:00"), None),
        (
            13,
            "EE_FF",
            "K-2",
            "Pin ",
            1,
            "Touring",
            day("2023-05-05"),
            day("2023-05-04"),
        ),
    ),
    (
        (13, "ee-ff-k-2", "Pin", 1, "Z", at("2023-05-05 02:00"), None),
        (13, "ee_ff", "k-2", "Pin", 1, "n/a", day("2023-05-05"), None),
    ),
    (
        (None, "A-B", None, 3, None, None, None),
        (None, "A_B", "", None, 3, "n/a", None, None),
    ),
]
SALES_DATES = [
    (
        (20240101, 20240108, 20240113),
        (day("2024-01-01"), day("2024-01-08"), day("2024-01-13")),
    ),
    ((0, 2023011, 20230230), (None, None, None)),
    ((None, 202401011, 0), (None, None, None)),
    ((20240229, 20240228, -2023011), (day("2024-02-29"), day("2024-02-28"), None)),
    ((20240101, None, 20500101), (day("2024-01-01"), None, day("2050-01-01"))),
    ((20240101, None, 20500102), (day("2024-01-01"), None, day("2050-01-02"))),
    ((20240101, None, 18991231), (day("2024-01-01"), None, day("1899-12-31"))),
]
SALES_FIGURES = [
    ((None, 2, 25), (50, 2, 25)),
    ((49, 2, 25), (50, 2, 25)),
    ((50, 2, -25), (50, 2, 25)),
    ((7, 2, None), (7, 2, 3)),
    ((50, 2, 0), (0, 2, 25)),
    ((None, 2, -25), (50, 2, None)),
    ((50, 0, None), (50, 0, None)),
    ((-7, 2, None), (None, 2, -3)),
    ((50, None, 25), (50, None, 25)),
    ((60, 2, -25), (50, 2, 30)),
]
SALES = [
    *([("SO1", "K-1", 1, *dates, 50, 2, 25) for dates in pair] for pair in SALES_DATES),
    *(
        [("SO1", "K-1", 1, None, None, None, *measures) for measures in pair]
        for pair in SALES_FIGURES
    ),
]
DEMOGRAPHICS = [
    (("NASCU1", day("1980-05-05"), " female "), ("CU1", day("1980-05-05"), "Female")),
    (("nasCU2     ", day("2025-01-02"), "M"), ("CU2   ", None, "Male")),
    (("NASNAS3", day("2025-01-01"), "F\r"), ("NAS3", day("2025-01-01"), "n/a")),
    ((" NAS4", day("1923-12-31"), None), (" NAS4", day("1923-12-31"), "n/a")),
    (("NAS", day("1924-01-01"), "MALE"), ("", day("1924-01-01"), "Male")),
]
LOCATIONS = [
    (("CU-1", "DE\r"), ("CU1", "Germany")),
    (("C-U-2", "\xa0usa "), ("CU2", "United States")),
    (("CU–3", "US"), ("CU–3", "United States")),
    (("CU-4", " \r\n"), ("CU4", "n/a")),
    ((None, None), (None, "n/a")),
    (("CU-6", "New\xa0Zealand"), ("CU6", "New Zealand")),
    (("CU-7", "fr"), ("CU7", "fr")),
]
CATEGORIES = [
    ("AA_BB", "Parts", "Bolts", "Yes"),
    ("CC_DD", " Parts", "Nuts", "No"),
    ("EE_FF", "Parts", "Pins ", "yes "),
    ("GG_HH", None, None, "No\r"),
]
CASES = dict(
    zip(
        model.SILVER_TABLES,
        [
            CUSTOMERS,
            PRODUCTS,
            SALES,
            DEMOGRAPHICS,
            LOCATIONS,
            [(row, row) for row in CATEGORIES],
        ],
    )
)


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory) -> Snapshot:
    rows_by_table = {
        model.SILVER_TO_BRONZE[table]: [raw for raw, _ in cases]
        for table, cases in CASES.items()
    }
    return Snapshot(
        spark, write_snapshot(tmp_path_factory.mktemp("by_hand"), rows_by_table), NOW
    )


@pytest.mark.parametrize("table", CASES, ids=str)
def test_cleansing_produces_expected_rows(snapshot, table):
    cleansed_df = snapshot.read(table)
    assert cleansed_df.dtypes == list(table.types.items())
    assert_same_rows(cleansed_df, [(*row, NOW) for _, row in CASES[table] if row])


def test_quality_report_counts_rows_per_check(snapshot):
    assert {
        row.check_name: (row.n_rows, row.passed)
        for row in build_quality_report(snapshot, NOW).collect()
    } == {
        "dq_customer_key": (0, True),
        "dq_customer_key_spaces": (1, False),
        "dq_marital_status_domain": (3, None),
        "dq_product_key": (2, False),
        "dq_product_name_spaces": (1, False),
        "dq_product_cost": (1, False),
        "dq_product_line_domain": (5, None),
        "dq_product_date_order": (1, False),
        "dq_raw_due_date": (4, False),
        "dq_sales_date_order": (2, False),
        "dq_sales_consistency": (7, False),
        "dq_birthdate_range": (1, False),
        "dq_gender_domain": (3, None),
        "dq_country_domain": (5, None),
        "dq_category_spaces": (1, False),
        "dq_maintenance_domain": (3, None),
    }


def test_every_check_is_reported_for_empty_tables(spark, empty):
    report = build_quality_report(Snapshot(spark, empty), NOW).select(
        "kind", "n_rows", "passed"
    )
    assert_same_rows(report, [("violation", 0, True)] * 11 + [("profile", 0, None)] * 5)


def test_sorted_checks_return_ordered_rows(snapshot):
    countries = [
        row.cntry for row in run_check(snapshot, "dq_country_domain", NOW).collect()
    ]
    assert countries == ["fr", "Germany", "n/a", "New Zealand", "United States"]
    measures = [
        tuple(row) for row in run_check(snapshot, "dq_sales_consistency", NOW).collect()
    ]
    assert measures == [
        (None, 2, -3),
        (0, 2, 25),
        (7, 2, 3),
        (50, None, 25),
        (50, 0, None),
        (50, 2, None),
        (50, 2, 30),
    ]


def test_parse_int_date_matches_python_date(spark):
    def expected_date(number: int) -> date | None:
        try:
            return (
                date(number // 10_000, number // 100 % 100, number % 100)
                if number >= 10**7
                else None
            )
        except ValueError:
            return None

    years = [-2024, 999, 1000, 1582, 1900, 2000, 2023, 2024, 2100, 9999, 10_000]
    numbers = [
        year * 10_000 + mmdd for year in years for mmdd in [*range(1400), 9999]
    ] + [-(2**31), 2**31 - 1]
    parsed_df = create_local_df(spark, zip(numbers), "n int").select(
        "n", parse_int_date(col("n"))
    )
    assert dict(parsed_df.collect()) == {
        number: expected_date(number) for number in numbers
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("figures", [(None, 50_000, 50_000), (-(2**31), -1, None)])
def test_clean_sales_raises_on_int32_overflow(spark, ansi, figures):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="32 bits"
    ):
        clean_sales(
            make_table_df(spark, model.RAW_SALES, [(None,) * 6 + figures])
        ).collect()


def test_is_padded_detects_trailing_spaces_only_when_enabled(spark):
    text = col("text")
    df = create_local_df(spark, zip([" a", "a ", "\ta"]), "text string")
    result_df = df.select(text, is_padded(text), is_padded(text, trailing=True))
    assert_same_rows(
        result_df, [(" a", True, True), ("a ", False, True), ("\ta", False, False)]
    )


def test_only_versioned_tables_are_shuffled(snapshot):
    shuffles = [
        get_physical_plan(snapshot.read(table)).count("Exchange")
        for table in model.SILVER_TABLES
    ]
    assert shuffles == [1, 2, 0, 0, 0, 0]


def test_check_prunes_unused_columns(snapshot):
    plan = get_physical_plan(run_check(snapshot, "dq_product_cost", NOW))
    assert "ReadSchema: struct<prd_cost:int>" in plan
    assert "Exchange" not in plan


def test_raw_due_date_check_uses_predicate_pushdown(snapshot):
    assert "PushedFilters: [Or(LessThan(sls_due_dt" in get_physical_plan(
        run_check(snapshot, "dq_raw_due_date", NOW)
    )


def test_rule_audit_includes_superseded_and_null_id_records(spark, tmp_path):
    records = [
        (1, "W", date(2020, 1, 1)),
        (1, "M", date(2021, 1, 1)),
        (None, "S", None),
    ]
    rows = [
        (cst_id, None, None, None, code, None, create_date)
        for cst_id, code, create_date in records
    ]
    audit_df = decode_marital_status(
        spark, write_snapshot(tmp_path, {model.RAW_CUSTOMERS: rows})
    )
    assert_same_rows(
        audit_df.drop("column_name"),
        [("W", "n/a", 1), ("M", "Married", 1), ("S", "Single", 1)],
    )
