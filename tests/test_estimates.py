"""Tests that compare sketch-based estimates and samples with exact query results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise

import pytest

from refinery import model
from refinery.profiling import queries
from refinery.quality.queries import dq_violation_sample
from refinery.quality.sales import FLAGS
from refinery.statements import load_statement
from tests.support import assert_same_rows, to_multiset, run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward) -> str:
    return awkward if request.param == "awkward" else f"{data_root}/sf0.01"


def run_exact_query(folder: str, sql: str, **statements: str) -> list[tuple]:
    return run_sql(
        folder,
        sql.format(
            **{alias: f"({load_statement(name)})" for alias, name in statements.items()}
        ),
    )[1]


def approx_count(count: int):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def test_column_cardinality(spark, folder):
    sql = "SELECT table_name, column_name, count(value), count(DISTINCT value) FROM {cells} GROUP BY ALL"
    expected = {
        row[:2]: (row[2], approx_count(row[3]))
        for row in run_exact_query(folder, sql, cells="raw_cells")
    }
    rows = queries.approx_column_cardinality(spark, folder).collect()
    assert {row[:2]: row[2:] for row in rows} == expected
    assert all(0 < row.n_distinct <= row.n_filled for row in rows)


def test_profiles_every_column_of_empty_tables(spark, empty):
    columns = [
        (table.name, column)
        for table in model.BRONZE_TABLES
        for column in table.columns
    ]
    assert_same_rows(
        queries.column_profile(spark, empty),
        [(*name, 0, 0, 0, None, None, None, 0) for name in columns],
    )
    assert_same_rows(
        queries.approx_column_cardinality(spark, empty),
        [(*name, 0, 0) for name in columns],
    )


def test_sales_quantiles(spark, folder):
    sql = """
        SELECT year(sls_order_dt), name, value
        FROM (UNPIVOT (FROM {sales}) ON sls_sales, sls_quantity, sls_price) ORDER BY value
    """
    groups = defaultdict(list)
    for year, measure, value in run_exact_query(folder, sql, sales="silver_sales"):
        groups[year, measure].append(value)
    rows = (
        queries.approx_sales_quantiles(spark, folder)
        .orderBy("order_year", "measure", "pct")
        .collect()
    )

    percentiles = [
        (*key, pct, len(values))
        for key, values in groups.items()
        for pct in (1, 25, 50, 75, 99)
    ]
    assert_same_rows([row[:4] for row in rows], percentiles)
    assert all(a.estimate <= b.estimate for a, b in pairwise(rows) if a[:2] == b[:2])
    for row in rows:
        min_rank = bisect_left(groups[row[:2]], row.estimate) + 1
        max_rank = bisect_right(groups[row[:2]], row.estimate)
        tolerance = 0.001 * row.n + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= row.n * row.pct / 100 <= max_rank + tolerance
        )


def test_active_customers(spark, folder):
    sql = """
        WITH lines AS (
            SELECT sls_order_dt AS day, sls_cust_id AS id FROM {sales} WHERE day IS NOT NULL AND id IS NOT NULL
        )
        SELECT d.day, n, count(DISTINCT id) FILTER (l.day > d.day - 30), count(DISTINCT id)
        FROM (SELECT day, count(*) AS n FROM lines GROUP BY day) d
        JOIN (SELECT DISTINCT * FROM lines) l ON l.day BETWEEN d.day - 364 AND d.day
        GROUP BY d.day, n
    """
    counts = run_exact_query(folder, sql, sales="silver_sales")
    expected = {
        day: (n, approx_count(n_30d), approx_count(n_365d))
        for day, n, n_30d, n_365d in counts
    }
    assert {
        row[0]: row[1:]
        for row in queries.approx_active_customers(spark, folder).collect()
    } == expected


def test_violation_sample(spark, folder):
    violations = defaultdict(list)
    for row in run_exact_query(
        folder, "FROM {quarantine}", quarantine="sales_quarantine"
    ):
        line, order_date = row[:9], row[3]
        for flag, failed in zip(FLAGS, row[9:]):
            if failed:
                violations[flag, order_date and order_date.year].append(line)
    sample = dq_violation_sample(spark, folder).collect()

    expected = [
        (*key, n + 1, len(lines))
        for key, lines in violations.items()
        for n in range(min(20, len(lines)))
    ]
    assert_same_rows([row[:4] for row in sample], expected)
    for key, lines in violations.items():
        assert not to_multiset(
            row[4:] for row in sample if row[:2] == key
        ) - to_multiset(lines)
