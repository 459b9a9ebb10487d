"""Check that every query with a reference SQL statement returns the same columns and rows as that statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from refinery.catalog import named_queries
from refinery.session import clone_session
from refinery.statements import load_statement, find_statement_files
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_statement_files()]

# Disable broadcasts so joins use the same strategy as on large tables. The time zone observes daylight saving time.
STRESS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.shuffle.partitions": "3",
}


def compare(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert_matches_sql(result_df, folder, load_statement(name))
    plan = get_physical_plan(result_df)
    assert not any(
        slow_operator in plan
        for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward):
    """Run the selected comparisons in a thread pool, since one small query leaves most cores idle."""
    inputs = {
        "sample": (f"{data_root}/sf0.001", {}),
        "awkward": (awkward, STRESS_SETTINGS),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for case in selected_cases:
        folder, overrides = inputs[case["data"]]
        futures[case["name"], case["data"]] = pool.submit(
            compare, clone_session(spark, overrides), case["name"], folder
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
