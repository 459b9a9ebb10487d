"""Test generic operators against brute-force results, and partition balance when one key has a third of the rows."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from functools import cache
from itertools import combinations, pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from refinery.operators.components import connected_components
from refinery.operators.copies import repeat_rows, sample_per_group
from refinery.operators.joins import (
    lookup,
    bloom_filter_by_any,
    materialize_for_size_estimate,
    sparse_lookup,
)
from refinery.operators.ranking import lower_medians, number_rows, with_rank
from refinery.operators.similarity import find_similar_pairs
from refinery.operators.versions import with_validity_end
from refinery.session import create_local_df, materialize, settings
from tests.support import assert_same_rows, to_multiset, get_physical_plan


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs span several partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def date_from_offset(days: int | None) -> date | None:
    return None if days is None else date(1969, 6, 1) + timedelta(days)


def nulls_first(row) -> list:
    return [(value is not None, value) for value in row]


def get_max_partition_share(df: DataFrame) -> float:
    sizes = [
        row["count"]
        for row in df.groupBy(spark_partition_id())
        .agg(*_build_full_scan_aggregates(df))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def _build_full_scan_aggregates(df: DataFrame) -> list:
    return [count("*").alias("count"), F.max(F.hash(*df.columns))]


def skewed_df(spark) -> DataFrame:
    return spark.range(0, 60_000, 1, 32).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_validity_ends_day_before_next_version_starts(spark, dice):
    starts = [None] + [
        datetime(2024, 1, dice.randint(1, 9), dice.choice([0, 5])) for _ in range(12)
    ]
    rows = [
        (
            dice.choice(["a", "a", "b", None]),
            dice.choice(starts),
            dice.choice([1, 2, None]),
        )
        for _ in range(300)
    ]
    sorted_rows = sorted(rows, key=nulls_first)
    expected = [
        (
            *row,
            (
                next_row[1].date() - timedelta(1)
                if next_row[0] == row[0] and next_row[1]
                else None
            ),
        )
        for row, next_row in pairwise([*sorted_rows, ("end", None)])
    ]
    versions_df = create_local_df(
        spark, rows, "key string, start timestamp_ntz, tie int"
    ).repartition(5)
    assert_same_rows(
        with_validity_end(versions_df, col("key"), "start", ["tie"], "end"), expected
    )


def test_validity_end_spreads_duplicate_rows_across_partitions(spark):
    versions_df = skewed_df(spark).selectExpr("key", "date'2024-01-01' AS start")
    assert (
        get_max_partition_share(
            with_validity_end(versions_df, col("key"), "start", [], "end")
        )
        < 0.22
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, dice, no_broadcast, how, nulls_match):
    rows = [
        (dice.choice([1, 1, 1, None, dice.randrange(9)]), dice.randrange(40))
        for _ in range(300)
    ]
    fact_df = create_local_df(spark, rows, "key bigint, value int")
    dim_df = create_local_df(
        spark,
        [(1, "x"), (1, "y"), (2, "z"), (None, "n"), (99, "u")],
        "key int, label string",
    )
    condition = (
        fact_df.key.eqNullSafe(dim_df.key) if nulls_match else fact_df.key == dim_df.key
    )
    expected_df = fact_df.join(dim_df, condition, how).select(
        fact_df.key, "value", *(["label"] if "_" not in how else [])
    )
    assert_same_rows(
        lookup(fact_df, dim_df, ["key"], how, nulls_match=nulls_match), expected_df
    )


def test_lookup_spreads_hot_key_across_partitions(spark, no_broadcast):
    dim_df = spark.range(60_000).selectExpr("id AS key", "-id AS label")
    assert get_max_partition_share(skewed_df(spark).join(dim_df, "key", "left")) > 0.33
    assert get_max_partition_share(lookup(skewed_df(spark), dim_df, ["key"])) < 0.16


def test_lookup_broadcasts_dimension_only_within_threshold(spark):
    dim_df = spark.range(60_000).selectExpr("id AS key", "xxhash64(id) AS label")
    assert "SortMergeJoin" not in get_physical_plan(
        lookup(skewed_df(spark), dim_df, ["key"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100000"}):
        assert "SortMergeJoin" in get_physical_plan(
            lookup(skewed_df(spark), dim_df, ["key"])
        )


def test_rows_are_numbered_in_order_without_gaps(spark, dice):
    rows = [
        (dice.choice([None, 5, 5, dice.randrange(99)]), dice.choice(["a", "B", None]))
        for _ in range(500)
    ]
    numbered_df = number_rows(
        create_local_df(spark, rows, "x int, y string").repartition(6), ["x", "y"], "n"
    )
    assert_same_rows(
        numbered_df,
        [(n, *row) for n, row in enumerate(sorted(rows, key=nulls_first), start=1)],
    )


def test_ranks_and_medians(spark, dice):
    values = [
        0,
        0,
        0,
        -1,
        16_383,
        16_384,
        -(2**40),
        *(dice.randrange(-(10**5), 10**5) for _ in range(30)),
    ]
    rows = [
        (dice.choice(["a", "a", "b", None]), dice.choice(values)) for _ in range(200)
    ] + [("c", 1), ("c", 2)]
    df = create_local_df(spark, rows, "key string, value bigint")

    ranks = [
        (key, value, 1 + sum(k == key and v > value for k, v in rows))
        for key, value in rows
    ]
    assert_same_rows(with_rank(df, ["key"], "value", "rank"), ranks)
    medians = [
        (key, statistics.median_low(v for k, v in rows if k == key))
        for key in dict(rows)
    ]
    assert_same_rows(lower_medians(df, ["key"], "value", "median"), medians)


def test_connected_components_on_long_chains_and_large_star(spark, dice):
    shuffled_nodes = dice.sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(100)),
        *pairwise(shuffled_nodes),
        *((5000, leaf) for leaf in range(4000, 4300)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    components = [
        range(100),
        range(1000, 1200),
        [*range(4000, 4300), 5000],
        range(-3, 0),
    ]
    result_df = connected_components(
        create_local_df(
            spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
        )
    )
    assert_same_rows(
        result_df,
        [(node, component[0]) for component in components for node in component[1:]],
    )


def test_similar_pairs(spark, dice):
    @cache
    def edit_distance(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        return min(
            edit_distance(a[1:], b) + 1,
            edit_distance(a, b[1:]) + 1,
            edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        )

    def generate_word() -> str:
        return "".join(dice.choices("ab𠮷", k=dice.randint(0, 4)))

    rows = sorted(
        {(dice.randrange(2), generate_word(), generate_word()) for _ in range(400)}
    )
    expected = [
        (a, b)
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and max(map(edit_distance, a[1:], b[1:])) <= 1
    ]
    assert len(expected) > 100
    assert_same_rows(
        find_similar_pairs(
            create_local_df(spark, rows, "k int, x string, y string"), ["k"], ["x", "y"]
        ),
        expected,
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts = {"none": 0, "one": 1, "many": 400_001}
    repeated_df = repeat_rows(
        create_local_df(spark, counts.items(), "name string, times bigint"), "times"
    )
    assert dict(repeated_df.groupBy("name").count().collect()) == {
        "one": 1,
        "many": 400_001,
    }
    assert get_max_partition_share(repeated_df) < 0.3


def test_sampling_is_independent_of_row_order_and_partitioning(spark, dice):
    rows = [
        (dice.choice(["a", None]), dice.choice([None, *range(30)])) for _ in range(300)
    ] + [("few", 1)] * 3
    df = create_local_df(spark, rows, "key string, value int")
    sample = sample_per_group(df, ["key"], 5).collect()

    assert_same_rows(
        sample_per_group(df.orderBy(desc("value")).repartition(3), ["key"], 5), sample
    )
    expected_draws = [
        (key, draw)
        for key, size in {"a": 5, None: 5, "few": 3}.items()
        for draw in range(1, size + 1)
    ]
    assert_same_rows([(row.key, row.draw) for row in sample], expected_draws)
    assert not to_multiset(row[:2] for row in sample) - to_multiset(rows)


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    half_duplicates_df = spark.range(40_000).selectExpr(
        "id div 40 AS key", "greatest(id % 40 - 19, 0) AS value"
    )
    sample_counts = Counter(
        row.value == 0
        for row in sample_per_group(half_duplicates_df, ["key"], 4).collect()
    )
    assert sample_counts[True] / sample_counts.total() == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_sparse_lookup_is_exact_despite_bloom_filter_false_positives(
    spark, no_broadcast, monkeypatch, how, nulls_match
):
    monkeypatch.setattr("refinery.operators.joins.MAX_SIEVE_WORDS", 2)
    values = [None, *range(300), *[7] * 100]
    lookup_keys = [None, *range(0, 300, 7)]
    df = create_local_df(spark, zip(values), "key bigint")
    lookup_df = create_local_df(spark, zip(lookup_keys), "key int")
    matching_keys = set(lookup_keys if nulls_match else lookup_keys[1:])
    expected = [
        (value,) for value in values if (value in matching_keys) == (how == "left_semi")
    ]
    assert_same_rows(
        sparse_lookup(df, lookup_df, ["key"], how, nulls_match=nulls_match), expected
    )


def test_sparse_lookup_left_join_keeps_all_rows(spark, no_broadcast):
    values = [None, *range(300), 7, 7, 8]
    df = create_local_df(spark, zip(values), "key bigint")
    lookup_df = create_local_df(
        spark, [(7, "seven"), (None, "none")], "key int, label string"
    )
    expected = [(value, "seven" if value == 7 else None) for value in values]
    assert_same_rows(sparse_lookup(df, lookup_df, ["key"], "left"), expected)


def test_size_estimate_does_not_rematerialize_projection_of_large_table(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        projected_df = materialize(spark.range(9)).selectExpr("id + 1 AS key")
        filtered_df = projected_df.filter("key > 3")
        assert (
            materialize_for_size_estimate(projected_df) is projected_df
            and materialize_for_size_estimate(filtered_df) is not filtered_df
        )


def test_bloom_filter_checks_multiple_keys_in_one_scan(spark):
    df = materialize(
        spark.range(20_000).selectExpr(
            "id", "if(id % 2 = 0, string(id), NULL) AS label"
        )
    )
    key_dfs = [
        spark.range(50).selectExpr("int(id) AS id"),
        create_local_df(spark, [("900",), (None,)], "label string"),
    ]
    filtered_df = bloom_filter_by_any(df, key_dfs)
    assert get_physical_plan(filtered_df).count("FileScan") == 1
    ids = [row.id for row in filtered_df.collect()]
    assert {*range(50), 900} <= set(ids) and len(ids) == len(set(ids)) < 200
