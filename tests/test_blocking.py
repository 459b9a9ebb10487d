"""Tests that blocking prunes rows with no possible match before generating candidate pairs."""

from __future__ import annotations

from pyspark.sql.functions import expr

from refinery.identity import matching
from refinery.operators.similarity import find_prefix_pairs
from tests.support import assert_same_rows, get_shuffle_write_bytes


def test_prefix_expansion_skips_singleton_blocks(spark, no_broadcast):
    df = spark.range(5000).selectExpr(
        "greatest(id, 1) AS block",
        "left(sha2(string(greatest(id, 1)), 256), if(id = 0, 9, 64)) AS text",
        "id",
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert_same_rows(
        find_prefix_pairs(df, ["block"], "text").select("a.id", "b.id"), [(0, 1)]
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 500_000


def test_assign_blocks_drops_singleton_blocks(spark):
    entries = [
        expr(f"struct({block} AS block, id)")
        for block in ("greatest(id, 1)", "nullif(-id, 0)")
    ]
    assert_same_rows(
        matching._assign_blocks(spark.range(100), entries), [(1, 0), (1, 1)]
    )
