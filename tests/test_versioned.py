"""Test versioned tables against an in-memory list of expected rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from refinery.model import Table
from refinery.session import create_local_df
from refinery.sources import versioned
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    make_table_df,
    get_physical_plan,
    get_shuffle_write_bytes,
)

STOCK = Table("silver", "stock", "item string, units bigint", key=("item",))


@pytest.fixture
def table(warehouse):
    return warehouse.versioned(STOCK)


def test_upsert_replaces_all_rows_per_key_and_preserves_existing_files(spark, table):
    table.overwrite(
        make_table_df(
            spark, STOCK, [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("d", 5), (None, 6)]
        ),
        0,
    )
    base_files = list_parquet_files(table.path)
    updates_df = make_table_df(spark, STOCK, [("a", 7), (None, 8), ("d", 9)])
    table.upsert(
        updates_df,
        1,
        replaces=col("units") < 9,
        deletes=create_local_df(spark, [("b",)], "item string"),
    )

    assert_same_rows(table.read(), [("a", 7), ("c", 4), ("d", 5), ("d", 9), (None, 8)])
    assert_same_rows(table.added_by(1), updates_df)
    assert base_files < list_parquet_files(table.path)


def test_append_is_idempotent_and_rejects_out_of_order_versions(spark, table):
    table.append(make_table_df(spark, STOCK, [("a", 1)]), 5)
    table.append(make_table_df(spark, STOCK, [("a", 2)]), 7)
    table.append(make_table_df(spark, STOCK, [("a", 3)]), 5)
    with pytest.raises(ValueError, match="cannot take version 6"):
        table.append(make_table_df(spark, STOCK, [("a", 4)]), 6)
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.overwrite(make_table_df(spark, STOCK, [("a", 1)]), 0)
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "'a' AS item", "if(id < 3, id, raise_error('lost')) AS units"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, 1)
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(make_table_df(spark, STOCK, [("a", 2)]), 1)
    assert_same_rows(table.read(), [("a", 2)])


def test_compacted_table_reads_without_joins_and_preserves_version(
    spark, warehouse, table
):
    table.overwrite(make_table_df(spark, STOCK, [("a", 1), ("b", 2)]), 0)
    table.upsert(make_table_df(spark, STOCK, [("a", 3)]), 1)
    table.compact()
    table.compact()
    assert "Join" not in get_physical_plan(warehouse.read(STOCK))

    reopened = warehouse.versioned(STOCK)
    reopened.upsert(make_table_df(spark, STOCK, [("a", 4)]), 1)
    reopened.upsert(make_table_df(spark, STOCK, [("b", 5)]), 2)
    assert_same_rows(warehouse.read(STOCK), [("a", 3), ("b", 5)])


@pytest.mark.parametrize(("change_share", "keeps_base"), [(1000, True), (0, False)])
def test_compaction_limits_directory_count_and_preserves_rows(
    spark, table, monkeypatch, change_share, keeps_base
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 3)
    monkeypatch.setattr(versioned, "MAX_CHANGE_SHARE", change_share)
    rng = random.Random(1)
    expected = [(item, 0) for item in "abcdefgh"]
    table.overwrite(make_table_df(spark, STOCK, expected), 0)
    [base_path] = table.live_paths()

    for version in range(1, 8):
        updates, deleted_key = [
            (item, version) for item in rng.choices("abcdefgh", k=2)
        ], rng.choice("abcdefgh")
        table.upsert(
            make_table_df(spark, STOCK, updates),
            version,
            deletes=create_local_df(spark, [(deleted_key,)], "item string"),
        )
        expected = [
            row for row in expected if row[0] not in {deleted_key, *dict(updates)}
        ] + updates
    assert_same_rows(table.read(), expected)
    assert len(table.live_paths()) <= 4
    assert (base_path in table.live_paths()) == keeps_base


def test_upsert_rewrites_only_affected_files_without_shuffling_base(
    spark, table, monkeypatch, no_broadcast
):
    monkeypatch.setattr(versioned, "MAX_PENDING_KEYS", 2)
    table.overwrite(
        spark.range(0, 40_000, 1, 4).selectExpr(
            "md5(string(id)) AS item", "id AS units"
        ),
        0,
    )
    base_files = set(table.read().inputFiles())
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    for version, ids_df in enumerate([spark.range(0, 2), spark.range(1, 4)], start=1):
        table.upsert(
            ids_df.selectExpr("md5(string(id)) AS item", f"-{version}L AS units"),
            version,
        )
        assert table.read().agg(count("item"), F.min("units")).first() == (
            40_000,
            -version,
        )
    assert 0 < get_shuffle_write_bytes(spark) - shuffle_bytes_before < 50_000

    assert (
        "Join" not in get_physical_plan(table.read())
        and len(base_files & set(table.read().inputFiles())) == 3
    )
    assert_same_rows(
        table.read().filter("units < 5").select("units"),
        [(-1,), (-2,), (-2,), (-2,), (4,)],
    )
    assert table.added_by(2).count() == table.keys_replaced_by(2).count() == 3


def test_scattered_upserts_merge_on_read_until_change_size_triggers_compaction(
    spark, table, monkeypatch
):
    def make_stock_df(step: int, units: int):
        return spark.range(0, 40_000, step, 4).selectExpr(
            "md5(string(nullif(id, 0))) AS item", f"{units}L AS units"
        )

    def count_by_units(df) -> dict:
        return dict(df.groupBy("units").count().collect())

    monkeypatch.setattr(versioned, "MAX_PENDING_KEYS", 2)
    table.overwrite(make_stock_df(1, 0), 0)
    base_files = set(table.read().inputFiles())
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    table.upsert(make_stock_df(1000, 1), 1)
    table.upsert(make_stock_df(2000, 2), 2)
    assert count_by_units(table.read()) == {0: 39_960, 1: 20, 2: 20}
    assert (
        base_files < set(table.read().inputFiles())
        and get_shuffle_write_bytes(spark) - shuffle_bytes_before < 100_000
    )
    assert count_by_units(table.read_chosen(lambda df: df.filter("item IS NULL"))) == {
        2: 1
    }

    table.upsert(make_stock_df(2, 3), 3)
    assert count_by_units(table.read()) == {0: 20_000, 3: 20_000}
    assert "Join" not in get_physical_plan(table.read())
