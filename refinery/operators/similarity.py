"""Find all pairs of rows within edit distance 1, without an all-pairs comparison in each block.

Two strings are within one edit only if deleting at most one character from each makes them equal, so
rows are joined on their deletion variants. Inputs are distinct, so the number of strings that share
a variant is bounded by the alphabet size and string length, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, left, length, lit, sequence, struct, xxhash64

from refinery.operators.joins import (
    lookup,
    materialize_for_size_estimate,
    sparse_lookup,
)
from refinery.session import materialize


def within_one_edit(a: str, b: str, swaps: bool = False) -> str:
    """Return a SQL predicate for edit distance <= 1. With `swaps`, an adjacent transposition counts as one edit."""
    condition = f"levenshtein({a}, {b}) <= 1"
    transposed = f"concat(left({a}, place - 1), reverse(substring({a}, place, 2)), substring({a}, place + 2))"
    return (
        f"({condition} OR exists(sequence(1, length({a})), place -> {transposed} = {b}))"
        if swaps
        else condition
    )


def filter_shared_blocks(df: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Keep rows that share their blocking key with another row, since only these can form pairs.

    Only key hashes are counted, so singleton rows are never shuffled. Hash collisions may keep extra rows.
    """
    return _build_shared_block_filter(df, block_cols)("left_semi")


def split_by_shared_block(
    df: DataFrame, block_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows kept by `filter_shared_blocks` and the remaining rows."""
    return tuple(
        map(_build_shared_block_filter(df, block_cols), ("left_semi", "left_anti"))
    )


def _build_shared_block_filter(
    df: DataFrame, block_cols: Sequence[str]
) -> Callable[[str], DataFrame]:
    hashed = df.withColumn("_company", xxhash64(*block_cols))
    shared_hashes = materialize_for_size_estimate(
        hashed.groupBy("_company").count().filter("count > 1").select("_company")
    )
    return lambda how: sparse_lookup(hashed, shared_hashes, ["_company"], how).drop(
        "_company"
    )


def find_similar_pairs(
    df: DataFrame,
    block_cols: Sequence[str],
    fuzzy_cols: Sequence[str],
    swaps: bool = False,
) -> DataFrame:
    """Return row pairs (structs `a`, `b`) that match on `block_cols` and are within one edit in each of `fuzzy_cols`.

    `df` must be distinct and non-null in those columns. Each pair of different rows is returned once.
    List the highest-cardinality fuzzy column first: rows with no candidate match on it are not exploded further.
    `swaps` is as in `within_one_edit`; transposed strings also share a deletion variant.
    """
    signatures = df.select(
        struct("*").alias("row"), xxhash64(*block_cols).alias("signature")
    )
    for column in fuzzy_cols[:-1]:
        signatures = materialize(
            filter_shared_blocks(
                _explode_deletion_signatures(signatures, column), ["signature"]
            )
        )
    signatures = _explode_deletion_signatures(signatures, fuzzy_cols[-1])

    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might otherwise broadcast this side.
    right = signatures.withColumnRenamed("row", "b").hint("merge")
    candidates = signatures.withColumnRenamed("row", "a").join(right, "signature")
    # Verify every candidate: hashes can collide, and strings two edits apart can share a deletion variant.
    conditions = [f"a.{name} = b.{name}" for name in block_cols]
    conditions += [
        within_one_edit(f"a.{name}", f"b.{name}", swaps) for name in fuzzy_cols
    ]
    return (
        candidates.filter(" AND ".join(["a < b", *conditions]))
        .select("a", "b")
        .distinct()
    )


def find_prefix_pairs(
    df: DataFrame, block_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return row pairs (structs `a`, `b`) that match on `block_cols` where `a`'s `text_col` is a proper prefix of `b`'s.

    `df` must be distinct and non-null in those columns, so a row has at most one match per prefix length.
    """
    df = materialize(filter_shared_blocks(df, block_cols))
    full_strings = df.select(
        struct("*").alias("a"), struct(*block_cols, text_col).alias("spelling")
    )
    non_empty = df.filter(length(text_col) > 0).select(struct("*").alias("b"), "*")
    exploded = non_empty.withColumn(
        "cut", explode(sequence(lit(0), length(text_col) - 1))
    )
    prefixes = exploded.select(
        "b",
        struct(*block_cols, left(text_col, "cut").alias(text_col)).alias("spelling"),
    )
    return lookup(prefixes, full_strings, ["spelling"], "inner").select("a", "b")


def _explode_deletion_signatures(signatures: DataFrame, column: str) -> DataFrame:
    """Emit a row for the original string and each single-character deletion, hashing the variant into the signature."""
    text = f"row.{column}"
    # Position 0 deletes nothing. Within a run of equal characters all deletions are the same.
    is_distinct = (
        f"cut < 2 OR substring({text}, cut, 1) != substring({text}, cut - 1, 1)"
    )
    variant = f"concat(left({text}, cut - 1), substring({text}, cut + 1))"
    exploded = signatures.withColumn(
        "cut", explode(sequence(lit(0), length(text)))
    ).filter(is_distinct)
    return exploded.selectExpr("row", f"xxhash64(signature, {variant}) AS signature")
