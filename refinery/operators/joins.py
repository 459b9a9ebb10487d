"""Joins from a large, possibly skewed table to a table with few rows per key."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    equal_null,
    expr,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from refinery.session import estimated_bytes, create_local_df, materialize, union_all

NUM_HASH_BUCKETS = 65536
MAX_SALTS = 4096

# A Bloom filter has one 64-bit word per two keys, up to this many words. Each key sets `BLOOM_BITS` bits in one word.
MAX_SIEVE_WORDS = 2**22
BLOOM_BITS = 4
# Above this many keys, the Bloom filter saturates and most rows would pass.
MAX_BLOOM_KEYS = 32 * MAX_SIEVE_WORDS


def hash_bucket(*keys: Column | str) -> Column:
    """Hash keys into a fixed number of buckets, so that a table with one row per bucket stays small."""
    return pmod(xxhash64(*keys), lit(NUM_HASH_BUCKETS))


class SkewProfile:
    """Hot key statistics of a table, for one or more sets of key columns.

    The statistics are computed lazily, in a single pass over those columns.
    """

    def __init__(self, df: DataFrame, *key_sets: Sequence[str]):
        self._rows = df
        self._key_sets = key_sets

    def within(self, join_keys: Sequence[str]) -> tuple[Sequence[str], DataFrame]:
        """Return the first profiled key set contained in `join_keys`, and its hot buckets with their salt counts.

        A bucket is hot if it holds more than 1 / `MAX_SALTS` of the rows.
        """
        index, keys = next(
            (index, keys)
            for index, keys in enumerate(self._key_sets)
            if {*keys} <= {*join_keys}
        )
        counts = {
            row["slot"]: row["count"] for row in self._loads if row["key_set"] == index
        }
        rows_per_salt = max(sum(counts.values()) / MAX_SALTS, 1)
        hot_buckets = [
            (bucket, math.ceil(n / rows_per_salt))
            for bucket, n in counts.items()
            if n > rows_per_salt
        ]
        return keys, create_local_df(
            self._rows.sparkSession, hot_buckets, "slot bigint, pieces bigint"
        )

    @property
    def n_rows(self) -> int:
        return sum(row["count"] for row in self._loads if row["key_set"] == 0)

    def with_pieces(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, Column]:
        """Return `df` with helper columns, and its salt count column, which is null unless the key is hot."""
        joined, n_salts_col = _with_salt_counts(df, *self.within(keys))
        return joined, col(n_salts_col)

    @cached_property
    def _loads(self) -> list[dict]:
        buckets = posexplode(
            array(*(hash_bucket(*keys) for keys in self._key_sets))
        ).alias("key_set", "slot")
        return (
            self._rows.select(buckets)
            .groupBy("key_set", "slot")
            .count()
            .toArrow()
            .to_pylist()
        )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    nulls_match: bool = False,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join `facts` to `dimension` on the shared columns `keys`; `how` is left, inner, left_semi or left_anti.

    A dimension within the session's broadcast threshold is broadcast. Otherwise a salted shuffle join
    spreads each hot key across many tasks and replicates its dimension rows to each.

    If `facts` is expensive to compute, pass the `skew` profile of a cheaper table with the same keys.
    The profile only affects load balancing, never the result.
    """
    dimension = materialize_for_size_estimate(dimension)
    can_broadcast = fits_broadcast(dimension)
    types = dict(facts.dtypes)
    dim_keys = [_unique_column_name(f"_their_{key}", facts) for key in keys]
    salt_col = _unique_column_name("_salt", facts)
    dim_salt_col = _unique_column_name("_their_salt", facts)
    dimension = dimension.withColumns(
        {dim_key: col(key).cast(types[key]) for key, dim_key in zip(keys, dim_keys)}
    ).drop(*keys)
    equal = equal_null if nulls_match else operator.eq
    join_conditions = [
        equal(col(key), col(dim_key)) for key, dim_key in zip(keys, dim_keys)
    ]
    if condition is not None:
        join_conditions.append(condition)

    if can_broadcast:
        dimension = broadcast(dimension)
    else:
        skew_keys, hot_buckets = (skew or SkewProfile(facts, keys)).within(keys)
        dim_skew_keys = [dim_keys[keys.index(key)] for key in skew_keys]
        facts = _salt_facts(facts, skew_keys, hot_buckets, salt_col)
        dimension = _explode_salts(dimension, dim_skew_keys, hot_buckets, dim_salt_col)
        join_conditions.append(col(salt_col) == col(dim_salt_col))
    joined = facts.join(dimension, reduce(operator.and_, join_conditions), how)
    return joined.drop(*dim_keys, salt_col, dim_salt_col)


def sparse_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left_semi",
    *,
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a left, left_semi or left_anti `lookup`, optimized for when few rows of `df` have a key in `lookup_df`.

    If `lookup_df` is too large to broadcast, a bounded-size Bloom filter of its keys is broadcast instead.
    Only the rows that pass the filter are shuffled for the exact join; all others skip the shuffle.
    """
    lookup_df = materialize_for_size_estimate(lookup_df)
    join = partial(
        lookup, keys=keys, how=how, condition=condition, nulls_match=nulls_match
    )
    if fits_broadcast(lookup_df):
        return join(df, lookup_df)

    types = dict(df.dtypes)
    lookup_df = materialize(
        lookup_df.withColumns({key: col(key).cast(types[key]) for key in keys})
    )
    n_keys = lookup_df.count()
    if n_keys > MAX_BLOOM_KEYS:
        return join(df, lookup_df)

    candidates, unmatched = split_by_bloom_filter(df, lookup_df, keys, n_keys)
    joined = join(materialize(candidates), lookup_df)
    return union_all([joined, unmatched]) if how in ("left", "left_anti") else joined


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches against the roughly `n_keys` keys of `lookup_df`."""
    annotated, might_match = _with_bloom_filter(df, lookup_df, keys, n_keys)
    return tuple(
        annotated.filter(cond).select(_quoted_columns(df))
        for cond in (might_match, ~might_match)
    )


def bloom_filter_by_any(df: DataFrame, lookup_dfs: Sequence[DataFrame]) -> DataFrame:
    """Keep rows that match any of the single-column `lookup_dfs`, in one scan. May include false positives."""
    annotated, might_match_any = df, lit(False)
    for lookup_df in lookup_dfs:
        [key] = lookup_df.columns
        annotated, might_match = _with_bloom_filter(
            annotated, lookup_df, [key], lookup_df.count()
        )
        might_match_any |= col(key).isNotNull() & might_match
    return annotated.filter(might_match_any).select(_quoted_columns(df))


def _with_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], n_keys: int
) -> tuple[DataFrame, Column]:
    """Return `df` with Bloom filter helper columns, and a predicate on them that holds for every key in `lookup_df`."""
    hash_col, word_col, bits_col = (
        _unique_column_name(name, df) for name in ("_hash", "_word", "_bits")
    )
    # Hash each key once: each bit position in the word uses six hash bits, and the remaining bits select the word.
    word = shiftrightunsigned(hash_col, 6 * BLOOM_BITS) % min(
        n_keys // 2 + 1, MAX_SIEVE_WORDS
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {6 * n}) & 63))"
            for n in range(BLOOM_BITS)
        )
    )
    types = dict(df.dtypes)
    hashes = lookup_df.select(
        xxhash64(*(col(key).cast(types[key]) for key in keys)).alias(hash_col)
    )
    bloom = hashes.groupBy(word.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    annotated = df.withColumn(hash_col, xxhash64(*keys)).join(
        broadcast(bloom), word == col(word_col), "left"
    )
    return annotated, zeroifnull(bits_col).bitwiseAND(mask) == mask


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize `df` if its actual size is needed to decide whether it can be broadcast.

    Spark's estimates ignore filters and multiply across joins, so a small result often looks large.
    A simple projection of a stored table has a reliable estimate and is never materialized.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    is_projection = plan.children().isEmpty()
    return (
        df
        if is_projection or fits_broadcast(df) or get_broadcast_threshold(df) <= 0
        else materialize(df)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for `df` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= get_broadcast_threshold(df)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes, which is non-positive if broadcast joins are disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _unique_column_name(name: str, df: DataFrame) -> str:
    return (
        _unique_column_name(f"{name}_", df)
        if name in map(str.lower, df.columns)
        else name
    )


def _quoted_columns(df: DataFrame) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in df.columns]


def _salt_facts(
    facts: DataFrame, keys: Sequence[str], hot_buckets: DataFrame, salt_col: str
) -> DataFrame:
    columns = _quoted_columns(facts)
    hashable = [
        column
        for column, (_, dtype) in zip(columns, facts.dtypes)
        if "map<" not in dtype
    ]
    joined, n_salts_col = _with_salt_counts(facts, keys, hot_buckets)
    # The partition ID spreads out duplicate rows and, unlike a random salt, is stable across task retries.
    salt = pmod(xxhash64(spark_partition_id(), *hashable), n_salts_col)
    return joined.select(*columns, zeroifnull(salt).alias(salt_col))


def _explode_salts(
    dimension: DataFrame, keys: Sequence[str], hot_buckets: DataFrame, salt_col: str
) -> DataFrame:
    joined, n_salts_col = _with_salt_counts(dimension, keys, hot_buckets)
    salts = expr(f"explode(sequence(0L, coalesce({n_salts_col} - 1, 0)))")
    return joined.select(*_quoted_columns(dimension), salts.alias(salt_col))


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_buckets: DataFrame
) -> tuple[DataFrame, str]:
    """Join salt counts onto `df`. Fewer than `MAX_SALTS` buckets can be hot, so they are always safe to broadcast."""
    bucket = _unique_column_name("_slot", df)
    n_salts = _unique_column_name("_pieces", df)
    return (
        df.join(
            broadcast(hot_buckets.toDF(bucket, n_salts)),
            hash_bucket(*keys) == col(bucket),
            "left",
        ),
        n_salts,
    )
