"""A blocked Bloom filter, built by a Spark aggregation.

A key sets one bit in each of the eight words of a single 64-byte block, so a probe reads one cache line.
See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from refinery.llm.batches import sizes_to_offsets

BLOCK_WORDS = 8
BLOCK_BYTES = 8 * BLOCK_WORDS
# Indexing a bit in a 64-bit word uses six bits of the key's hash.
BIT_INDEX_BITS = 6
BIT_INDEX_MASK = 2**BIT_INDEX_BITS - 1


class BlockedBloomFilter:
    """A Bloom filter over the strings in column `key`, capped at `max_bytes` so it is always safe to broadcast.

    Exceeding the filter's capacity only increases the false positive rate.
    """

    def __init__(
        self, keys: DataFrame, bits_per_key: float = 16, max_bytes: int = 64 * 2**20
    ):
        target_blocks = math.ceil(keys.count() * bits_per_key / (8 * BLOCK_BYTES))
        self.n_blocks = max(min(target_blocks, max_bytes // BLOCK_BYTES), 1)
        word_aggs = [
            expr(
                f"bit_or(shiftleft(1L, int(shiftright(places, {word * BIT_INDEX_BITS}) & {BIT_INDEX_MASK})))"
            )
            for word in range(BLOCK_WORDS)
        ]
        probes = keys.select(self._probe(col("key")).alias("probe")).select("probe.*")
        block_indices, *word_columns = (
            probes.groupBy("block").agg(*word_aggs).toArrow().columns
        )
        blocks = np.zeros((self.n_blocks, BLOCK_WORDS), np.int64)
        blocks[block_indices.to_numpy()] = np.column_stack(
            [word.to_numpy() for word in word_columns]
        )
        self._blocks = keys.sparkSession.sparkContext.broadcast(blocks)

    def might_contain(self, keys: Column) -> Column:
        """Return a membership flag for each key in an array. False means the key is definitely not in the filter."""
        blocks = self._blocks

        @arrow_udf("array<boolean>")
        def all_bits_set(probe_lists: pa.Array) -> pa.Array:
            block_indices, bit_hashes = (
                field.to_numpy() for field in probe_lists.flatten().flatten()
            )
            bit_indices = (
                bit_hashes[:, None] >> BIT_INDEX_BITS * np.arange(BLOCK_WORDS)
                & BIT_INDEX_MASK
            )
            flags = (blocks.value[block_indices] >> bit_indices & 1).all(axis=1)
            return pa.ListArray.from_arrays(
                sizes_to_offsets(probe_lists.value_lengths().to_numpy()).astype(
                    np.int32
                ),
                flags,
            )

        # Mark as nondeterministic so the optimizer does not inline the UDF and its inputs into a later filter.
        return all_bits_set.asNondeterministic()(
            transform(keys, lambda key: self._probe(key))
        )

    def _probe(self, key: Column) -> Column:
        block = pmod(xxhash64(key), lit(self.n_blocks))
        return struct(
            block.alias("block"), xxhash64(lit("places"), key).alias("places")
        )
