"""Near-duplicate detection with SimHash and covering LSH, which finds every pair within the Hamming radius.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Pagh, "Locality-sensitive
Hashing without False Negatives" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, cycle, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from refinery.llm.batches import (
    annotate,
    map_batches,
    sanitize_text,
    unique_column_name,
)
from refinery.operators.components import connected_components
from refinery.operators.joins import lookup, sparse_lookup
from refinery.session import materialize, union_all

BITS = 64
SEED = 42
MAX_RADIUS = 7
MAX_BUCKET_SIZE = 2**15
EDGES_PER_BATCH = 2**17

_BUCKET_COLUMNS = ["mask", "masked"]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash, the strict bitwise majority of its word shingle hashes, as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words forms
    a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return masks that all include `fixed_bits`, such that any `radius` other bits are excluded by at least one mask.

    Each free bit is assigned a non-zero binary vector of length `radius + 1`, and mask v includes the bits whose
    vector has an odd dot product with v. For any `radius` vectors, some v is orthogonal to all of them. Each mask
    includes about half of the free bits.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(BITS) if not fixed_bits >> bit & 1]
    assignments = list(zip(free_bits, cycle(sorted(vectors, key=int.bit_count))))
    masks = {
        sum(1 << bit for bit, vector in assignments if (vector & v).bit_count() % 2)
        for v in vectors
    }
    return sorted(
        fixed_bits | (mask - 2**BITS if mask >> (BITS - 1) else mask) for mask in masks
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    radius: int = 4,
    bucket_limit: int = MAX_BUCKET_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row of `docs`.

    Documents are linked if their fingerprints differ in at most `radius` bits. `component_id` is the smallest id in
    the document's connected component. Texts are read once, in full, and never shuffled.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved.
    Rows with a null id also form links; their `component_id` is null only if every id in the component is null.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    groups = _with_groups(fingerprints, radius, bucket_limit)
    return groups.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    radius: int = 4,
    bucket_limit: int = MAX_BUCKET_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest id in each group from `near_duplicate_groups`.

    Null ids sort last, and ties on id are broken by text hash. Among rows with the same id and text, an arbitrary
    one is kept.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    keys = id_key, hash_key = unique_column_name(docs, "id"), unique_column_name(
        docs, "text_hash"
    )
    is_canonical = expr(
        "doc_id <=> first.doc_id AND text_hash = first.text_hash"
    ).alias("is_first")
    # The joins only need the keys of non-canonical rows and of canonical rows that have exact duplicates.
    duplicates = materialize(
        _with_groups(fingerprints, radius, bucket_limit)
        .groupBy(
            col("doc_id").alias(id_key), col("text_hash").alias(hash_key), is_canonical
        )
        .count()
        .filter("NOT is_first OR count > 1")
    )
    keyed = docs.withColumns(
        {id_key: col(id_col).cast("long"), hash_key: xxhash64(sanitize_text(text_col))}
    )
    deduped = sparse_lookup(
        keyed, duplicates.select(*keys), keys, "left_anti", nulls_match=True
    )
    exact_dup_keys = duplicates.filter("is_first").select(*keys)
    if not exact_dup_keys.isEmpty():
        deduped = deduped.union(
            sparse_lookup(keyed, exact_dup_keys, keys, nulls_match=True).dropDuplicates(
                list(keys)
            )
        )
    return deduped.drop(*keys)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return (`high`, `low`) edges giving distinct fingerprints the same connectivity as all pairs within `radius`.

    Fingerprints that match under a mask share a bucket, and a task computes a spanning forest of each bucket. Buckets
    larger than `bucket_limit` are split again with covering masks over their free bits, never truncated. Each round
    halves the free bits, and f free bits allow at most 2**f distinct fingerprints, so few rounds are needed.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_limit < 2 ** (radius + 1):
        raise ValueError(
            f"radius must be 0 to {MAX_RADIUS}, and bucket_limit at least 2 ** (radius + 1)"
        )
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks = [0]
    buckets = []
    while masks:
        entries = _expand_to_buckets(pending, masks, radius)
        oversized = materialize(
            entries.groupBy(*_BUCKET_COLUMNS)
            .count()
            .filter(col("count") > bucket_limit)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            pending = materialize(
                lookup(entries, oversized, _BUCKET_COLUMNS, "left_semi")
            )
            entries = lookup(entries, oversized, _BUCKET_COLUMNS, "left_anti")
        members = (
            entries.repartition(*_BUCKET_COLUMNS)
            .groupBy(*_BUCKET_COLUMNS)
            .agg(collect_list("fingerprint").alias("members"))
        )
        buckets.append(members.filter(size("members") > 1).select("members"))

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            members, offsets = (
                batch["members"].values.to_numpy(),
                batch["members"].offsets.to_pylist(),
            )
            edges = (
                edge
                for start, end in pairwise(offsets)
                for edge in _spanning_forest(members[start:end], radius)
            )
            for edge_batch in batched(edges, EDGES_PER_BATCH):
                yield list(zip(*set(edge_batch)))

    return map_batches(union_all(buckets), "high long, low long", generate_edges)


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(texts: pa.Array) -> list:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    fingerprints = annotate(
        texts, col("text").cast("binary"), "fingerprint long", lambda: fingerprint_batch
    )
    return materialize(
        fingerprints.select(
            "doc_id", xxhash64("text").alias("text_hash"), "fingerprint"
        )
    )


def _with_groups(fingerprints: DataFrame, radius: int, bucket_limit: int) -> DataFrame:
    """Add `first`, the id and text hash of the group's canonical document. Only distinct fingerprints are linked."""
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(link_fingerprints(distinct, radius, bucket_limit))
    with_roots = lookup(
        distinct, roots.withColumnRenamed("high", "fingerprint"), ["fingerprint"]
    )
    with_roots = materialize(
        with_roots.select(
            "fingerprint", "first", coalesce("low", "fingerprint").alias("root")
        )
    )
    canonical = lookup(
        with_roots.drop("first"),
        with_roots.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    return lookup(fingerprints, canonical.drop("root"), ["fingerprint"])


def _expand_to_buckets(
    fingerprints: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Explode each fingerprint into one row per refinement of its current mask, which must be in `masks`."""
    literals_by_mask = {
        mask: ", ".join(f"{refined}L" for refined in covering_masks(radius, mask))
        for mask in masks
    }
    refinements = (
        f"{mask}L, array({literals})" for mask, literals in literals_by_mask.items()
    )
    entries = fingerprints.selectExpr(
        "fingerprint", f"explode(map({', '.join(refinements)})[mask]) AS mask"
    )
    return entries.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))


def _spanning_forest(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Yield an edge from each non-root member to the smallest fingerprint in its component within the bucket."""
    unvisited = np.sort(members)
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            within_radius = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64)) <= radius
            )
            if neighbours := unvisited[within_radius].tolist():
                yield from zip(neighbours, repeat(root))
                frontier += neighbours
                unvisited = unvisited[~within_radius]
