from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from refinery.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from refinery.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_components,
    create_documents_df,
    near_pairs,
    reference_fingerprint,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    words = generate_text(1, 400).split()
    near_duplicates = []
    for step in range(30):
        words[13 * step] = "changed"
        near_duplicates.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e",
        *near_duplicates,
        *[generate_text(2, 50)] * 20,
        generate_text(3, 5000),
    ]
    return [
        *enumerate(texts[::-1]),
        (100, "twice"),
        (100, "twice"),
        (None, "one"),
        (None, "all alone"),
    ]


@pytest.mark.parametrize("fixed", [0, covering_masks(4)[0]])
def test_every_four_bit_difference_is_disjoint_from_at_least_one_mask(fixed):
    free_bits = np.array(
        [1 << bit for bit in range(64) if not fixed >> bit & 1], np.uint64
    )
    differences = free_bits[np.array(list(combinations(range(len(free_bits)), 4)))].sum(
        axis=1
    )
    masks = np.array(covering_masks(4, fixed)).view(np.uint64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert (64 - np.bitwise_count(masks)).max() <= len(free_bits) // 2 + 1


def test_groups_match_brute_force_pairwise_comparison(spark, rows, no_broadcast):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in fingerprints}
    groups = reference_components(
        distinct_fingerprints, near_pairs(distinct_fingerprints, 4)
    )
    assert max(map(len, groups.values())) > 5
    expected = [
        (
            doc_id,
            fp,
            min(
                {
                    other_id
                    for other_id, other_fp in fingerprints
                    if other_fp in groups[fp]
                }
                - {None},
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]
    actual = near_duplicate_groups(
        with_conflicting_columns(
            create_documents_df(spark, rows), "fingerprint", "first", "mask"
        )
    ).collect()
    assert_same_rows(
        [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual], expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(0)
    fingerprints = {
        -1 ^ sum(1 << bit for bit in rng.sample(range(40), rng.randint(2, 4)))
        for _ in range(250)
    }
    edges_df = link_fingerprints(
        create_local_df(spark, zip(fingerprints), "fingerprint long"),
        radius=2,
        bucket_limit=8,
    )
    assert "Union" in edges_df._jdf.queryExecution().optimizedPlan().toString()
    assert reference_components(
        fingerprints, edges_df.collect()
    ) == reference_components(fingerprints, near_pairs(fingerprints, 2))


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (3, "a B"),
        (1, "A  b"),
        (None, "a b"),
        (5, None),
        (6, ""),
        (7, "twice"),
        (7, "twice"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "_id", "_copies", "fingerprint", "_slot"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "A  b"), (5, None), (7, "twice"), (None, "alone")],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
