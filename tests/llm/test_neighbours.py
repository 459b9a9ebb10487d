from __future__ import annotations

import heapq
import math
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from refinery.llm import neighbours
from refinery.llm.neighbours import ForestIndex, build_index
from refinery.llm.projection_forest import Forest, ForestSettings, _grow_tree
from refinery.session import create_local_df
from tests.llm.support import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"
SETTINGS = ForestSettings(n_trees=8, leaf_size=16, n_neighbours=10)


def brute_force_knn(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [
        vec_id
        for vec_id in np.lexsort((np.arange(len(vectors)), -scores)).tolist()
        if vec_id != query_id
    ][:k]


def generate_vectors(kind: str, size: int = 3000) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(size, 16))
    if kind == "clusters":
        vectors += 6 * rng.normal(size=(60, 16))[np.arange(size) % 60]
    if kind == "copies":
        vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors * rng.uniform(0.2, 3, (size, 1)) if kind == "any length" else vectors


@pytest.mark.parametrize("kind", ["sphere", "clusters", "copies", "any length"])
def test_forest_meets_target_recall_without_scanning_all_leaves(kind):
    vectors = generate_vectors(kind)
    forest = Forest.grow(np.arange(len(vectors)), vectors, SETTINGS)
    query_ids = range(0, len(vectors), 20)
    hits = [
        len(
            set(forest.nearest(vectors[n], n, 10)[0])
            & set(brute_force_knn(vectors, n, 10))
        )
        for n in query_ids
    ]
    assert sum(hits) >= 0.9 * 10 * len(query_ids)
    assert (
        forest.leaves_to_open
        < (0.02 if kind == "clusters" else 0.25) * forest.thresholds.size
    )


def test_search_continues_until_it_has_enough_candidates():
    vectors = generate_vectors("clusters", 600)
    ids, _ = Forest.grow(np.arange(600), vectors, SETTINGS).nearest(vectors[0], 0, 1000)
    assert ids.tolist() == brute_force_knn(vectors, 0, 1000)


@pytest.mark.parametrize(
    "decimals", [0, 15], ids=["many equal projections", "distinct projections"]
)
def test_grow_tree_uses_stable_sort_per_node(monkeypatch, decimals):
    projections = np.random.default_rng(0).normal(size=(5, 1001)).round(decimals)
    expected = list(range(1001))
    for level, level_projections in enumerate(projections):
        for start, end in pairwise(
            1001 * node >> level for node in range(2**level + 1)
        ):
            expected[start:end] = sorted(
                expected[start:end], key=level_projections.item
            )
    monkeypatch.setattr(
        np, "lexsort", lambda _: pytest.fail("a whole level was sorted at once")
    )
    assert _grow_tree(projections)[1].tolist() == expected


def leaves_by_heap(forest: Forest, query: np.ndarray) -> list[int]:
    projections = forest.directions[:, :, :-1] @ query
    queue = [(0.0, tree, 1) for tree in range(len(projections))]
    leaves = []
    while queue:
        cost, tree, node = heapq.heappop(queue)
        for projection in projections[tree, node.bit_length() - 1 :]:
            margin = float(projection - forest.thresholds[tree, node])
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
        leaves.append((tree - 1) * forest.thresholds.shape[1] + node)
    return leaves


@pytest.mark.parametrize(
    "decimals", [1, 15], ids=["many equal costs", "distinct costs"]
)
def test_leaf_traversal_order_matches_priority_queue(decimals):
    base = Forest.grow(np.arange(3000), generate_vectors("sphere"), SETTINGS)
    forest = replace(
        base,
        directions=base.directions.round(decimals),
        thresholds=base.thresholds.round(decimals),
    )
    for query in np.eye(16):
        assert list(forest._leaves(query)) == leaves_by_heap(forest, query)


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize(("count", "exact"), [(10, False), (10, True), (400, False)])
@pytest.mark.parametrize(
    ("kind", "dtype", "scale", "offset"),
    [
        ("copies", np.float32, 1, 0),
        ("clusters", np.float64, 1, 0),
        ("sphere", np.float32, 1e-6, 1),
        ("sphere", np.float64, 1e-15, 1),
        ("any length", np.float32, 1e-22, 0),
        ("any length", np.float32, 2e19, 0),
        ("any length", np.float64, 1e-162, 0),
        ("any length", np.float64, 1e154, 0),
    ],
)
def test_batch_search_matches_single_queries_despite_rounding_errors(
    kind, dtype, scale, offset, count, exact
):
    vectors = (generate_vectors(kind, 600) * scale + offset).astype(dtype)
    ids = np.arange(600)
    forest = Forest.grow(ids, vectors, SETTINGS)
    queries = vectors[:40].astype(np.float64)
    expected = [
        forest.nearest(query, query_id, count, exact)
        for query_id, query in enumerate(queries)
    ]
    np.testing.assert_array_equal(
        list(forest.nearest_to_each(queries, ids[:40], count, exact)), expected
    )


def test_only_top_candidates_are_reranked(monkeypatch):
    vectors = generate_vectors("sphere")
    ids = np.arange(3000)
    rerank = Forest._rerank
    candidate_counts = []

    def rerank_spy(forest: Forest, candidates: np.ndarray, *args):
        candidate_counts.append(len(candidates))
        return rerank(forest, candidates, *args)

    monkeypatch.setattr(Forest, "_rerank", rerank_spy)
    list(
        Forest.grow(ids, vectors, SETTINGS).nearest_to_each(
            vectors[:100], ids[:100], 10
        )
    )
    assert len(candidate_counts) == 100 and max(candidate_counts) < 20


def test_search_merges_shards_and_blocks_into_one_ranking_with_exact_scores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARDS_PER_TASK", 2)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 100)
    vectors = generate_vectors("copies")
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    build_index(vectors_df, str(tmp_path), SETTINGS, shard_rows=1000)
    assert sum(
        row.n_rows for row in spark.read.parquet(f"{tmp_path}/manifest").collect()
    ) == len(vectors)

    index = ForestIndex(spark, str(tmp_path))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual = sorted(index.search(queries_df, 10).collect())
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 11)
    ]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12)
        for row in actual
    )
    assert [row.vec_id for row in actual[:10]] == list(range(3, 33, 3))

    ground_truth = {
        query_id: brute_force_knn(vectors, query_id, 10)
        for query_id in range(0, 3000, 20)
    }
    recall = sum(row.vec_id in ground_truth[row.query_id] for row in actual) / len(
        actual
    )
    assert recall >= 0.9 and index.recall(queries_df, 10) == pytest.approx(recall)


def test_invalid_rows_are_ignored(spark, tmp_path):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -5.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors_df = create_local_df(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        SCHEMA,
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "id", "vector", "shard", "score", "rank"
    )
    actual = sorted(build_index(vectors_df, str(tmp_path)).search(vectors_df).collect())
    assert actual == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -1.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, -1.0),
    ]


def test_empty_index_returns_no_results_and_is_not_overwritten(spark, tmp_path):
    empty_df = create_local_df(spark, [], SCHEMA)
    single_row_df = create_local_df(spark, [(1, [1.0])], SCHEMA)
    index = build_index(empty_df, str(tmp_path))
    assert (
        index.search(single_row_df).collect() == index.search(empty_df).collect() == []
    )
    with pytest.raises(FileExistsError):
        build_index(single_row_df, str(tmp_path))
