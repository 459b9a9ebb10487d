"""Random projection forest for approximate nearest neighbour search within one shard.

See Dasgupta and Freund, "Random Projection Trees and Low Dimensional Manifolds" (2008). All nodes on one level of
a tree share a direction and split at their own medians, so trees are always balanced and can be stored as plain
arrays. An extra coordinate gives all vectors the same norm, which reduces maximum inner product search to nearest
neighbour search (Bachrach et al., 2014).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property
from itertools import islice
from typing import BinaryIO

import numpy as np

from refinery.llm.batches import sizes_to_offsets, segment_indices

TUNING_PROBES = 128
QUERIES_PER_BATCH = 32


@dataclass(frozen=True)
class ForestSettings:
    """Index settings. The number of leaves searched is tuned to reach `target_recall` on the top `n_neighbours`."""

    n_trees: int = 48
    leaf_size: int = 48
    n_neighbours: int = 20
    target_recall: float = 0.96
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """An index holding the distinct vectors, each vector's ids in ascending order, and the trees.

    The nodes of a tree are numbered from 1, with children 2n and 2n + 1. `members` holds each tree's vector indices
    in leaf order.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    directions: np.ndarray
    thresholds: np.ndarray
    members: np.ndarray
    leaves_to_open: int

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> Forest:
        """Build an index of all rows. Vectors are deduplicated so that duplicates cannot crowd out other candidates."""
        vectors, inverse, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        points = _scale_to_unit_range(vectors)
        points /= np.linalg.norm(points, axis=1).max()
        points = np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

        rng = np.random.default_rng(settings.seed)
        depth = max(math.ceil(math.log2(len(points) / max(settings.leaf_size, 2))), 0)
        directions = rng.normal(size=(settings.n_trees, depth, points.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        thresholds, members = map(
            np.array,
            zip(*(_grow_tree(tree_dirs @ points.T) for tree_dirs in directions)),
        )

        members = members.astype(np.min_scalar_type(len(points)))
        forest = cls(
            vectors,
            ids[np.lexsort((ids, inverse))],
            sizes_to_offsets(counts),
            directions,
            thresholds,
            members,
            1,
        )
        probes = rng.permutation(len(points))[:TUNING_PROBES]
        return replace(forest, leaves_to_open=forest._leaves_needed(probes, settings))

    @classmethod
    def load(cls, file: BinaryIO) -> Forest:
        return cls(**np.load(file))

    def save(self, file: BinaryIO) -> None:
        np.savez(
            file, **{field.name: getattr(self, field.name) for field in fields(self)}
        )

    def nearest(
        self, query: np.ndarray, query_id: int, k: int, exact: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact inner products of the top `k` candidates. With `exact`, every row is a candidate."""
        is_candidate = np.full(len(self.vectors), exact)
        leaves = self._leaves(query)
        while True:
            is_candidate[
                self._members_of(list(islice(leaves, int(self.leaves_to_open))))[0]
            ] = True
            ids, scores = self._rerank(np.flatnonzero(is_candidate), query, query_id, k)
            if len(ids) == k or is_candidate.all():
                return ids, scores

    def nearest_to_each(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int, exact: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the result of `nearest` for each query, batching tree traversal and scoring."""
        for start in range(0, len(queries), QUERIES_PER_BATCH):
            batch = queries[start : start + QUERIES_PER_BATCH]
            is_candidate = np.full((len(batch), len(self.vectors)), exact)
            for mask, leaves in zip(
                is_candidate, self._queue_heads(batch, int(self.leaves_to_open))[0]
            ):
                mask[self._members_of(leaves)[0]] = True
            for query, query_id, shortlist in zip(
                batch, query_ids[start:], self._shortlists(batch, is_candidate, k)
            ):
                ids, scores = self._rerank(shortlist, query, query_id, k)
                yield (
                    (ids, scores)
                    if len(ids) == k
                    else self.nearest(query, query_id, k, exact)
                )

    @cached_property
    def _doubles(self) -> np.ndarray:
        return self.vectors.astype(np.float64)

    @cached_property
    def _largest_component(self) -> float:
        return float(max(self.vectors.max(), -self.vectors.min()))

    def _leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the forest-wide index of every leaf in best-first order."""
        n_visited = 0
        while n_visited < self.thresholds.size:
            [leaves], [costs], [branches] = self._queue_heads(
                query[None], 2 * n_visited + self.thresholds.shape[1]
            )
            yield from leaves[np.lexsort((branches, costs))][n_visited:].tolist()
            n_visited = len(leaves)

    def _queue_heads(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the `beam_width` lowest-cost leaves for each query, unordered, with their costs and branches.

        Each query has one priority queue across all trees. A node's cost is the sum of squared distances to the splits
        crossed to reach it. Ties go to the earlier branch (the tree, then the node after the last crossing). A node's
        nearer child inherits its priority, so the queue can be pruned to `beam_width` nodes at every level.
        """
        n_trees, n_leaves = self.thresholds.shape
        unit_queries = (
            query / np.linalg.norm(query)
            for query in map(_scale_to_unit_range, queries)
        )
        projections = np.array(
            [self.directions[:, :, :-1] @ unit_query for unit_query in unit_queries]
        )
        # Node indices are forest-wide and restart at each level.
        nodes = np.tile(np.arange(n_trees), (len(queries), 1))
        costs = np.zeros(nodes.shape)
        branches = 2 * n_leaves * nodes + 1
        query_offsets = n_trees * np.arange(len(queries))[:, None]
        for level in range(projections.shape[2]):
            trees = nodes >> level
            splits = self.thresholds[:, 2**level : 2 ** (level + 1)]
            margins = projections[:, :, level].take(
                query_offsets + trees
            ) - splits.take(nodes)
            near = 2 * nodes + (margins > 0)
            far, n_children = near ^ 1, 2 ** (level + 1)
            nodes = np.hstack([near, far])
            costs = np.hstack([costs, costs + margins * margins])
            branches = np.hstack(
                [branches, (2 * n_leaves - n_children) * trees + n_children + far]
            )
            if nodes.shape[1] > beam_width:
                selected = _smallest_k_indices(costs, branches, beam_width)
                nodes = nodes.take(selected)
                costs = costs.take(selected)
                branches = branches.take(selected)
        return nodes, costs, branches

    def _members_of(
        self, leaves: np.ndarray | Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the vectors in `leaves` and the size of each leaf."""
        leaves = np.asarray(leaves, np.int64)
        starts, ends = (
            (leaves + [[0], [1]]) * len(self.vectors) // self.thresholds.shape[1]
        )
        return (
            self.members.ravel()[segment_indices(starts, ends - starts)],
            ends - starts,
        )

    @np.errstate(over="ignore", invalid="ignore")
    def _shortlists(
        self, queries: np.ndarray, is_candidate: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Prune each query's candidates to those that could rank in its top `k` + 1, allowing for a self-match.

        One matrix product, in the precision of the stored vectors, computes approximate scores for all queries.
        A candidate is pruned only if it misses the cutoff by more than the rounding and underflow error bound.
        """
        union_mask = is_candidate.any(axis=0)
        products = queries.astype(self.vectors.dtype) @ self.vectors[union_mask].T
        columns = np.cumsum(union_mask) - 1
        precision = np.finfo(self.vectors.dtype)
        max_abs = self._largest_component
        step_errors = (
            np.abs(queries).sum(axis=1) * max_abs * precision.eps
            + (1 + max_abs) * precision.tiny
        )
        shortlists = []
        for mask, row, tolerance in zip(
            is_candidate, products, 4 * queries.shape[1] * step_errors
        ):
            candidates = np.flatnonzero(mask)
            approx_scores = row[columns[candidates]]
            if len(approx_scores) > k and np.isfinite(approx_scores).all():
                candidates = candidates[
                    approx_scores
                    >= np.partition(approx_scores, -k - 1)[-k - 1] - tolerance
                ]
            shortlists.append(candidates)
        return shortlists

    def _rerank(
        self, candidates: np.ndarray, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Unlike a matrix product, einsum rounds every row in the same way, so equal vectors get identical scores.
        scores = np.einsum(
            "ij,j->i", self.vectors[candidates].astype(np.float64, copy=False), query
        )
        if len(scores) > k:
            meets_cutoff = ~(scores < np.partition(scores, -k - 1)[-k - 1])
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
        id_counts = np.minimum(
            self.id_bounds[candidates + 1] - self.id_bounds[candidates], k + 1
        )
        ids = self.ids[segment_indices(self.id_bounds[candidates], id_counts)]
        scores = np.repeat(scores, id_counts)
        return top_k(ids[ids != query_id], scores[ids != query_id], k)

    def _leaves_needed(self, probes: np.ndarray, settings: ForestSettings) -> int:
        """Estimate how many leaves to search for the target recall, using the brute-force neighbours of `probes`."""
        n_leaves = self.thresholds.shape[1]
        leaf_ranks = [1]
        leaf_by_vector = np.empty(self.members.shape, np.int32)
        leaf_ids = np.repeat(
            np.arange(self.thresholds.size),
            self._members_of(range(self.thresholds.size))[1],
        )
        np.put_along_axis(
            leaf_by_vector, self.members, leaf_ids.reshape(leaf_by_vector.shape), axis=1
        )
        for probe in probes:
            ranking = np.argsort(-(self._doubles @ self._doubles[probe]))[
                : settings.n_neighbours + 1
            ]
            neighbour_leaves = leaf_by_vector[
                :, ranking[ranking != probe][: settings.n_neighbours]
            ]
            visited_at = np.full(self.thresholds.size, np.inf)
            leaves = self._leaves(self._doubles[probe])
            n_visited = 0
            while np.isinf(found_at := visited_at[neighbour_leaves].min(axis=0)).any():
                visited_at[list(islice(leaves, n_leaves))] = (
                    n_visited + 1 + np.arange(n_leaves)
                )
                n_visited += n_leaves
            leaf_ranks += found_at.tolist()
        return max(
            int(np.quantile(leaf_ranks, settings.target_recall, method="higher")),
            settings.n_trees,
        )


def top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` ids and scores by descending score, breaking ties by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _smallest_k_indices(
    costs: np.ndarray, tiebreakers: np.ndarray, k: int
) -> np.ndarray:
    """Return the flat indices of the `k` smallest costs in each row, breaking ties by ascending `tiebreakers`."""
    is_selected = costs <= np.partition(costs, k - 1, axis=1)[:, [k - 1]]
    for row in np.flatnonzero(is_selected.sum(axis=1) > k):
        is_selected[row, np.lexsort((tiebreakers[row], costs[row]))[k:]] = False
    return np.flatnonzero(is_selected).reshape(len(costs), k)


def _scale_to_unit_range(values: np.ndarray) -> np.ndarray:
    """Convert `values` to float64 and scale them to [-1, 1] so that squaring cannot overflow."""
    return values.astype(np.float64) / np.abs(values).max()


def _grow_tree(projections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree from per-level projections. Return thresholds by node number and point indices in leaf order."""
    depth, n_points = projections.shape
    thresholds = np.zeros(2**depth)
    order = np.arange(n_points)
    for level, projected in enumerate(projections):
        child_offsets = np.arange(2 ** (level + 1) + 1) * n_points >> level + 1
        order = order[_argsort_segments(projected[order], child_offsets[::2])]
        midpoints = child_offsets[1::2]
        thresholds[2**level : 2 ** (level + 1)] = (
            projected[order[midpoints - 1]] + projected[order[midpoints]]
        ) / 2
    return thresholds, order


def _argsort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort each segment delimited by `offsets`. All `values` must be finite."""
    sizes = np.diff(offsets)
    is_filled = np.arange(sizes.max()) < sizes[:, None]
    padded = np.full(is_filled.shape, np.inf)
    padded[is_filled] = values

    def argsort(stable: bool) -> np.ndarray:
        return (np.argsort(padded, axis=1, stable=stable) + offsets[:-1, None])[
            is_filled
        ]

    # A stable sort is several times slower, so use it only when there are ties.
    order = argsort(stable=False)
    return order if np.diff(values[order]).all() else argsort(stable=True)
