"""A NumPy k-d tree for spatial partitioning and nearest-neighbor search within a cell."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

_LEAF = -1
_SEARCH_LEAF_SIZE = 128
_QUERIES_PER_BLOCK = 4096


@dataclass(frozen=True)
class KdTree:
    """A k-d tree whose nodes are stored as parallel arrays.

    Values at or below a node's threshold go to ``child``, and larger values to ``child + 1``.
    """

    axis: np.ndarray
    threshold: np.ndarray
    child: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> KdTree:
        """Build a tree by splitting at the median of the highest-variance axis.

        A node becomes a leaf when it has at most ``leaf_size`` points or they are all identical.
        """
        subsets, nodes = [points], []
        while len(nodes) < len(subsets):
            subset, subsets[len(nodes)] = subsets[len(nodes)], None
            if len(subset) <= leaf_size or (subset == subset[0]).all():
                nodes.append((0, 0.0, _LEAF))
                continue
            axis = np.where(np.ptp(subset, axis=0) > 0, subset.var(axis=0), -1).argmax()
            values = subset[:, axis]
            threshold = min(np.median(values), values[values < values.max()].max())
            nodes.append((axis, threshold, len(subsets)))
            subsets += [subset[values <= threshold], subset[values > threshold]]
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        node = np.zeros(len(points), dtype=np.int64)
        rows = np.arange(len(points))
        while (is_internal := self.child[node] != _LEAF).any():
            above = points[rows, self.axis[node]] > self.threshold[node]
            node = np.where(is_internal, self.child[node] + above, node)
        return node

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, leaf) pairs for all leaf cells within each point's radius."""
        rows = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        cell_offsets, matches = np.zeros_like(points), []
        while len(rows):
            is_internal = self.child[node] != _LEAF
            matches.append((rows[~is_internal], node[~is_internal]))
            rows = rows[is_internal]
            node = node[is_internal]
            cell_offsets = cell_offsets[is_internal]
            offset = points[rows, self.axis[node]] - self.threshold[node]
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(rows)), self.axis[node]] = offset
            in_radius = _vector_norms(far_offsets) <= radii[rows]
            near = self.child[node] + (offset > 0)
            far = self.child[node] + (offset <= 0)
            rows = np.r_[rows, rows[in_radius]]
            node = np.r_[near, far[in_radius]]
            cell_offsets = np.r_[cell_offsets, far_offsets[in_radius]]
        indexes, leaves = zip(*matches, strict=True)
        return np.concatenate(indexes), np.concatenate(leaves)


def find_k_nearest(
    points: np.ndarray, queries: np.ndarray, k: int, radii: np.ndarray | float = np.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indexes of each query's ``k`` nearest neighbors, nearest first.

    The result is exact within the query's radius. Missing neighbors have infinite distance.
    """
    tree = KdTree.build(points, _SEARCH_LEAF_SIZE)
    members = _indices_by_label(tree.locate(points))
    distances = np.full((len(queries), k), np.inf)
    indexes = np.zeros((len(queries), k), dtype=int)
    search_radii = np.broadcast_to(radii, len(queries)).copy()

    def search_leaves(rows: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, positions in _indices_by_label(leaves).items():
            query_idx = rows[positions]
            candidates = points[members[leaf]]
            # Prune by the bounding box of the leaf's points, which is much tighter than its cell.
            clipped = queries[query_idx].clip(
                candidates.min(axis=0), candidates.max(axis=0)
            )
            query_idx = query_idx[
                _vector_norms(queries[query_idx] - clipped) <= search_radii[query_idx]
            ]
            leaf_dists = _vector_norms(queries[query_idx, None] - candidates)
            in_radius = leaf_dists.min(axis=1) <= search_radii[query_idx]
            query_idx = query_idx[in_radius]
            leaf_dists = leaf_dists[in_radius]

            merged_dists = np.hstack([distances[query_idx], leaf_dists])
            merged_idx = np.hstack(
                [indexes[query_idx], np.broadcast_to(members[leaf], leaf_dists.shape)]
            )
            top_k = np.argsort(merged_dists, axis=1)[:, :k]
            distances[query_idx] = np.take_along_axis(merged_dists, top_k, axis=1)
            indexes[query_idx] = np.take_along_axis(merged_idx, top_k, axis=1)
            search_radii[query_idx] = np.minimum(
                search_radii[query_idx], distances[query_idx, -1]
            )

    # Search each query's own leaf first to shrink its radius, then search the other leaves in
    # blocks of nearby queries.
    query_leaves = tree.locate(queries)
    for block in np.array_split(
        np.argsort(query_leaves), len(queries) // _QUERIES_PER_BLOCK + 1
    ):
        search_leaves(block, query_leaves[block])
        block_rows, leaves = tree.leaves_within(queries[block], search_radii[block])
        is_other_leaf = leaves != query_leaves[block[block_rows]]
        search_leaves(block[block_rows][is_other_leaf], leaves[is_other_leaf])
    return distances, indexes


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=-1)


def _indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(labels).groupby(labels).indices
