"""Pairwise comparison of blocks of sets that are delta-encoded against a pivot set.

Each set is its pivot plus a delta vector of added (+1) and missing (-1) tokens. The intersection
size of ``P + d`` and ``Q + e`` is then ``P.Q + d.Q + P.e + d.e``. The pivots are intersected once,
and each member's result is derived from that using only the deltas.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN_BATCH_SIZE = 2048
_COLUMNS = ("set_id", "partners", "hub")


def compare_blocks(block_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """For each block pair (``one``, ``other``), return a row per set with a link across the pair.

    ``partners`` counts the documents in its linked sets. ``hub`` is the minimum id in its connected
    component within the pair, so the rows define the same components as the full set of links.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                map(_Block, batch["one"]), map(_Block, batch["other"]), strict=True
            )
            links = np.hstack(
                [_find_links(left, right, threshold) for left, right in pairs]
            )
            yield pa.record_batch(list(links), _COLUMNS)

    return block_pairs.mapInArrow(
        compare_batches, "set_id LONG, partners LONG, hub LONG"
    )


class _Block:
    """A pivot set and its deltas, stored as parallel ``token``, ``sign`` and ``member`` arrays."""

    def __init__(self, block: pa.StructScalar):
        members = block["members"].values
        self.pivot = block["pivot"].values.to_numpy()
        self.ids, self.sizes, self.copies = (
            members.field(name).to_numpy().astype(np.int64)
            for name in ("set_id", "size", "copies")
        )
        deltas = members.field("added"), members.field("missing")
        counts = np.concatenate([lists.value_lengths().to_numpy() for lists in deltas])
        self.token = np.concatenate([lists.flatten().to_numpy() for lists in deltas])
        self.member = np.tile(np.arange(len(members)), 2).repeat(counts)
        self.sign = np.repeat([1, -1], len(members)).repeat(counts)

    def change_against(self, pivot: np.ndarray) -> np.ndarray:
        """Return each member's overlap with a sorted set, minus that of this block's own pivot."""
        in_pivot = pivot.take(pivot.searchsorted(self.token), mode="clip") == self.token
        return np.bincount(self.member, self.sign * in_pivot, len(self.ids)).astype(
            np.int64
        )

    def differences(self, tokens: np.ndarray) -> np.ndarray:
        """Return the member-by-token matrix of delta signs for the given sorted tokens."""
        column = tokens.searchsorted(self.token)
        mask = tokens.take(column, mode="clip") == self.token
        matrix = np.zeros((len(self.ids), len(tokens)), np.float32)
        matrix[self.member[mask], column[mask]] = self.sign[mask]
        return matrix


def _intersection_sizes(left: _Block, right: _Block) -> np.ndarray:
    pivot_overlap = len(np.intersect1d(left.pivot, right.pivot, assume_unique=True))
    overlaps = np.add.outer(
        pivot_overlap + left.change_against(right.pivot),
        right.change_against(left.pivot),
    )
    shared_tokens = np.intersect1d(left.token, right.token)
    for start in range(0, len(shared_tokens), _TOKEN_BATCH_SIZE):
        tokens = shared_tokens[start : start + _TOKEN_BATCH_SIZE]
        overlaps += (left.differences(tokens) @ right.differences(tokens).T).astype(
            np.int64
        )
    return overlaps


def _find_links(left: _Block, right: _Block, threshold: Fraction) -> np.ndarray:
    overlaps = _intersection_sizes(left, right)
    unions = np.add.outer(left.sizes, right.sizes) - overlaps
    adjacency = threshold.denominator * overlaps >= threshold.numerator * unions
    is_same_block = left.ids[0] == right.ids[0]
    if is_same_block:
        # Tokens unique to one set are not stored, so a set may miss the threshold against itself.
        np.fill_diagonal(adjacency, True)
    left_min_ids, right_min_ids = _propagate_min_ids(adjacency, left.ids, right.ids)
    if is_same_block:
        links = np.array(
            [left.ids, adjacency @ left.copies - left.copies, left_min_ids]
        )
    else:
        left_links = [left.ids, adjacency @ right.copies, left_min_ids]
        links = np.hstack(
            [left_links, [right.ids, left.copies @ adjacency, right_min_ids]]
        )
    return links[:, links[1] > 0]


def _propagate_min_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum id along the links of a bipartite graph until convergence."""
    sentinel = np.iinfo(np.int64).max
    while True:
        column_ids = np.minimum(
            column_ids, np.where(adjacency, row_ids[:, None], sentinel).min(0)
        )
        new_row_ids = np.minimum(
            row_ids, np.where(adjacency, column_ids, sentinel).min(1)
        )
        if np.array_equal(new_row_ids, row_ids):
            return row_ids, column_ids
        row_ids = new_row_ids
