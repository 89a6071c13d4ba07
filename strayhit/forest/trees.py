"""The NumPy kernels that tasks run: grow a block of trees, and send vectors down a forest.

Nodes are numbered as in a binary heap: the root is 1, and node i has the children 2i and 2i + 1.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LEAF = -1
TREE_SCHEMA = "tree_id INT, node_id ARRAY<INT>, size ARRAY<INT>, feature ARRAY<INT>, split ARRAY<DOUBLE>"

# Keeps these random numbers apart from those that draw the samples.
_TREE_RNG_STREAM = 1
# Few enough that the arrays of one step stay in the processor's cache.
_VECTOR_BATCH_SIZE = 512
# Path lengths on this grid add up without rounding, so equal sums are exact ties.
_PATH_LENGTH_SCALE = 2.0**40


def to_feature_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack feature columns into one row of doubles per vector."""
    return np.column_stack([np.asarray(column, dtype=np.float64) for column in columns])


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """The expected depth at which a tree that kept growing would isolate one of `size` rows."""
    others = np.maximum(np.asarray(size) - 1, 1)
    estimate = 2 * (np.log(others) + np.euler_gamma) - 2 * others / (others + 1)
    path = np.where(size > 2, estimate, size - 1)
    return np.rint(path * _PATH_LENGTH_SCALE) / _PATH_LENGTH_SCALE


def max_tree_depth(sample_size: int) -> int:
    """`ceil(log2(sample_size))`, and at least 1."""
    return max(sample_size - 1, 1).bit_length()


def build_tree_block(tree_of_row: np.ndarray, rows: np.ndarray, seed: int) -> pa.Table:
    """Grow the trees of a block side by side, a level at a time; return one row per tree.

    A node's two random numbers depend only on the seed, its tree and its number, so neither the
    order of the rows nor the division into blocks changes a tree.
    """
    tree_ids, tree_index = np.unique(tree_of_row, return_inverse=True)
    limit = max_tree_depth(len(rows) // len(tree_ids))
    width = 2 ** (limit + 1)
    draws = np.concatenate(
        [
            np.random.default_rng([seed, _TREE_RNG_STREAM, t]).random((width, 2))
            for t in tree_ids
        ]
    )

    # A slot names a node within the block: tree index * width + node number.
    slot_of_row = tree_index * width + 1
    size = np.zeros(len(draws), np.int32)
    feature = np.full(len(draws), LEAF, np.int32)
    split = np.full(len(draws), np.inf)
    for depth in range(limit + 1):
        order = np.argsort(slot_of_row, kind="stable")
        slot_of_row = slot_of_row[order]
        rows = rows[order]
        slots, starts, sizes = np.unique(
            slot_of_row, return_index=True, return_counts=True
        )
        size[slots] = sizes
        if depth == limit or not len(rows):
            break
        low = np.minimum.reduceat(rows, starts)
        high = np.maximum.reduceat(rows, starts)
        feature[slots], split[slots] = _choose_splits(low, high, draws[slots])

        moving = feature[slot_of_row] != LEAF
        slot_of_row = slot_of_row[moving]
        rows = rows[moving]
        goes_right = (
            rows[np.arange(len(rows)), feature[slot_of_row]] > split[slot_of_row]
        )
        slot_of_row = slot_of_row + slot_of_row % width + goes_right

    used = np.flatnonzero(size)
    bounds = np.searchsorted(used, np.arange(len(tree_ids) + 1) * width).astype(
        np.int32
    )
    node_id = (np.arange(len(draws)) % width).astype(np.int32)
    nodes = {"node_id": node_id, "size": size, "feature": feature, "split": split}
    lists = {
        name: pa.ListArray.from_arrays(bounds, array[used])
        for name, array in nodes.items()
    }
    return pa.table({"tree_id": tree_ids, **lists})


def _choose_splits(
    low: np.ndarray, high: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pick, for each node, one of its varying features and a point in that feature's range."""
    varies = high > low
    n_varying = varies.sum(axis=1)
    place = (draws[:, 0] * n_varying).astype(int)
    feature = np.argmax(varies.cumsum(axis=1) > place[:, None], axis=1)
    nodes = np.arange(len(feature))
    start = low[nodes, feature]
    end = high[nodes, feature]
    # Staying below the maximum, even after rounding, leaves rows on both sides.
    split = np.minimum(start + draws[:, 1] * (end - start), np.nextafter(end, -np.inf))
    return np.where(n_varying > 0, feature, LEAF), np.where(
        n_varying > 0, split, np.inf
    )


class PackedForest(NamedTuple):
    """A forest padded to complete trees, as arrays with one row per tree.

    Below a leaf every step goes left, so all vectors take the same number of steps. `feature`
    and `split` are indexed by node number, and `path` by the place on the last level.
    """

    sample_size: int
    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray

    @classmethod
    def of(cls, trees: pa.Table) -> "PackedForest":
        """Pack one or more rows of `TREE_SCHEMA`."""
        lists = [
            trees[name].combine_chunks()
            for name in ("node_id", "size", "feature", "split")
        ]
        node, size, feature, split = (np.asarray(column.flatten()) for column in lists)
        tree = np.repeat(np.arange(len(trees)), lists[0].value_lengths())
        sample_size = int(size.max())
        limit = max_tree_depth(sample_size)
        shape = (len(trees), 2**limit)
        features = np.zeros(shape, np.int16)
        splits = np.full(shape, np.inf)
        paths = np.zeros(shape)

        inner, leaf = feature != LEAF, feature == LEAF
        features[tree[inner], node[inner]] = feature[inner]
        splits[tree[inner], node[inner]] = split[inner]
        depth = np.frexp(node[leaf])[1] - 1
        place = (node[leaf] << (limit - depth)) - 2**limit
        paths[tree[leaf], place] = depth + average_path_length(size[leaf])
        return cls(sample_size, features, splits, paths)

    def score(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's mean path length and its score in (0, 1]."""
        distinct, inverse = _distinct_rows(vectors)
        steps = np.array_split(distinct, len(distinct) // _VECTOR_BATCH_SIZE + 1)
        mean_path = np.concatenate([self._mean_path(step) for step in steps])
        if self.sample_size == 1:
            return mean_path[inverse], np.full(len(vectors), 0.5)
        return (
            mean_path[inverse],
            np.exp2(-mean_path / average_path_length(self.sample_size))[inverse],
        )

    def _mean_path(self, vectors: np.ndarray) -> np.ndarray:
        n_trees, width = self.path.shape
        tree_start = np.arange(n_trees)[:, None] * width
        vector_start = np.arange(len(vectors)) * vectors.shape[1]
        node = np.ones((n_trees, len(vectors)), np.intp)
        for _ in range(max_tree_depth(self.sample_size)):
            slot = tree_start + node
            value = vectors.take(vector_start + self.feature.take(slot))
            node = 2 * node + (value > self.split.take(slot))
        return self.path.take(tree_start + node - width).sum(axis=0) / n_trees


def _distinct_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `np.unique(vectors, axis=0, return_inverse=True)`, at a fraction of its cost."""
    order = np.lexsort(vectors.T)
    ordered = vectors[order]
    is_new = np.ones(len(vectors), bool)
    is_new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    inverse = np.empty(len(vectors), np.intp)
    inverse[order] = np.cumsum(is_new) - 1
    return ordered[is_new], inverse
