"""Decision trees stored as flat arrays, with vectorized traversal over blocks of binned rows."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32

# Rows whose bin is above ``cut`` go to node ``left + 1``. A leaf is its own left child.
NODE_DTYPE = np.dtype(
    [("feature", "i4"), ("cut", "u1"), ("left", "i4"), ("value", "f8"), ("gain", "f8")]
)
# A node's best split, with the mean target of the node (``value``) and of both children
# (``sides``), and the child that has more rows (``larger``).
SPLIT_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("cut", "u1"),
        ("value", "f8"),
        ("gain", "f8"),
        ("sides", "f8", 2),
        ("larger", "i4"),
    ]
)


class Tree(NamedTuple):
    """A decision tree with its nodes stored in level order."""

    nodes: np.ndarray
    depth: int


class Trees(NamedTuple):
    """Trees that share bin edges, with MLlib-style accessors for tree count and maximum depth."""

    edges: np.ndarray
    trees: Sequence[Tree]
    max_depth: int

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return len(self.trees)

    def getMaxDepth(self) -> int:
        """Return the maximum depth allowed during training."""
        return self.max_depth

    def total(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Return each row's leaf values summed over all trees."""
        bins = bin_features(to_feature_matrix(columns), self.edges)
        return sum(predict_leaf_values([tree.nodes for tree in self.trees], bins))

    def importances(self) -> np.ndarray:
        """Return each feature's gain, normalized per tree and averaged over the trees."""
        gains = (
            np.bincount(n["feature"], n["gain"], len(self.edges)) for n, _ in self.trees
        )
        return sum(gain / (gain.sum() or 1.0) for gain in gains) / len(self.trees)

    def to_bytes(self) -> bytes:
        """Serialize the trees to a NumPy ``.npz`` archive."""
        nodes = np.concatenate([tree.nodes for tree in self.trees])
        shapes = [(len(tree.nodes), tree.depth) for tree in self.trees]
        buffer = BytesIO()
        np.savez(
            buffer,
            edges=self.edges,
            nodes=nodes,
            shapes=shapes,
            max_depth=self.max_depth,
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Trees:
        """Deserialize the output of :meth:`to_bytes`."""
        with np.load(BytesIO(content), allow_pickle=False) as archive:
            sizes, depths = archive["shapes"].T
            trees = map(
                Tree, np.split(archive["nodes"], sizes.cumsum()[:-1]), depths.tolist()
            )
            return cls(archive["edges"], list(trees), int(archive["max_depth"]))


def to_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns of doubles into a matrix with one row per column."""
    matrix = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
    if np.isnan(matrix).any():
        raise ValueError("Trees need features that are neither null nor NaN.")
    return matrix


def bin_features(columns: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to its bin index, the number of the feature's edges that lie below it."""
    return np.stack(
        [e.searchsorted(c).astype(np.uint8) for e, c in zip(edges, columns)]
    )


def make_leaves(start_id: int, values: Sequence[float]) -> np.ndarray:
    """Create leaves with the given values and consecutive node IDs from ``start_id``."""
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["cut"], nodes["left"], nodes["value"] = (
        N_BINS,
        start_id + np.arange(len(values)),
        values,
    )
    return nodes


def apply_splits(tree: Tree, node_ids: np.ndarray, splits: np.ndarray) -> Tree:
    """Return a copy of the tree with the positive-gain splits applied to its deepest leaves."""
    has_gain = splits["gain"] > 0
    n_nodes = len(tree.nodes)
    nodes = np.concatenate(
        [tree.nodes, make_leaves(n_nodes, splits["sides"][has_gain].ravel())]
    )
    nodes["value"][node_ids] = splits["value"]
    nodes["left"][node_ids[has_gain]] = np.arange(n_nodes, len(nodes), 2)
    for field in ("feature", "cut", "gain"):
        nodes[field][node_ids[has_gain]] = splits[field][has_gain]
    return Tree(nodes, tree.depth + int(has_gain.any()))


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values by flat index without a bounds check. The indices must be in range."""
    return values.take(indices, mode="wrap")


def assign_rows_to_leaves(
    nodes: np.ndarray, leaf_ids: np.ndarray, bins: np.ndarray, mask_cache: dict
) -> np.ndarray:
    """Return the 1-based position of each row's leaf in ``leaf_ids``, or 0 if it is not listed.

    Row sets are bitmasks, so a split routes many rows in one operation. ``mask_cache`` stores the
    mask of rows above each threshold and can be shared by all trees applied to the same ``bins``.
    """
    n_rows = bins.shape[1]
    node_splits = nodes[["feature", "cut", "left"]].tolist()
    positions = {
        node_id: position for position, node_id in enumerate(leaf_ids.tolist(), start=1)
    }
    all_rows = np.full(-(-n_rows // 8), 255, np.uint8)
    bit_planes = {
        1 << bit: np.zeros_like(all_rows) for bit in range(len(leaf_ids).bit_length())
    }
    stack = [(0, all_rows)]
    while stack:
        node_id, row_mask = stack.pop()
        feature, cut, left = node_splits[node_id]
        if left != node_id:
            if (feature, cut) not in mask_cache:
                mask_cache[feature, cut] = np.packbits(bins[feature] > cut)
            right_mask = row_mask & mask_cache[feature, cut]
            row_mask ^= right_mask
            stack += (left, row_mask), (left + 1, right_mask)
        elif position := positions.get(node_id):
            for bit_value, plane in bit_planes.items():
                if position & bit_value:
                    plane |= row_mask
    row_leaf = np.zeros(n_rows, np.min_scalar_type(len(leaf_ids)))
    for plane in reversed(bit_planes.values()):
        row_leaf += row_leaf
        row_leaf += np.unpackbits(plane, count=n_rows)
    return row_leaf


def predict_leaf_values(
    trees: Sequence[np.ndarray], bins: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield every row's leaf value for each tree, given as a node array."""
    mask_cache = {}
    for nodes in trees:
        leaf_ids = np.flatnonzero(nodes["cut"] == N_BINS)
        yield take_unchecked(
            nodes["value"][leaf_ids],
            assign_rows_to_leaves(nodes, leaf_ids[1:], bins, mask_cache),
        )


def pack_bin_pairs(bins: np.ndarray) -> np.ndarray:
    """Pack the bins of each feature pair into one integer, so one ``bincount`` covers both."""
    pairs = bins[::2] * np.uint16(N_BINS)
    pairs[: len(bins) // 2] += bins[1::2]
    return pairs


def build_histograms(
    pairs: Iterable[np.ndarray],
    group_ids: np.ndarray,
    n_groups: int,
    *weights: np.ndarray | None,
) -> np.ndarray:
    """Return sums by feature, weight array, group and bin. A weight of None gives row counts.

    An odd number of features is padded with a constant feature.
    """
    cell_offsets = np.multiply(group_ids, N_BINS**2, dtype=np.intp)
    hists = []
    cells = np.empty_like(cell_offsets)
    n_cells = n_groups * N_BINS**2
    for pair in pairs:
        np.add(cell_offsets, pair, out=cells)
        joint_hists = [
            np.bincount(cells, w, n_cells).reshape(-1, N_BINS, N_BINS) for w in weights
        ]
        hists += (
            [np.einsum(marginal, joint) for joint in joint_hists]
            for marginal in ("gab->ga", "gab->gb")
        )
    return np.array(hists, np.float64)


def find_best_splits(
    counts: np.ndarray, weights: np.ndarray, target_sums: np.ndarray, min_rows: int
) -> np.ndarray:
    """Find the split of each node that most reduces weighted squared error; ties go to the first.

    The inputs are row counts, weights and weighted target sums by node, feature and bin. For a
    0/1 target, the squared error is half the Gini impurity.
    """
    left_sums = np.stack([counts, weights, target_sums]).cumsum(
        axis=-1, dtype=np.float64
    )
    n, w, t = np.stack([left_sums, left_sums[..., -1:] - left_sums], axis=1).reshape(
        3, 2, len(counts), -1
    )
    means = np.divide(t, w, out=np.zeros_like(t), where=w > 0)
    is_valid = ((n >= min_rows) & (w > 0)).all(axis=0)
    numerator = w[0] * w[1] * (means[0] - means[1]) ** 2
    gain = np.divide(
        numerator, w[0] + w[1], out=np.zeros_like(numerator), where=is_valid
    )
    best = gain.argmax(axis=1)
    node_idx = np.arange(len(gain))
    splits = np.zeros(len(gain), SPLIT_DTYPE)
    splits["feature"], splits["cut"] = np.divmod(best, N_BINS)
    splits["value"], splits["gain"] = means[0, :, N_BINS - 1], gain[node_idx, best]
    splits["sides"], splits["larger"] = means[:, node_idx, best].T, n[
        :, node_idx, best
    ].argmax(axis=0)
    return splits
