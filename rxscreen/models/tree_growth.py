"""Distributed, histogram-based training of tree ensembles on Spark.

The rows are binned once and cached in blocks, at one byte per feature. In each pass the tasks
aggregate their blocks into histograms by node, feature and bin, and the merged histograms
determine the splits. No state is stored per row and tree, and no pass shuffles rows. When a node's
histogram is known, only its smaller child is counted; the larger child is derived by subtraction.
"""

from __future__ import annotations

import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import functions as F

from rxscreen.columns import LABEL
from rxscreen.functions.keys import quoted
from rxscreen.models.scaling import TrainingExamples
from rxscreen.models.tree_nodes import (
    N_BINS,
    SPLIT_DTYPE,
    Tree,
    Trees,
    to_feature_matrix,
    find_best_splits,
    build_histograms,
    assign_rows_to_leaves,
    predict_leaf_values,
    make_leaves,
    pack_bin_pairs,
    take_unchecked,
    bin_features,
    apply_splits,
)
from rxscreen.runtime import MAX_CONCURRENT_ACTIONS, map_in_parallel, get_scratch_dir

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target (min, max) rows per task. Forest training is also parallelized across trees.
FOREST_ROWS_PER_TASK = (250_000, 500_000)
BOOSTING_ROWS_PER_TASK = (50_000, 1_000_000)
# Maximum rows per block. Each block draws its part of a bootstrap sample independently.
BLOCK_ROWS = 1 << 15
# Approximate number of quantiles per class from which a feature's bin edges are chosen.
N_QUANTILES = 10_000
# Poisson(1) CDF scaled to 65,536, used to draw each row's count in a bootstrap sample.
POISSON_CDF_THRESHOLDS = np.rint(
    np.cumsum([65_536 / math.e / math.factorial(k) for k in range(12)])
)
# A forest caches histograms of nodes with at least this row fraction: few per tree at any scale.
KEPT_SHARE = 1 / 32
# Grouping trees amortizes task startup and the comparison of bins with split thresholds.
TREES_PER_GROUP = 125
# Residuals are rounded to multiples of this so their sums are exact and order-independent.
RESIDUAL_UNIT = 2.0**-26
# Boosting rounds between updates of the cached margins, and between lineage-truncating checkpoints.
ROUNDS_PER_REFRESH = 4
ROUNDS_PER_CHECKPOINT = 40
# Maximum number of histograms merged by a single reducer.
FAN_IN = 32
# Garbage collection overhead is negligible up to this many objects.
GC_FREEZE_THRESHOLD = 20_000

# The (feature, cut, side) split conditions that lead from the root to a node.
Path = tuple[tuple[int, int, int], ...]


def build_binned_blocks(
    examples: TrainingExamples,
    rows_per_task: tuple[int, int],
    seed: int,
    positive_weight: float = 1.0,
) -> tuple[np.ndarray, RDD]:
    """Return each feature's bin edges and an RDD of all rows as ``(bins, labels)`` blocks."""
    column_names = [*examples.features, LABEL]
    strides = [-(-examples.count(label) // N_QUANTILES) for label in (0, 1)]

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"matrix": [to_feature_matrix(batch.columns).tobytes()]}
            )

    def sample_quantiles(
        task: int, matrices: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        columns = list(zip(*matrices))
        for label, stride in enumerate(strides if columns else ()):
            mask, offset = np.concatenate(columns[-1]) == label, _make_rng(
                seed, task
            ).integers(stride)
            yield np.stack(
                [
                    np.sort(np.concatenate(c)[mask])[offset::stride].copy()
                    for c in columns
                ]
            )

    def bin_partition(matrices: Iterable[np.ndarray]) -> Iterator[tuple]:
        if parts := [
            (bin_features(matrix[:-1], edges), matrix[-1] == 1) for matrix in matrices
        ]:
            bins, labels = map(np.hstack, zip(*parts))
            for row_ids in np.array_split(
                np.arange(len(labels)), len(labels) // BLOCK_ROWS + 1
            ):
                yield bins.take(row_ids, axis=1), labels[row_ids]

    df = examples.placed(*rows_per_task).select(
        [F.col(quoted(n)).cast("double") for n in column_names]
    )
    serialized = df.mapInArrow(serialize_batches, "matrix binary").rdd
    matrices = serialized.map(
        lambda row: np.frombuffer(row[0]).reshape(len(column_names), -1)
    )
    *summaries, classes = np.hstack(
        matrices.mapPartitionsWithIndex(sample_quantiles).collect()
    )
    weights = np.where(classes == 1, strides[1] * positive_weight, strides[0])
    edges = np.array([_compute_bin_edges(summary, weights) for summary in summaries])
    return edges, matrices.mapPartitions(bin_partition)


def _compute_bin_edges(quantiles: np.ndarray, weights: np.ndarray) -> list[float]:
    """Return the midpoints that split the values into roughly equal-weight bins, padded with inf."""
    values, inverse = np.unique(quantiles, return_inverse=True)
    edges = midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(values) > N_BINS:
        edges = []
        cum_weights = np.bincount(inverse, weights).cumsum().tolist()
        for midpoint, before, after in zip(midpoints, cum_weights, cum_weights[1:]):
            target = (len(edges) + 1) * cum_weights[-1] / N_BINS
            if abs(before - target) < abs(after - target):
                edges.append(midpoint)
    return edges + [math.inf] * (N_BINS - 1 - len(edges))


def _make_rng(seed: int, *spawn_key: int) -> np.random.Generator:
    return np.random.default_rng(
        np.random.SeedSequence(seed % 2**64, spawn_key=spawn_key)
    )


def _freeze_gc() -> None:
    """Exclude a worker's loaded modules from the garbage collection that follows each task.

    That collection takes longer than a short pass. Objects created later are collected as usual.
    """
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def grow_forest(
    examples: TrainingExamples,
    n_trees: int,
    max_depth: int,
    positive_weight: float,
    seed: int,
) -> Trees:
    """Train trees on bootstrap samples, with the weighted positive fraction as the leaf value.

    Groups of trees are trained concurrently, each with one pass over the rows per level. The root
    and the smaller child of each node with a cached histogram get histograms for all features.
    The larger child is derived by subtraction, and any other frontier leaf gets histograms only
    for its candidate features.
    """
    edges, blocks = build_binned_blocks(
        examples, FOREST_ROWS_PER_TASK, seed, positive_weight
    )
    n_features = len(edges)
    min_rows_to_cache = KEPT_SHARE * examples.count()
    n_candidates = math.ceil(math.sqrt(n_features))

    def grow_group(tree_ids: range) -> dict[int, Tree]:
        trees = {tree_id: Tree(make_leaves(0, [0.0]), 0) for tree_id in tree_ids}
        root = np.arange(1)
        empty_hists = np.zeros((0, n_features, 2, N_BINS), np.uint8)
        frontiers = dict.fromkeys(tree_ids, (root, root, root[:0], empty_hists))
        while frontiers:
            work, levels = {}, {}
            for tree_id, (
                node_ids,
                smaller_ids,
                larger_ids,
                parent_hists,
            ) in frontiers.items():
                sort_keys = _make_rng(seed, tree_id, trees[tree_id].depth).random(
                    (len(node_ids), n_features)
                )
                candidates = sort_keys.argsort()[:, :n_candidates]
                slots = np.full(len(trees[tree_id].nodes), -1)
                slots[np.concatenate([smaller_ids, larger_ids])] = np.arange(
                    len(smaller_ids) + len(larger_ids)
                )
                is_subset = slots[node_ids] < 0
                leaf_ids = np.concatenate([smaller_ids, node_ids[is_subset]])
                work[tree_id] = (
                    trees[tree_id].nodes,
                    leaf_ids,
                    len(smaller_ids),
                    candidates[is_subset],
                )
                levels[tree_id] = slots[node_ids], candidates, parent_hists
            counts = blocks.mapPartitionsWithIndex(partial(_class_counts, work, seed))
            sums = counts.reduceByKey(
                partial(np.add, dtype=np.int64), min(len(work), n_tasks)
            )
            best_splits = sums.map(
                partial(_find_gini_splits, levels, positive_weight, min_rows_to_cache)
            )
            for tree_id, splits, is_cached, parent_hists in best_splits.collect():
                n_nodes, (node_ids, *_) = len(trees[tree_id].nodes), frontiers.pop(
                    tree_id
                )
                splits["gain"] *= max_depth > 0
                nodes, depth = trees[tree_id] = apply_splits(
                    trees[tree_id], node_ids, splits
                )
                positive_rates = nodes["value"][n_nodes:]
                impure = np.flatnonzero((positive_rates > 0) & (positive_rates < 1))
                if len(impure) and depth < max_depth:
                    left = nodes["left"][node_ids[is_cached]]
                    side = splits["larger"][is_cached]
                    frontiers[tree_id] = (
                        n_nodes + impure,
                        left + 1 - side,
                        left + side,
                        parent_hists,
                    )
        return trees

    n_groups = min(math.ceil(n_trees / TREES_PER_GROUP), MAX_CONCURRENT_ACTIONS)
    groups = [range(start, n_trees, n_groups) for start in range(n_groups)]
    n_tasks = blocks.persist(StorageLevel.MEMORY_AND_DISK).getNumPartitions()
    try:
        blocks.count()
        trees_by_group = map_in_parallel(examples.rows.sparkSession, grow_group, groups)
    finally:
        blocks.unpersist()
    return Trees(
        edges,
        [trees_by_group[groups[n % n_groups]][n] for n in range(n_trees)],
        max_depth,
    )


def _class_counts(
    work: dict, seed: int, task: int, blocks: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield each tree's bootstrap sample counts by leaf and feature, class and bin.

    The first ``n_full`` leaves are counted for all features, the rest only for their candidates.
    The sample is regenerated from its seed on every pass, which is cheaper than caching it.
    """
    _freeze_gc()
    if not (blocks := list(blocks)):
        return
    bins, labels = map(np.hstack, zip(*blocks))
    pairs = pack_bin_pairs(bins)
    mask_cache = {}
    pmf = np.diff(POISSON_CDF_THRESHOLDS, prepend=0).astype(np.intp)
    weight_by_draw = np.arange(len(pmf), dtype=np.uint8).repeat(pmf)

    def generate_draws(tree_id: int) -> Iterator[np.ndarray]:
        for block_id, (_, block_labels) in enumerate(blocks):
            words = _make_rng(seed, tree_id, task, block_id).bit_generator.random_raw(
                len(block_labels) // 4 + 1
            )
            yield words.view(np.uint16)[: len(block_labels)]

    def sample_rows(
        mask: np.ndarray, draws: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(mask & (draws >= int(pmf[0])))
        return rows, take_unchecked(weight_by_draw, take_unchecked(draws, rows)).astype(
            np.float64
        )

    for tree_id, (nodes, leaf_ids, n_full, candidates) in work.items():
        row_leaf, draws = assign_rows_to_leaves(
            nodes, leaf_ids, bins, mask_cache
        ), np.hstack(list(generate_draws(tree_id)))
        rows, weights = sample_rows((row_leaf > 0) & (row_leaf <= n_full), draws)
        group_ids = (
            take_unchecked(row_leaf, rows).astype(np.int32) - 1
        ) * 2 + take_unchecked(labels, rows)
        full_hists = build_histograms(
            (take_unchecked(pair, rows) for pair in pairs),
            group_ids,
            n_full * 2,
            weights,
        )

        rows, weights = sample_rows(row_leaf > n_full, draws)
        leaf = take_unchecked(row_leaf, rows).astype(np.intp) - (n_full + 1)
        cell_offsets = (leaf * 2 + take_unchecked(labels, rows)) * N_BINS
        subset_hists = np.empty((candidates.shape[1], len(candidates) * 2 * N_BINS))
        for histogram, feature_offsets in zip(subset_hists, candidates.T * len(labels)):
            cells = cell_offsets + take_unchecked(
                bins, take_unchecked(feature_offsets, leaf) + rows
            )
            histogram[:] = np.bincount(cells, weights, len(histogram))
        yield tree_id, _downcast_counts(
            np.vstack(
                [
                    _reshape_by_leaf(full_hists[: len(bins)]),
                    _reshape_by_leaf(subset_hists),
                ]
            )
        )


def _reshape_by_leaf(by_feature: np.ndarray) -> np.ndarray:
    return (
        by_feature.reshape(len(by_feature), -1, 2 * N_BINS)
        .swapaxes(0, 1)
        .reshape(-1, 2, N_BINS)
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _find_gini_splits(
    levels: dict, positive_weight: float, kept_rows: float, sums: tuple
) -> tuple:
    """Return a tree's ID, its next splits, a mask of the nodes to cache, and their histograms."""
    tree_id, hists = sums
    slots, candidates, parent_hists = levels[tree_id]
    is_full = slots >= 0
    counts = np.empty((*candidates.shape, 2, N_BINS))
    smaller_hists, subset_hists = np.split(
        hists.astype(np.float64), [len(hists) - candidates[~is_full].size]
    )
    smaller_hists = smaller_hists.reshape(-1, *parent_hists.shape[1:])
    full_hists = np.concatenate(
        [smaller_hists, parent_hists - smaller_hists[: len(parent_hists)]]
    )
    counts[is_full] = full_hists[slots[is_full, None], candidates[is_full]]
    counts[~is_full] = subset_hists.reshape(-1, *counts.shape[1:])

    negatives, positives = counts.transpose(2, 0, 1, 3)
    weighted = positive_weight * positives
    splits = find_best_splits(
        negatives + positives, negatives + weighted, weighted, min_rows=2
    )
    splits["feature"] = candidates[np.arange(len(candidates)), splits["feature"]]
    is_cached = (
        is_full & (splits["gain"] > 0) & (counts[:, 0].sum(axis=(1, 2)) >= kept_rows)
    )
    return tree_id, splits, is_cached, _downcast_counts(full_hists[slots[is_cached]])


def grow_boosted_trees(
    examples: TrainingExamples,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
    seed: int,
) -> Trees:
    """Train gradient-boosted trees whose leaf values sum to half the log odds.

    The first tree is fitted to labels of -1 and 1, and each later one to the negative gradient
    of the log loss of the ensemble so far.
    """
    get_scratch_dir(examples.rows.sparkSession)
    edges, binned = build_binned_blocks(examples, BOOSTING_ROWS_PER_TASK, seed)
    # Coalesce small partitions, since task startup costs as much as processing one of them.
    n_tasks = math.ceil(2 * examples.count() / BOOSTING_ROWS_PER_TASK[1])
    blocks = binned.coalesce(n_tasks).mapPartitions(_init_margins)
    cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    trees, pending, splits = [], [], {}
    try:
        for iteration in range(n_trees):
            if len(pending) == ROUNDS_PER_REFRESH:
                blocks, pending = blocks.map(partial(_update_margins, pending)), []
                cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                if iteration % ROUNDS_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
            histogram_fn = partial(
                _residual_histograms, blocks, pending, iteration == 0
            )
            tree = _grow_regression_tree(histogram_fn, max_depth, splits)
            tree.nodes["value"] *= learning_rate if iteration else 1.0
            trees.append(tree)
            pending.append(tree.nodes)
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for rdd in cached:
            rdd.unpersist()
    return Trees(edges, trees, max_depth)


def _init_margins(blocks: Iterable[tuple]) -> Iterator[tuple]:
    """Concatenate a partition's blocks into one and initialize its margins to 0."""
    if blocks := list(blocks):
        bins, labels = map(np.hstack, zip(*blocks))
        yield bins, labels, np.zeros(len(labels))


def _update_margins(trees: Sequence[np.ndarray], block: tuple) -> tuple:
    bins, labels, margins = block
    return bins, labels, sum(predict_leaf_values(trees, bins), margins)


def _grow_regression_tree(histogram_fn: Callable, max_depth: int, splits: dict) -> Tree:
    """Build the same tree as level-wise growth would, usually in fewer passes.

    Residuals change little per round, so earlier ``splits`` are reused speculatively. Each pass
    computes histograms for a whole speculative tree and finds the true best split of every node.
    Only subtrees below a mispredicted split need another pass, and every split is verified.
    """
    hist_cache = {}
    while True:
        speculative_tree, paths = _build_tree(splits, max_depth - 1)
        unverified = [
            node_id for node_id, path in enumerate(paths) if path not in hist_cache
        ]
        if not unverified:
            tree, _ = _build_tree(splits, max_depth)
            tree.nodes["value"][0] = splits[()]["value"]
            return tree
        hists = _compute_node_histograms(
            histogram_fn, speculative_tree.nodes, paths, hist_cache, splits
        )
        counts, residual_sums = np.stack(
            [hists[node_id] for node_id in unverified], axis=1
        )
        for node_id, split in zip(
            unverified, find_best_splits(counts, counts, residual_sums, min_rows=1)
        ):
            splits[paths[node_id]] = splits[_path_signature(paths[node_id])] = split
            hist_cache[paths[node_id]] = hists[node_id]


def _compute_node_histograms(
    histogram_fn: Callable,
    nodes: np.ndarray,
    paths: list[Path],
    hist_cache: dict,
    splits: dict,
) -> dict[int, np.ndarray]:
    """Return every node's histogram, counting only leaves not derivable from ``hist_cache``."""
    hists = {
        node_id: hist_cache[path]
        for node_id, path in enumerate(paths)
        if path in hist_cache
    }
    left_children = {
        node_id: left
        for node_id, left in enumerate(nodes["left"].tolist())
        if left != node_id
    }
    derivable, subtractions = set(hists), []
    for node_id, left in left_children.items():
        larger = int(
            splits[
                (
                    paths[node_id]
                    if paths[node_id] in splits
                    else _path_signature(paths[node_id])
                )
            ]["larger"]
        )
        missing = [side for side in (larger, 1 - larger) if left + side not in hists]
        if node_id in derivable and missing:
            derivable.add(left + missing[0])
            subtractions.append((left + missing[0], node_id, left + 1 - missing[0]))
    if leaf_ids := [
        node_id
        for node_id in range(len(nodes))
        if node_id not in derivable and node_id not in left_children
    ]:
        hists.update(zip(leaf_ids, histogram_fn(nodes, np.array(leaf_ids))))
    for node_id, left in reversed(left_children.items()):
        if node_id not in derivable:
            hists[node_id] = hists[left] + hists[left + 1]
    for node_id, parent, sibling in subtractions:
        hists[node_id] = hists[parent] - hists[sibling]
    return hists


def _path_signature(path: Path) -> tuple:
    """Drop a path's thresholds, giving the fallback key used to predict an unseen node's split."""
    return tuple((feature, side) for feature, _, side in path)


def _build_tree(splits: dict, depth: int) -> tuple[Tree, list[Path]]:
    """Build a tree from the most recent splits and return it with the path of each node."""
    tree = Tree(make_leaves(0, [0.0]), 0)
    paths = [()]
    level_start = 0
    no_split = np.zeros(1, SPLIT_DTYPE)[0]
    for _ in range(depth):
        level_paths, node_ids, level_start = (
            paths[level_start:],
            np.arange(level_start, len(paths)),
            len(paths),
        )
        cached_splits = (
            splits.get(path if path in splits else _path_signature(path), no_split)
            for path in level_paths
        )
        level_splits = np.fromiter(cached_splits, SPLIT_DTYPE)
        tree = apply_splits(tree, node_ids, level_splits)
        for path, (feature, cut, _, gain, *_) in zip(
            level_paths, level_splits.tolist()
        ):
            if gain > 0:
                paths += [
                    tuple(sorted([*path, (feature, cut, side)])) for side in (0, 1)
                ]
    return tree, paths


def _residual_histograms(
    blocks: RDD, pending: list, is_first: bool, nodes: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return row counts and residual sums by feature and bin for each leaf in ``ends``."""

    def aggregate_block(block: tuple) -> np.ndarray:
        _freeze_gc()
        row_leaf = assign_rows_to_leaves(nodes, ends, block[0], {})
        if not row_leaf.all():
            rows = np.flatnonzero(row_leaf > 0)
            row_leaf, *block = (
                array.take(rows, axis=-1, mode="wrap") for array in (row_leaf, *block)
            )
        bins, labels, margins = _update_margins(pending, block)
        residuals = signs = 2.0 * labels - 1
        if not is_first:
            residuals = (
                np.rint((signs - np.tanh(margins)) * (2 / RESIDUAL_UNIT))
                * RESIDUAL_UNIT
            )
        return build_histograms(
            pack_bin_pairs(bins), row_leaf - 1, len(ends), None, residuals
        )[: len(bins)]

    reduce_depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)))
    return (
        blocks.map(aggregate_block)
        .treeReduce(np.add, reduce_depth)
        .transpose(2, 1, 0, 3)
    )
