"""Train a random forest for 0/1 labels from class histograms, with one pass per tree level.

Each row takes one byte per feature regardless of the number of trees, because bootstrap weights and
node assignments are recomputed on every pass. Tasks count classes by node, feature and bin, and
Spark groups the histograms by tree to select splits. Only the splits are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, posexplode

from shelfscore.errors import DataError
from shelfscore.session import checkpointed, register_module_by_value

register_module_by_value(__name__)

# Approximate sample size for quantile bin edges, as in Spark ML. Histograms still use all rows.
_ROWS_FOR_EDGES = 10_000
# A task buffers a bounded number of blocks, and needs several to justify its startup overhead.
_BLOCK_BYTES = 2**20
_BLOCKS_AT_ONCE = 32
_LEAST_TASK_BYTES = 4 * _BLOCK_BYTES
# Poisson(1) CDF thresholds. A row's bootstrap weight is the number that a 16-bit draw reaches.
_POISSON_STEPS = np.cumsum(
    [2**16 / math.e / math.factorial(n) for n in range(8)]
).astype(np.uint16)
# Binary (two-bin) features are counted jointly, packed into a byte whose lowest bit is the label.
# Row ``2f + b`` of the lookup table marks the bit patterns that put feature ``f`` in bin ``b``.
_JOINT_FEATURES = 7
_IN_BIN = np.array(
    [np.arange(128) >> f & 1 == b for f in range(_JOINT_FEATURES) for b in (0, 1)],
    float,
)

_SPLITS = "tree long, node long, feature long, bin long, gain double, sizes array<long>"


class Tree(NamedTuple):
    """A tree's nodes in breadth-first order, with bootstrap-weighted class counts in ``sizes``.

    A row goes to node ``left`` if its bin for ``feature`` is at most ``bin``, and to ``left + 1``
    otherwise. A leaf's ``left`` points to itself. ``growing`` lists the active leaves: those at
    ``depth`` that may still be split.
    """

    feature: np.ndarray
    bin: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    sizes: np.ndarray
    growing: np.ndarray
    depth: int = 0


class _Block(NamedTuple):
    """A block of rows: feature-major ``cells`` and a bitset of the rows ``above`` each bin edge."""

    id: int
    cells: np.ndarray
    above: np.ndarray


def fit_random_forest(
    train_df: DataFrame,
    label_col: str,
    max_depth: int,
    n_trees: int,
    n_bins: int,
    min_gain: float,
    seed: int,
) -> tuple[list[Tree], np.ndarray]:
    """Fit on the array column ``features`` and return the trees and per-feature upper bin edges.

    The result is deterministic for a given seed, input partitioning and row order.
    """
    n_rows = train_df.count()
    if not n_rows:
        raise DataError("there are no training rows")
    edges = _compute_bin_edges(train_df, n_rows, n_bins, seed)
    # Each task emits histograms for whole trees, so more tasks than cores only add shuffle traffic.
    n_cores = train_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, math.ceil(n_rows * len(edges) / _LEAST_TASK_BYTES))
    blocks_df = checkpointed(_build_binned_blocks(train_df, label_col, edges)).coalesce(
        n_tasks
    )
    root = np.zeros(1, int)
    forest = [
        Tree(root, root, root, np.zeros(1), np.zeros((1, 2), int), root)
    ] * n_trees
    for depth in range(max(1, max_depth)):
        active_trees = {
            tree_id: tree for tree_id, tree in enumerate(forest) if len(tree.growing)
        }
        if not active_trees:
            break
        splits_df = _find_best_splits(blocks_df, active_trees, edges, seed % 2**64)
        for tree_id, tree_splits in (
            splits_df.toArrow().to_pandas().sort_values("node").groupby("tree")
        ):
            split_fields = [
                tree_splits[name].to_numpy() for name in ("feature", "bin", "gain")
            ]
            sizes = np.stack(tree_splits.sizes.to_numpy()).reshape(-1, 2, 2)
            should_split = (split_fields[-1] >= min_gain) & (depth < max_depth)
            forest[tree_id] = _split_leaves(
                forest[tree_id], should_split, *split_fields, sizes
            )
    return forest, edges


def _compute_bin_edges(
    train_df: DataFrame, n_rows: int, n_bins: int, seed: int
) -> np.ndarray:
    """Compute quantile bin edges at midpoints between values. Unused bins end at infinity."""
    sample_df = train_df.sample(fraction=min(1.0, _ROWS_FOR_EDGES / n_rows), seed=seed)
    exploded_df = sample_df.select(posexplode("features").alias("position", "value"))
    counts = exploded_df.groupBy("position", "value").count().toArrow().to_pandas()
    edges = np.full((counts.position.max() + 1, n_bins), np.inf)
    for position, value_counts in counts.sort_values("value").groupby("position"):
        values = value_counts.value.to_numpy()
        cum_counts = value_counts["count"].to_numpy().cumsum()
        cut_indices = np.arange(len(values) - 1)
        if len(values) > n_bins:
            # Use each quantile's nearest cut point, or the next unused one, so ties waste no bins.
            steps = np.arange(1, n_bins)
            midpoints = (cum_counts[:-1] + cum_counts[1:]) / 2
            nearest = midpoints.searchsorted(steps * cum_counts[-1] / n_bins, "right")
            cut_indices = np.intersect1d(
                cut_indices, np.maximum.accumulate(nearest - steps) + steps
            )
        edges[position, : len(cut_indices)] = (
            values[cut_indices] / 2 + values[cut_indices + 1] / 2
        )
    return edges


def _build_binned_blocks(
    train_df: DataFrame, label_col: str, edges: np.ndarray
) -> DataFrame:
    """Pack rows into blocks with unique IDs, encoding each feature value as ``2 * bin + label``."""
    rows_per_block = max(1, _BLOCK_BYTES // len(edges))

    def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
        values = batch["features"].flatten().to_numpy(zero_copy_only=False)
        labels = batch["label"].to_numpy(zero_copy_only=False)
        if not (np.isfinite(values).all() and np.isin(labels, (0, 1)).all()):
            raise ValueError("a forest needs finite features and labels of 0 and 1")
        values = values.reshape(len(batch), len(edges))
        bins = (values > edges[:, 0]).view(np.uint8)
        for feature in np.flatnonzero(np.isfinite(edges[:, 1])):
            bins[:, feature] = edges[feature].searchsorted(values[:, feature])
        return 2 * bins + labels.astype(np.uint8)[:, None]

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, next_row_id = np.empty((0, len(edges)), np.uint8), 0

        def build_next_block() -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "id": [next_row_id - len(rows)],
                    "rows": [rows[:rows_per_block].tobytes()],
                }
            )

        for batch in filter(len, batches):
            rows, next_row_id = (
                np.concatenate([rows, bin_batch(batch)]),
                batch["serial"][-1].as_py() + 1,
            )
            while len(rows) >= rows_per_block:
                yield build_next_block()
                rows = rows[rows_per_block:]
        if len(rows):
            yield build_next_block()

    row_id = monotonically_increasing_id().alias("serial")
    indexed_df = train_df.select(
        row_id, "features", col(label_col).cast("double").alias("label")
    )
    return indexed_df.mapInArrow(pack_blocks, "id long, rows binary")


def _find_best_splits(
    blocks_df: DataFrame, trees: dict[int, Tree], edges: np.ndarray, seed: int
) -> DataFrame:
    """Find each active leaf's best split, with left and right class counts in ``sizes``."""
    n_features, n_bins = edges.shape
    n_edges = np.maximum(1, np.isfinite(edges).sum(axis=1))

    def sample_features(number: int) -> np.ndarray:
        """Sample sqrt(p) distinct features per active leaf, with binary features ordered last."""
        active_leaves = trees[number].growing
        rng = np.random.default_rng([seed, 0, number, active_leaves[0]])
        order = rng.random((len(active_leaves), n_features)).argsort(axis=1)
        sampled = order[:, : math.ceil(math.sqrt(n_features))]
        return np.take_along_axis(
            sampled, (n_edges[sampled] == 1).argsort(kind="stable"), axis=1
        )

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoded_blocks = (
            block for batch in batches for block in zip(batch["id"], batch["rows"])
        )
        while decoded_blocks := [
            _decode_block(*block, n_edges)
            for block in islice(encoded_blocks, _BLOCKS_AT_ONCE)
        ]:
            for tree_id, tree in trees.items():
                samples = (
                    (block, _bootstrap_weights(block, tree_id, seed))
                    for block in decoded_blocks
                )
                counts = _build_class_histograms(
                    tree, sample_features(tree_id), samples, n_edges, n_bins
                )
                yield pa.record_batch({"tree": [tree_id], "counts": [counts.tobytes()]})

    def select_tree_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree_id = key[0].as_py()
        features = sample_features(tree_id)
        counts = np.zeros((*features.shape, n_bins, 2), int)
        for histogram in (
            histogram for batch in batches for histogram in batch["counts"]
        ):
            counts += np.frombuffer(histogram.as_buffer(), np.uint32).reshape(
                counts.shape
            )
        leaves = {
            "tree": np.full(len(features), tree_id),
            "node": trees[tree_id].growing,
        }
        yield pa.record_batch({**leaves, **_select_splits_by_gini(counts, features)})

    histograms_df = blocks_df.mapInArrow(
        build_partial_histograms, "tree long, counts binary"
    )
    return histograms_df.groupBy("tree").applyInArrow(select_tree_splits, _SPLITS)


def _decode_block(number: pa.Scalar, rows: pa.Scalar, n_edges: np.ndarray) -> _Block:
    cells = np.frombuffer(rows.as_buffer(), np.uint8).reshape(-1, len(n_edges)).T.copy()
    thresholds = 2 * np.arange(n_edges.max(), dtype=np.uint8)[:, None] + 1
    bitsets = [
        np.packbits(column > thresholds[:n], axis=1)
        for column, n in zip(cells, n_edges)
    ]
    padded_bitsets = np.pad(
        np.concatenate(bitsets), [(0, 0), (0, -bitsets[0].shape[1] % 8)]
    )
    return _Block(number.as_py(), cells, padded_bitsets.view(np.uint64))


def _bootstrap_weights(block: _Block, tree: int, seed: int) -> np.ndarray:
    """Return each row's Poisson bootstrap weight for a tree. Weights are the same on every pass."""
    n_rows = block.cells.shape[1]
    draws = (
        np.random.PCG64([seed, 1, tree, block.id])
        .random_raw(-(-n_rows // 4))
        .view(np.uint16)
    )
    return (
        (draws[:n_rows] >= _POISSON_STEPS[:, None])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )


def _route(
    tree: Tree, edge_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each level's split edge indices and the indices of the children to traverse.

    Child indices list all left children before the right children.
    """
    should_visit = tree.left != np.arange(len(tree.left))
    should_visit[tree.growing] = True
    nodes = np.zeros(1, int)
    for _ in range(tree.depth):
        children = (tree.left[nodes, None] + (0, 1)).ravel()
        child_indices = np.flatnonzero(should_visit[children])
        edges = edge_offsets[tree.feature[nodes]] + tree.bin[nodes]
        yield edges, child_indices // 2 + child_indices % 2 * len(nodes)
        nodes = children[child_indices]


def _compute_leaf_bitsets(
    block: _Block, route: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return a bitset of the rows assigned to each leaf at the end of ``route``."""
    node_bitsets = ~np.zeros_like(block.above[:1])
    for edges, child_indices in route:
        right_bitsets = _filter_above_edges(block, node_bitsets, edges)
        node_bitsets ^= right_bitsets
        node_bitsets = np.concatenate([node_bitsets, right_bitsets]).take(
            child_indices, axis=0
        )
    return node_bitsets


def _filter_above_edges(
    block: _Block, node_bitsets: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    """Filter each node's bitset to the rows above that node's bin edge."""
    above = block.above.take(edges, axis=0)
    above &= node_bitsets
    return above


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be valid. Wrap mode is twice as fast as bounds checking."""
    return values.take(indices, mode="wrap")


def _bitsets_to_integers(
    block: _Block, digits: Iterable[np.ndarray], kind: np.dtype
) -> np.ndarray:
    """Build an integer per row, ORing each group of bitsets into one bit, highest bit first."""
    values = np.zeros(block.cells.shape[1], kind)
    for bitsets in digits:
        values += values
        values += np.unpackbits(
            np.bitwise_or.reduce(bitsets).view(np.uint8), count=len(values)
        )
    return values


def _build_class_histograms(
    tree: Tree,
    features: np.ndarray,
    samples: Iterable[tuple[_Block, np.ndarray]],
    n_edges: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Sum row weights by active leaf, candidate feature, bin and class.

    A leaf's first feature and any non-binary features are counted individually, the rest jointly.
    """
    (n_leaves, n_candidates), edge_offsets = features.shape, n_edges.cumsum() - n_edges
    route = list(_route(tree, edge_offsets))
    leaf_ids = np.arange(1, n_leaves + 1)
    leaves_by_bit = [
        np.flatnonzero(leaf_ids >> bit & 1) for bit in range(n_leaves.bit_length())
    ][::-1]
    n_single = np.maximum(1, (n_edges[features] > 1).sum(axis=1))
    starts = range(n_single.min(), n_candidates, _JOINT_FEATURES)
    groups = [slice(start, start + _JOINT_FEATURES) for start in starts]
    single_histograms = np.zeros((n_single.max(), n_leaves * 2 * n_bins))
    joint_histograms = np.zeros((len(groups), n_leaves * 256))

    for block, weights in samples:
        leaf_bitsets, labels = _compute_leaf_bitsets(block, route), block.cells[0] & 1
        bit_planes = (leaf_bitsets.take(leaves, axis=0) for leaves in leaves_by_bit)
        row_leaf_ids = _bitsets_to_integers(
            block, bit_planes, np.min_scalar_type(n_leaves)
        )
        rows = np.flatnonzero((row_leaf_ids > 0) & (weights > 0))
        leaves, row_weights = (_take_unchecked(row_leaf_ids, rows) - 1).astype(
            int
        ), _take_unchecked(weights, rows).astype(float)
        for histogram, group in zip(joint_histograms, groups):
            candidate_edges = edge_offsets[features[:, group]].T[::-1]
            bit_planes = (
                _filter_above_edges(block, leaf_bitsets, edges)
                for edges in candidate_edges
            )
            patterns = 2 * _bitsets_to_integers(block, bit_planes, np.uint8) + labels
            np.add.at(
                histogram, (leaves << 8) + _take_unchecked(patterns, rows), row_weights
            )
        for candidate, histogram in enumerate(single_histograms):
            if candidate >= n_single.min():
                active_indices = np.flatnonzero(
                    _take_unchecked(n_single > candidate, leaves)
                )
                rows, leaves, row_weights = (
                    _take_unchecked(values, active_indices)
                    for values in (rows, leaves, row_weights)
                )
            cells = _take_unchecked(
                block.cells,
                _take_unchecked(features[:, candidate] * len(labels), leaves) + rows,
            )
            histogram += np.bincount(
                leaves * (2 * n_bins) + cells, row_weights, len(histogram)
            )

    counts = np.zeros((n_leaves, n_candidates, 2 * n_bins), np.uint32)
    for histogram, group in zip(joint_histograms, groups):
        marginal_counts = (_IN_BIN @ histogram.reshape(n_leaves, -1, 2)).reshape(
            n_leaves, -1, 4
        )
        counts[:, group, :4] = marginal_counts[:, : n_candidates - group.start]
    for candidate, histogram in enumerate(single_histograms):
        counts[n_single > candidate, candidate] = histogram.reshape(n_leaves, -1)[
            n_single > candidate
        ]
    return counts


def _select_splits_by_gini(counts: np.ndarray, features: np.ndarray) -> dict:
    """Select the split per leaf that most reduces label variance (half the Gini impurity)."""
    left = counts.cumsum(axis=2)
    right = left[:, :, -1:] - left
    n_left, n_right = (
        (side[..., 0] + side[..., 1]).astype(float) for side in (left, right)
    )
    mean_diff = left[..., 1] / np.maximum(n_left, 1) - right[..., 1] / np.maximum(
        n_right, 1
    )
    gains = n_left * n_right * (mean_diff / np.maximum(n_left + n_right, 1)) ** 2
    leaf = np.arange(len(gains))
    best_candidate, split_bin = np.divmod(
        gains.reshape(len(gains), -1).argmax(axis=1), gains.shape[2]
    )
    sizes = np.hstack(
        [left[leaf, best_candidate, split_bin], right[leaf, best_candidate, split_bin]]
    )
    gain = gains[leaf, best_candidate, split_bin]
    return {
        "feature": features[leaf, best_candidate],
        "bin": split_bin,
        "gain": gain,
        "sizes": sizes.tolist(),
    }


def _split_leaves(
    tree: Tree,
    should_split: np.ndarray,
    feature: np.ndarray,
    split_bin: np.ndarray,
    gain: np.ndarray,
    sizes: np.ndarray,
) -> Tree:
    """Split the selected active leaves. Children that contain both classes become active."""
    parents = tree.growing[should_split]
    child_sizes = sizes[should_split].reshape(-1, 2)
    children = len(tree.left) + np.arange(len(child_sizes))
    new_tree = Tree(
        feature=np.pad(tree.feature, (0, len(child_sizes))),
        bin=np.pad(tree.bin, (0, len(child_sizes))),
        left=np.concatenate([tree.left, children]),
        gain=np.pad(tree.gain, (0, len(child_sizes))),
        sizes=np.concatenate([tree.sizes, child_sizes]),
        growing=children[child_sizes.all(axis=1)],
        depth=tree.depth + 1,
    )
    new_tree.sizes[tree.growing] = sizes.sum(axis=1)
    new_tree.feature[parents], new_tree.bin[parents] = (
        feature[should_split],
        split_bin[should_split],
    )
    new_tree.left[parents], new_tree.gain[parents] = children[::2], gain[should_split]
    return new_tree
