"""Executor-side computation of isolation tree path lengths for one Arrow batch.

A forest is compiled once into plain arrays, which are broadcast. Feature values are replaced by
their rank among the forest's thresholds, so every split is an integer comparison.

Isolation trees are unbalanced: a tree's 64 largest leaves cover about 90% of rows. These leaves
are found without traversal. Each is a bounding box assigned one bit in the tree's bitmask, and a
per-feature lookup table maps each rank to the bitmask of the boxes that contain it. A bitwise AND
across features yields the bit of the row's leaf (based on Lucchese et al., "QuickScorer", SIGIR
2015). If no bit is set, scoring falls back to traversal from the root. Both methods are exact.
"""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

# Euler's constant, to the precision that stored models were calibrated with.
EULER_GAMMA = 0.5772156649

_MAX_BOXES = 64

# Block sizes chosen to keep the working arrays in the CPU cache.
_TREES_PER_BLOCK = 32
_ROWS_PER_BLOCK = 500


def expected_path_length(n_rows: np.ndarray | int) -> np.ndarray:
    """Return the mean number of additional splits needed to isolate one of ``n_rows`` rows."""
    m = np.maximum(n_rows, 2.0)
    estimate = 2 * (np.log(m - 1) + EULER_GAMMA) - 2 * (m - 1) / m
    return np.where(np.greater(n_rows, 2), estimate, np.equal(n_rows, 2))


def compile_forest(trees: pa.ListArray, n_features: int) -> SimpleNamespace:
    """Compile stored trees into the arrays used by ``sum_path_lengths``."""
    nodes = _level_order(trees)
    nodes.rank, thresholds = np.zeros_like(nodes.left), []
    for feature in range(n_features):
        uses_feature = nodes.feature == feature
        distinct, nodes.rank[uses_feature] = np.unique_inverse(
            nodes.threshold[uses_feature]
        )
        thresholds.append(distinct)

    # Pack each node into one word: left child (32 bits), complement of the threshold rank (24)
    # and feature (8). Adding a greater rank carries into the child bits, selecting the right child.
    # A leaf is its own left child.
    packed = nodes.left << 32 | (0xFFFFFF - nodes.rank) << 8 | nodes.feature
    return SimpleNamespace(
        thresholds=thresholds,
        words=np.where(nodes.is_leaf, np.arange(len(packed)) << 32, packed),
        path_lengths=nodes.depth + expected_path_length(nodes.n_rows),
        depth=nodes.depth[-1],
        blocks=_build_box_tables(
            nodes, len(trees), [len(splits) + 1 for splits in thresholds]
        ),
    )


def sum_path_lengths(forest: SimpleNamespace, features: np.ndarray) -> np.ndarray:
    """Sum each row's path lengths over all trees. ``features`` has shape (n_features, n_rows)."""
    ranks = np.array(list(map(np.searchsorted, forest.thresholds, features)))
    shifted_ranks = np.ascontiguousarray(ranks.T) << 8
    sums = np.zeros(features.shape[1])
    for roots, lookups, box_lengths in forest.blocks:
        box_offsets = np.arange(len(roots)) * (_MAX_BOXES + 1)
        box = np.empty((len(sums), len(roots)), np.uint8)
        for start in range(0, len(sums), _ROWS_PER_BLOCK):
            rows = slice(start, start + _ROWS_PER_BLOCK)
            box[rows] = _find_boxes(lookups, ranks[:, rows])
            sums[rows] += box_lengths.take(box[rows] + box_offsets).sum(axis=1)
        row, tree = np.divmod(np.flatnonzero(box == _MAX_BOXES), len(roots))
        sums += np.bincount(
            row, _traverse_trees(forest, shifted_ranks, row, roots[tree]), len(sums)
        )
    return sums


def _find_boxes(
    lookups: list[tuple[np.ndarray, np.ndarray]], ranks: np.ndarray
) -> np.ndarray:
    """Return the index of the box containing each row in each tree, or 64 if there is none."""
    feature_masks = (
        table.take(rank_to_index.take(rank), axis=0)
        for (rank_to_index, table), rank in zip(lookups, ranks, strict=True)
    )
    mask = next(feature_masks)
    for feature_mask in feature_masks:
        mask &= feature_mask
    # Count trailing zeros: subtracting 1 sets only the bits below the set bit, or all 64 if none.
    mask -= 1
    return np.bitwise_count(mask)


def _traverse_trees(
    forest: SimpleNamespace,
    shifted_ranks: np.ndarray,
    row: np.ndarray,
    node: np.ndarray,
) -> np.ndarray:
    """Traverse from each row's start node to a leaf, level by level, and return path lengths."""
    row_offsets = row * shifted_ranks.shape[1]
    for _ in range(forest.depth):
        # Indices are always in range; "wrap" only selects NumPy's cheapest bounds check.
        word = forest.words.take(node, mode="wrap")
        node = shifted_ranks.take((word & 0xFF) + row_offsets, mode="wrap")
        node += word
        node >>= 32
    return forest.path_lengths.take(node)


def _level_order(trees: pa.ListArray) -> SimpleNamespace:
    """Return all forest nodes in breadth-first order, with roots first and siblings adjacent."""
    flat_nodes = trees.flatten()
    sizes = trees.value_lengths().to_numpy()
    feature, threshold, left, right, n_rows = (
        flat_nodes.field(name).to_numpy(zero_copy_only=False)
        for name in ("feature", "threshold", "left_child", "right_child", "n_rows")
    )
    roots = np.cumsum(sizes) - sizes
    tree = np.repeat(np.arange(len(trees)), sizes)
    children = np.column_stack([left, right]) + roots[tree, np.newaxis]
    levels = [roots]
    while len(internal_nodes := levels[-1][feature[levels[-1]] >= 0]):
        if sum(map(len, levels)) > len(flat_nodes):
            raise ValueError("the stored nodes do not form trees")
        levels.append(children[internal_nodes].ravel())

    order = np.concatenate(levels)
    is_leaf = feature[order] < 0
    return SimpleNamespace(
        tree=tree[order],
        depth=np.repeat(np.arange(len(levels)), list(map(len, levels))),
        feature=feature[order],
        threshold=threshold[order],
        n_rows=n_rows[order],
        is_leaf=is_leaf,
        left=len(trees) + 2 * np.cumsum(~is_leaf) - 2,
        parent=np.concatenate(
            [np.arange(len(trees)), np.flatnonzero(~is_leaf).repeat(2)]
        ),
    )


def _build_box_tables(
    nodes: SimpleNamespace, n_trees: int, n_ranks: list[int]
) -> list[tuple]:
    """Build the roots, per-feature lookups and box path lengths for each block of trees."""
    leaves = np.flatnonzero(nodes.is_leaf)
    leaves = leaves[np.lexsort([-nodes.n_rows[leaves], nodes.tree[leaves]])]
    box = np.arange(len(leaves)) - nodes.tree[leaves].searchsorted(nodes.tree[leaves])
    leaves = leaves[box < _MAX_BOXES]
    box = box[box < _MAX_BOXES]
    low, high = _rank_bounds(nodes, leaves, n_ranks)
    path_lengths = nodes.depth[leaves] + expected_path_length(nodes.n_rows[leaves])

    blocks = []
    for roots in np.array_split(np.arange(n_trees), -(-n_trees // _TREES_PER_BLOCK)):
        in_block = np.isin(nodes.tree[leaves], roots)
        tree, bit = nodes.tree[leaves[in_block]] - roots[0], 1 << box[in_block].astype(
            np.uint64
        )
        lookups = [
            _build_rank_lookup(starts, ends, tree, bit, rank_count)
            for starts, ends, rank_count in zip(
                low[:, in_block], high[:, in_block], n_ranks, strict=True
            )
        ]
        box_lengths = np.zeros((len(roots), _MAX_BOXES + 1))
        box_lengths[tree, box[in_block]] = path_lengths[in_block]
        blocks.append((roots, lookups, box_lengths))
    return blocks


def _build_rank_lookup(
    starts: np.ndarray,
    ends: np.ndarray,
    tree: np.ndarray,
    bit: np.ndarray,
    n_ranks: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Build one feature's rank-to-index map and the table of per-tree box bitmasks it indexes."""
    edges = np.unique(np.concatenate([[0], starts, ends]))
    toggles = np.zeros((len(edges), tree.max() + 1), np.uint64)
    for edge in (starts, ends):
        np.bitwise_xor.at(toggles, (edges.searchsorted(edge), tree), bit)
    rank_to_index = np.arange(len(edges), dtype=np.int16).repeat(
        np.diff(edges, append=n_ranks)
    )
    return rank_to_index, np.bitwise_xor.accumulate(toggles)


def _rank_bounds(
    nodes: SimpleNamespace, leaves: np.ndarray, n_ranks: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open rank interval ``[low, high)`` that reaches each leaf, per feature."""
    high = np.repeat(np.vstack(n_ranks), len(leaves), axis=1)
    low, node = np.zeros_like(high), leaves
    for _ in range(nodes.depth[-1]):
        parent = nodes.parent[node]
        is_left = node == nodes.left[parent]
        for bound, tighten, side in (
            (high, np.minimum, is_left),
            (low, np.maximum, ~is_left),
        ):
            leaf = np.flatnonzero(side & (node != parent))
            idx = nodes.feature[parent[leaf]], leaf
            bound[idx] = tighten(bound[idx], nodes.rank[parent[leaf]] + 1)
        node = parent
    return low, np.maximum(low, high)
