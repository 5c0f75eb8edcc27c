"""Array-based regression trees and histogram-based split finding."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lotwise.models.histograms import Histogram, segmented_cumsum, find_runs
from lotwise.models.training_set import hash_uniform

# Node states: final, to be split in the next pass, or small enough for a single task to grow its subtree.
CLOSED, OPEN, HANDED_OFF = range(3)

# Rows go to node ``left`` if their ``feature`` bin is at most ``cut``, else to ``left + 1``. Leaves have ``left == 0``.
NODE = np.dtype(
    [("value", "f8"), ("left", "i4"), ("feature", "u2"), ("cut", "u4"), ("state", "u1")]
)
# ``path`` is the heap index (root 1, children 2p and 2p + 1), independent of which task grows the node.
GROWING_NODE = np.dtype([*NODE.descr, ("path", "i8"), ("weight", "f8"), ("gain", "f8")])
SPLIT = np.dtype(
    [
        ("node", "i8"),
        ("feature", "i8"),
        ("cut", "i8"),
        ("gain", "f8"),
        ("weights", "f8", 2),
        ("totals", "f8", 2),
    ]
)

# Batch size that fits in the CPU cache, and the row count below which per-feature loops aren't worth the overhead.
_ROWS_AT_ONCE, _FEW_ROWS = 1 << 14, 1 << 11


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. Setting ``huber_threshold`` switches from squared loss to Huber loss.

    A feature with up to ``bins`` distinct values can be split between any two of them; higher-cardinality features
    are split at ``bins`` quantiles. Histogram size and the model's list of bin edges grow with this setting.
    """

    max_depth: int = 30
    min_leaf: int = 1
    min_split: int = 2
    feature_share: float = 1.0
    max_leaves: int | None = None
    huber_threshold: float | None = None
    seed: int = 0
    bins: int = 256

    @property
    def splittable_weight(self) -> int:
        return max(self.min_split, 2 * self.min_leaf)


class Rows(NamedTuple):
    bins: np.ndarray
    target: np.ndarray
    weight: np.ndarray

    def take(self, indices: np.ndarray) -> Rows:
        return Rows(*(take_rows(column, indices) for column in self))


def take_rows(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select rows, preserving memory layout. Indices must be in range, as bounds checks would double the runtime."""
    if array.flags.f_contiguous:
        return array.T.take(indices, axis=-1, mode="clip").T
    return array.take(indices, axis=0, mode="clip")


def create_root() -> np.ndarray:
    root = np.zeros(1, GROWING_NODE)
    root["state"], root["path"] = OPEN, 1
    return root


def finalize_tree(tree: np.ndarray) -> np.ndarray:
    return tree[list(NODE.names)].astype(NODE)


def find_leaves(
    tree: np.ndarray, bins: np.ndarray, start: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf index for each row."""
    if start is None and len(tree) < 256 and len(bins) >= _FEW_ROWS:
        return _find_leaves_columnwise(tree, bins)
    # Leaves point to themselves, so finished rows only need filtering out once enough have accumulated.
    row_stride, feature_stride = (
        (1, len(bins)) if bins.flags.f_contiguous else (bins.shape[1], 1)
    )
    is_internal = tree["left"] > 0
    feature_offsets = tree["feature"].astype(np.intp) * feature_stride
    left = np.where(is_internal, tree["left"], np.arange(len(tree)))
    thresholds = np.where(is_internal, tree["cut"], np.iinfo(bins.dtype).max).astype(
        bins.dtype
    )
    row_nodes = np.zeros(len(bins), np.intp) if start is None else start
    flat_bins = bins.ravel("A")
    for batch_start in range(0, len(row_nodes), _ROWS_AT_ONCE):
        active = (
            batch_start
            + is_internal.take(
                row_nodes[batch_start : batch_start + _ROWS_AT_ONCE]
            ).nonzero()[0]
        )
        while len(active):
            node = row_nodes.take(active)
            row_offsets = active * row_stride
            while True:
                goes_right = take_rows(
                    flat_bins, row_offsets + take_rows(feature_offsets, node)
                ) > take_rows(thresholds, node)
                node = take_rows(left, node) + goes_right
                if 2 * np.count_nonzero(
                    still_active := take_rows(is_internal, node)
                ) <= len(node):
                    break
            row_nodes[active] = node
            active = active.compress(still_active)
    return row_nodes


def tree_values(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return take_rows(tree["value"], find_leaves(tree, bins))


def split_histogram(
    tree: np.ndarray, rows: Rows, row_nodes: np.ndarray, settings: TreeSettings
) -> Histogram:
    """Sum weights and weighted targets by open node, feature and bin. ``row_nodes`` holds each row's current node."""
    is_open = tree["state"] == OPEN
    features = rows.bins.shape[1]
    bins = settings.bins
    nodes = np.count_nonzero(is_open)
    rank = is_open.cumsum() - 1
    num_active = (
        len(row_nodes)
        if (is_open | (tree["left"] > 0)).all()
        else np.count_nonzero(take_rows(is_open, row_nodes))
    )
    is_sparse = nodes * bins > 2 * num_active
    if num_active < len(row_nodes) and (
        is_sparse or 3 * num_active < 2 * len(row_nodes)
    ):
        active = take_rows(is_open, row_nodes).nonzero()[0]
        rows, row_nodes = rows.take(active), row_nodes[active]
    if is_sparse:
        keys = (
            rows.bins
            + np.arange(features) * bins
            + (rank.take(row_nodes) * (features * bins))[:, None]
        )
        row_stats = _pack_weighted_targets(rows, settings)
        weights = row_stats.real.repeat(features)
        totals = row_stats.imag.repeat(features)
        return Histogram.tally(features * bins, keys.ravel(), weights, totals)
    # Dense case: accumulate one feature bundle at a time to keep its histogram in the CPU cache. The few rows in
    # closed nodes go to a dummy node, which is cheaper than filtering them out.
    bundles = list(_bundle_features(rows.bins))
    stride = max(math.prod(sizes.values()) for sizes, _ in bundles)
    joint_hists = np.zeros((len(bundles), nodes + 1, stride), complex)
    node_offsets = np.where(is_open, rank, nodes) * stride
    node_offsets = node_offsets.astype(np.min_scalar_type(joint_hists[0].size))
    for start in range(0, len(row_nodes), _ROWS_AT_ONCE):
        batch = slice(start, start + _ROWS_AT_ONCE)
        offsets = take_rows(node_offsets, row_nodes[batch])
        row_stats = _pack_weighted_targets(
            Rows(*(column[batch] for column in rows)), settings
        )
        for (_, codes), joint_hist in zip(bundles, joint_hists):
            np.add.at(
                joint_hist.reshape(-1),
                (offsets + codes[batch]).astype(np.intp),
                row_stats,
            )
    sums = np.zeros((nodes, features, bins), complex)
    for (sizes, _), joint_hist in zip(bundles, joint_hists):
        joint_hist = joint_hist[:nodes, : math.prod(sizes.values())]
        for feature, size in sizes.items():
            joint_hist = joint_hist.reshape(nodes, size, -1)
            sums[:, feature, :size], joint_hist = joint_hist.sum(
                axis=2
            ), joint_hist.sum(axis=1)
    nonempty_cells = np.flatnonzero(sums.real > 0)
    cell_sums = sums.take(nonempty_cells)
    return Histogram(
        features * bins, nonempty_cells, cell_sums.real.copy(), cell_sums.imag.copy()
    )


def best_splits(
    tree: np.ndarray, histogram: Histogram, settings: TreeSettings
) -> np.ndarray:
    """Return the valid split that most reduces squared error for each histogram node, with gain 0 if none does."""
    width, keys, weights, totals = histogram
    features = width // settings.bins
    bins = settings.bins
    starts, lengths = find_runs(keys // bins)
    left_weight, weight = segmented_cumsum(weights, starts, lengths)
    left_total, total = segmented_cumsum(totals, starts, lengths)
    right_weight = weight - left_weight
    right_total = total - left_total
    node_starts = starts[::features]
    nodes = (tree["state"] == OPEN).nonzero()[0][keys[node_starts] // width]

    multipliers = (
        _gain_multipliers(tree, nodes, features, settings).ravel().repeat(lengths)
    )
    gain = _split_gain(left_weight, left_total, weight, total, multipliers, settings)

    max_gain = np.maximum.reduceat(gain, node_starts).repeat(
        lengths.reshape(-1, features).sum(axis=1)
    )
    max_indices = (gain == max_gain).nonzero()[0]
    best = max_indices[max_indices.searchsorted(node_starts)]
    splits = np.zeros(len(nodes), SPLIT)
    splits["node"], splits["feature"], splits["gain"] = (
        nodes,
        keys[best] % width // bins,
        gain[best],
    )
    splits["cut"] = (keys[best] + keys.take(best + 1, mode="clip")) // 2 % bins
    splits["weights"].T[:] = left_weight[best], right_weight[best]
    splits["totals"].T[:] = left_total[best], right_total[best]
    return splits


def best_splits_per_variant(
    tree: np.ndarray, histogram: Histogram, variants: Sequence[TreeSettings]
) -> np.ndarray:
    """Return one column of ``best_splits`` per variant. Variants may differ only in ``min_leaf`` and ``min_split``.

    Splits that are optimal under looser constraints are reused for any stricter constraints they also satisfy.
    """
    columns, cache = [], []
    for settings in variants:
        min_sizes = np.array([settings.min_leaf, settings.min_split])
        splits = next(
            (
                cached
                for cached, low, high in cache
                if ((low <= min_sizes) & (min_sizes <= high)).all()
            ),
            None,
        )
        if splits is None:
            splits = best_splits(tree, histogram, settings)
            weights = splits["weights"][splits["gain"] > 0]
            cache.append(
                (
                    splits,
                    min_sizes,
                    np.array(
                        [
                            weights.min(initial=np.inf),
                            weights.sum(axis=1).min(initial=np.inf),
                        ]
                    ),
                )
            )
        columns.append(splits)
    return np.stack(columns, axis=1, dtype=SPLIT)


def best_splits_from_rows(
    tree: np.ndarray, rows: Rows, row_nodes: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """Compute the same splits as ``best_splits`` directly from all rows of the open nodes.

    Deep nodes hold few rows that share most feature values, so only thresholds between distinct values are evaluated.
    """
    is_open = tree["state"] == OPEN
    if len(row_nodes) < _FEW_ROWS or np.count_nonzero(is_open) * settings.bins <= len(
        row_nodes
    ):
        return best_splits(
            tree, split_histogram(tree, rows, row_nodes, settings), settings
        )
    nodes = is_open.nonzero()[0]
    node = (is_open.cumsum() - 1).take(row_nodes)
    row_stats = _pack_weighted_targets(rows, settings)
    node_sums, best_left = np.zeros((2, len(nodes)), complex)
    np.add.at(node_sums, node, row_stats)
    prefix_sums = node_sums.cumsum() - node_sums
    multipliers = _gain_multipliers(tree, nodes, rows.bins.shape[1], settings)
    splits = np.zeros(len(nodes), SPLIT)
    max_gain = np.zeros(len(nodes))
    for feature, column in enumerate(np.ascontiguousarray(rows.bins.T)):
        bits = int(column.max()).bit_length()
        cells, sums = _cumulative_cell_sums(
            node << bits | column, len(nodes) << bits, row_stats
        )
        changed_bits = cells[1:] ^ cells[:-1]
        candidates = ((changed_bits > 0) & (changed_bits < 1 << bits)).nonzero()[0]
        node_idx = cells.take(candidates) >> bits
        left = sums.take(candidates) - prefix_sums.take(node_idx)
        parent = node_sums.take(node_idx)
        prev_gain = max_gain.take(node_idx)
        gain = _split_gain(
            left.real,
            left.imag,
            parent.real,
            parent.imag,
            multipliers[:, feature].take(node_idx),
            settings,
        )
        np.maximum.at(max_gain, node_idx, gain)
        best = ((gain > prev_gain) & (gain == max_gain.take(node_idx))).nonzero()[0]
        best = best[find_runs(node_idx[best])[0]]
        improved, cut = node_idx[best], candidates[best]
        splits["feature"][improved], splits["cut"][improved] = feature, (
            cells[cut] + cells[cut + 1]
        ) // 2 - (improved << bits)
        best_left[improved] = left[best]
    child_sums = np.column_stack([best_left, node_sums - best_left])
    splits["node"], splits["gain"], splits["weights"], splits["totals"] = (
        nodes,
        max_gain,
        child_sums.real,
        child_sums.imag,
    )
    return splits


def apply_splits(
    tree: np.ndarray, splits: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """Close the open nodes and append children for splits with positive gain, marking splittable children as open."""
    accepted = splits[splits["gain"] > 0]
    new_tree = np.zeros(len(tree) + 2 * len(accepted), GROWING_NODE)
    parents = new_tree[: len(tree)]
    children = new_tree[len(tree) :]
    parents[:] = tree
    parents["state"][parents["state"] == OPEN] = CLOSED
    parents["value"][splits["node"]] = splits["totals"].sum(axis=1) / splits[
        "weights"
    ].sum(axis=1)
    parents["left"][accepted["node"]] = np.arange(len(tree), len(new_tree), 2)
    for field in ("feature", "cut", "gain"):
        parents[field][accepted["node"]] = accepted[field]
    children["path"] = (2 * parents["path"][accepted["node"], None] + (0, 1)).ravel()
    children["weight"] = accepted["weights"].ravel()
    children["value"] = (accepted["totals"] / accepted["weights"]).ravel()
    meets_min_weight = children["weight"] >= settings.splittable_weight
    children["state"][
        meets_min_weight & (children["path"] < 2**settings.max_depth)
    ] = OPEN
    if settings.max_leaves:
        new_tree["state"][
            ~np.isin(
                np.arange(len(new_tree)),
                select_nodes_best_first(new_tree, settings.max_leaves - 1),
            )
        ] = CLOSED
    return new_tree


def select_nodes_best_first(tree: np.ndarray, max_leaves: int) -> list[int]:
    """Select nodes by repeatedly expanding the highest-gain split, up to ``max_leaves`` leaves."""
    left = tree["left"].tolist()
    gain = tree["gain"].tolist()
    selected, heap = [0], [(-gain[0], 0)]
    while heap and len(selected) < 2 * max_leaves - 1:
        _, node = heapq.heappop(heap)
        for child in (left[node], left[node] + 1) if left[node] else ():
            selected.append(child)
            heapq.heappush(heap, (-gain[child], child))
    return sorted(selected)


def prune_to_nodes(tree: np.ndarray, nodes: list[int]) -> np.ndarray:
    pruned = tree[nodes]
    pruned["left"] = np.where(
        np.isin(pruned["left"], nodes), np.searchsorted(nodes, pruned["left"]), 0
    )
    return pruned


def attach_subtree(tree: np.ndarray, node: int, subtree: np.ndarray) -> np.ndarray:
    """Replace ``node`` with a separately grown subtree."""
    subtree = subtree.copy()
    subtree["left"][subtree["left"] > 0] += len(tree) - 1
    merged = np.concatenate([tree, subtree[1:]])
    merged[node] = subtree[0]
    return merged


def _find_leaves_columnwise(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Find leaves by comparing whole columns at each node, which beats per-row lookups when node IDs fit in a byte."""
    row_nodes = np.zeros(len(bins), np.uint8)
    internal_nodes = tree["left"].nonzero()[0]
    columns = {
        feature: np.ascontiguousarray(bins[:, feature])
        for feature in set(tree["feature"][internal_nodes].tolist())
    }
    for node, (left, feature, threshold) in zip(
        internal_nodes.tolist(),
        tree[["left", "feature", "cut"]][internal_nodes].tolist(),
    ):
        row_nodes += (row_nodes == node).view(np.uint8) * (
            (columns[feature] > threshold).view(np.uint8) + (left - node)
        )
    return row_nodes.astype(np.intp)


def _pack_weighted_targets(rows: Rows, settings: TreeSettings) -> np.ndarray:
    """Pack each row's weight and weighted target into a complex number so both can be summed in one pass."""
    threshold = settings.huber_threshold
    row_stats = np.empty(len(rows.target), complex)
    row_stats.real = weight = rows.weight.astype(float, copy=False)
    np.multiply(
        weight,
        rows.target if threshold is None else rows.target.clip(-threshold, threshold),
        out=row_stats.imag,
    )
    return row_stats


def _bundle_features(bins: np.ndarray) -> Iterator[tuple[dict[int, int], np.ndarray]]:
    """Bundle features whose combined bins fit in one byte. Yield per-feature bin counts and per-row joint codes."""
    columns = np.ascontiguousarray(bins.T)
    sizes = {}
    codes = None
    for size, feature in sorted(
        (int(max_bin) + 1, feature)
        for feature, max_bin in enumerate(columns.max(axis=1))
    ):
        if sizes and size * math.prod(sizes.values()) > 255:
            yield sizes, codes
            sizes = {}
        codes = codes * size + columns[feature] if sizes else columns[feature]
        sizes[feature] = size
    yield sizes, codes


def _gain_multipliers(
    tree: np.ndarray, nodes: np.ndarray, features: int, settings: TreeSettings
) -> np.ndarray:
    """Return gain multipliers for feature subsampling and tie-breaking, using one random draw per node and feature."""
    draws = hash_uniform(
        tree["path"][nodes, None] * features + np.arange(features), settings.seed
    )
    num_sampled = max(1, int(settings.feature_share * features))
    return (
        num_sampled == features or draws <= np.sort(draws)[:, [num_sampled - 1]]
    ) * (1 + 1e-9 * draws)


def _split_gain(
    left_weight,
    left_total,
    weight,
    total,
    multipliers: np.ndarray,
    settings: TreeSettings,
) -> np.ndarray:
    right_weight = weight - left_weight
    mean_diff = left_total / left_weight - (total - left_total) / np.maximum(
        right_weight, 1
    )
    gain = mean_diff * mean_diff * (left_weight * right_weight / weight) * multipliers
    gain *= (np.minimum(left_weight, right_weight) >= settings.min_leaf) & (
        weight >= settings.min_split
    )
    return gain


def _cumulative_cell_sums(
    cells: np.ndarray, num_cells: int, row_stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted non-empty cells, possibly with duplicates, and the cumulative sum of their ``row_stats``."""
    if num_cells <= 2 * len(cells):
        cell_sums = np.zeros(num_cells, complex)
        np.add.at(cell_sums, cells, row_stats)
        nonempty_cells = (cell_sums.real > 0).nonzero()[0]
        return nonempty_cells, cell_sums.take(nonempty_cells).cumsum()
    bits = len(cells).bit_length()
    packed = np.sort(cells << bits | np.arange(len(cells)))
    return packed >> bits, row_stats.take(packed & ((1 << bits) - 1)).cumsum()
