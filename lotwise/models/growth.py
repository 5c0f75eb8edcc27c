"""Distributed training of multiple trees over partitioned rows, based on PLANET (Panda et al., 2009).

The upper levels of a tree (the top tree) are grown with one histogram pass per level, without shuffling rows.
A non-root node with a low row count can be handed off: its rows are shuffled to a single task, which grows
that subtree locally. Both strategies choose the same splits, so the threshold only affects performance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark import RDD

from lotwise.models import huber, trees
from lotwise.models.compression import CompressedArray
from lotwise.models.histograms import decide_on_histograms, find_runs, spread_evenly
from lotwise.models.trees import CLOSED, HANDED_OFF, OPEN, Rows, TreeSettings

MAX_SUBTREE_ROWS = 100_000
_SUBTREE_ROWS_PER_TASK = 500_000
# Top trees are held on the driver during training and sent to every task.
_MOST_CROWN_BYTES = 256 << 20
# The fields that determine how rows are routed to open nodes.
_STRUCTURE_FIELDS = ["left", "feature", "cut", "state"]

# Returns a block's training rows for one model's tree, or None if the block belongs to other models.
Sampler = Callable[[Any, int], Rows | None]
Settings = Mapping[int, TreeSettings]
Trees = dict[int, np.ndarray]


def grow_trees(
    blocks: RDD,
    sample: Sampler,
    settings: Settings,
    branch_rows: int,
    alike: Sequence[int] = (),
) -> Trees:
    """Grow one full tree per model. Trees are collected to the driver, so the settings must bound their size.

    Models with the same group ID in ``alike`` differ only in their minimum leaf and split sizes. They share all
    computation as long as their trees are identical.
    """
    top_trees = grow_top_trees(
        blocks, sample, settings, branch_rows, singly=False, alike=alike
    )
    full_trees = dict(top_trees)
    if any((top_tree["state"] == HANDED_OFF).any() for top_tree in top_trees.values()):
        subtrees = grow_branches(blocks, sample, settings, top_trees)
        for (model, node), subtree in sorted(subtrees.collect()):
            full_trees[model] = trees.attach_subtree(full_trees[model], node, subtree)
        subtrees.cleanShuffleDependencies()
    for model, tree in full_trees.items():
        if settings[model].max_leaves:
            full_trees[model] = trees.prune_to_nodes(
                tree, trees.select_nodes_best_first(tree, settings[model].max_leaves)
            )
    return {model: trees.finalize_tree(tree) for model, tree in full_trees.items()}


def grow_like(
    blocks: RDD,
    sample: Sampler,
    settings: TreeSettings,
    previous_stages: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Grow one tree with squared loss, returning a snapshot before each level and one of the final tree.

    A single pass speculatively builds histograms for all levels in ``previous_stages``. They remain valid while the
    new tree makes the same splits, so only the levels below the first difference need additional passes.
    """
    speculative_stages = dict(enumerate(previous_stages[:-1]))
    splits_by_level = (
        _find_splits(
            blocks,
            sample,
            dict.fromkeys(speculative_stages, settings),
            speculative_stages,
            (),
        )
        if speculative_stages
        else {}
    )
    stages = [trees.create_root()]
    while ((tree := stages[-1])["state"] == OPEN).any():
        level = len(stages) - 1
        if level not in speculative_stages or not np.array_equal(
            tree[_STRUCTURE_FIELDS], speculative_stages[level][_STRUCTURE_FIELDS]
        ):
            speculative_stages = {}
            splits_by_level = _find_splits(
                blocks, sample, {level: settings}, {level: tree}, ()
            )
        stages.append(
            trees.apply_splits(
                tree, splits_by_level.get(level, np.zeros(0, trees.SPLIT)), settings
            )
        )
    return stages


def grow_top_trees(
    blocks: RDD,
    sample: Sampler,
    settings: Settings,
    branch_rows: int,
    singly: bool,
    alike: Sequence[int] = (),
) -> Trees:
    """Split level by level until no open nodes remain. Nodes with weight up to ``branch_rows`` can be handed off.

    With ``singly``, nodes are handed off individually, which keeps the top of a deep tree small. Otherwise only whole
    levels are handed off: if a large node needs another pass anyway, that pass covers the small ones without a shuffle.
    """
    top_trees = {model: trees.create_root() for model in settings}
    while active_trees := {
        model: top_tree
        for model, top_tree in top_trees.items()
        if (top_tree["state"] == OPEN).any()
    }:
        if sum(top_tree.nbytes for top_tree in top_trees.values()) > _MOST_CROWN_BYTES:
            raise ValueError(
                "the trees are too large to grow together; limit their depth or raise branch_rows"
            )
        splits_by_model = _find_splits(blocks, sample, settings, active_trees, alike)
        tree_cache = {}
        for model, top_tree in active_trees.items():
            splits = splits_by_model.get(model, np.zeros(0, trees.SPLIT))
            splittable = splits["weights"] >= settings[model].splittable_weight
            cache_key = (
                (
                    alike[model],
                    top_tree.tobytes(),
                    splits.tobytes(),
                    splittable.tobytes(),
                )
                if alike
                else model
            )
            if cache_key not in tree_cache:
                tree_cache[cache_key] = _add_level(
                    top_tree, splits, settings[model], branch_rows, singly
                )
            top_trees[model] = tree_cache[cache_key]
    _update_huber_leaves(blocks, sample, settings, top_trees, alike)
    return top_trees


def grow_branches(
    blocks: RDD, sample: Sampler, settings: Settings, crowns: Trees
) -> RDD:
    """Shuffle the rows of each handed-off node to one task and grow its subtree there, keyed by (model, node)."""

    def emit_node_rows(
        block,
    ) -> Iterator[tuple[tuple[int, int], list[CompressedArray]]]:
        for model, top_tree in crowns.items():
            rows = sample(block, model)
            for node, indices in rows_by_leaf(top_tree, rows.bins) if rows else ():
                if top_tree["state"][node] == HANDED_OFF:
                    yield (model, node), [
                        CompressedArray.of(column) for column in rows.take(indices)
                    ]

    def build_subtree(group: tuple[tuple[int, int], Iterable[list[CompressedArray]]]):
        (model, node), chunks = group
        rows = Rows(
            *(
                np.concatenate([chunk.array() for chunk in column])
                for column in zip(*chunks)
            )
        )
        return (model, node), _grow_subtree(
            crowns[model][[node]], rows, settings[model]
        )

    node_weights = np.concatenate(
        [
            top_tree["weight"][top_tree["state"] == HANDED_OFF]
            for top_tree in crowns.values()
        ]
    )
    num_tasks = max(
        min(len(node_weights), blocks.context.defaultParallelism),
        int(node_weights.sum() // _SUBTREE_ROWS_PER_TASK),
        1,
    )
    return (
        blocks.flatMap(emit_node_rows)
        .groupByKey(num_tasks, spread_evenly)
        .map(build_subtree)
    )


def rows_by_leaf(
    tree: np.ndarray, bins: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    leaves = trees.find_leaves(tree, bins)
    order = leaves.astype(np.min_scalar_type(len(tree))).argsort(kind="stable")
    for start, length in zip(*find_runs(leaves[order])):
        yield int(leaves[order[start]]), order[start : start + length]


def _add_level(
    top_tree: np.ndarray,
    splits: np.ndarray,
    settings: TreeSettings,
    branch_rows: int,
    singly: bool,
) -> np.ndarray:
    expanded_tree = trees.apply_splits(top_tree, splits, settings)
    children = expanded_tree[len(top_tree) :]
    is_open = children["state"] == OPEN
    is_small = children["weight"] <= branch_rows
    saves_passes = is_open & (children["path"] < 2 ** (settings.max_depth - 1))
    if saves_passes.any() and (singly or is_small.all()):
        # With Huber loss, leaves are handed off too, since a leaf's value depends on the median of its rows.
        children["state"][
            is_small & (is_open | (settings.huber_threshold is not None))
        ] = HANDED_OFF
    return expanded_tree


def _group_by_shared_histogram(
    crowns: Trees, alike: Sequence[int]
) -> dict[int, list[int]]:
    """Group models that would have identical histograms, keyed by the first model in each group."""
    groups = {}
    for model, top_tree in crowns.items():
        groups.setdefault(
            (alike[model], top_tree.tobytes()) if alike else model, []
        ).append(model)
    return {group[0]: group for group in groups.values()}


def _find_splits(
    blocks: RDD,
    sample: Sampler,
    settings: Settings,
    active_trees: Trees,
    alike: Sequence[int],
) -> dict[int, np.ndarray]:
    groups = _group_by_shared_histogram(active_trees, alike)
    top_trees, group_settings = (
        {model: mapping[model] for model in groups}
        for mapping in (active_trees, settings)
    )

    def build_histograms(block):
        for model, top_tree in top_trees.items():
            if rows := sample(block, model):
                yield model, trees.split_histogram(
                    top_tree,
                    rows,
                    trees.find_leaves(top_tree, rows.bins),
                    group_settings[model],
                )

    def select_splits(model, histogram):
        return trees.best_splits_per_variant(
            top_trees[model], histogram, [settings[member] for member in groups[model]]
        )

    num_open_nodes = sum(
        int((top_tree["state"] == OPEN).sum()) for top_tree in top_trees.values()
    )
    splits_by_group = decide_on_histograms(
        blocks, build_histograms, select_splits, num_open_nodes
    )
    return {
        member: splits
        for model, columns in splits_by_group.items()
        for member, splits in zip(groups[model], columns.T)
    }


def _update_huber_leaves(
    blocks: RDD,
    sample: Sampler,
    settings: Settings,
    crowns: Trees,
    alike: Sequence[int],
) -> None:
    """Set the Huber values of leaves that were not handed off, in place, using one additional pass."""
    groups = _group_by_shared_histogram(crowns, alike)
    huber_trees = {
        model: crowns[model]
        for model in groups
        if settings[model].huber_threshold is not None
    }
    leaf_masks = {
        model: (top_tree["left"] == 0) & (top_tree["state"] != HANDED_OFF)
        for model, top_tree in huber_trees.items()
    }
    leaf_masks = {model: mask for model, mask in leaf_masks.items() if mask.any()}

    def build_histograms(block):
        for model, mask in leaf_masks.items():
            if rows := sample(block, model):
                node_ids = trees.find_leaves(huber_trees[model], rows.bins)
                residuals = rows.target
                if (huber_trees[model]["state"] == HANDED_OFF).any():
                    in_leaf = mask.take(node_ids)
                    node_ids = node_ids[in_leaf]
                    residuals = residuals[in_leaf]
                yield model, huber.residual_histogram(node_ids, residuals)

    def compute_leaf_values(model, histogram):
        return huber.leaf_values(histogram, settings[model].huber_threshold)

    if num_leaves := sum(int(mask.sum()) for mask in leaf_masks.values()):
        for model, leaves in decide_on_histograms(
            blocks, build_histograms, compute_leaf_values, num_leaves
        ).items():
            for member in groups[model]:
                crowns[member]["value"][leaves["node"]] = leaves["value"]


def _grow_subtree(
    subtree: np.ndarray, rows: Rows, settings: TreeSettings
) -> np.ndarray:
    subtree["state"] = np.where(subtree["path"] < 2**settings.max_depth, OPEN, CLOSED)
    completed_levels = []
    active_rows = rows
    node_ids = np.zeros(len(rows.target), np.intp)
    while (subtree["state"] == OPEN).any():
        expanded_tree = trees.apply_splits(
            subtree,
            trees.best_splits_from_rows(subtree, active_rows, node_ids, settings),
            settings,
        )
        node_ids = trees.find_leaves(expanded_tree, active_rows.bins, node_ids)
        if len(
            active_indices := (expanded_tree["state"] == OPEN)
            .take(node_ids)
            .nonzero()[0]
        ) < len(node_ids):
            active_rows = active_rows.take(active_indices)
            node_ids = node_ids.take(active_indices)
        # Carry only the newest level forward, unless max_leaves requires comparing nodes across all levels.
        num_completed = 0 if settings.max_leaves else len(subtree)
        parents = expanded_tree[:num_completed]
        subtree = expanded_tree[num_completed:]
        node_ids = node_ids - num_completed
        parents["left"][parents["left"] > 0] += sum(map(len, completed_levels))
        completed_levels.append(parents)
    subtree = np.concatenate([*completed_levels, subtree])
    if settings.huber_threshold is not None:
        histogram = huber.residual_histogram(
            trees.find_leaves(subtree, rows.bins), rows.target
        )
        leaves = huber.leaf_values(histogram, settings.huber_threshold)
        subtree["value"][leaves["node"]] = leaves["value"]
    return subtree
