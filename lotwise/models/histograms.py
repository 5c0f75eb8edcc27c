"""Sparse per-node histograms and their distributed aggregation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD

from lotwise.models.compression import CompressedArray

# Each merge combines at most 16 partial histograms of at most 32 nodes each.
_FAN_IN = 16
_SHARD_NODES = 32
# Batch shards, since processing one takes less time than launching a task.
_FEWEST_SHARDS_PER_TASK = 4
_MOST_SHARDS_PER_TASK = 128


class Histogram(NamedTuple):
    """The non-empty bins of a set of nodes, sorted by key. Bin ``b`` of the ``n``-th node has key ``n * width + b``."""

    width: int
    keys: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @classmethod
    def tally(
        cls,
        width: int,
        keys: np.ndarray,
        weights: np.ndarray | None,
        totals: np.ndarray,
    ) -> Histogram:
        """Sum weights and totals by key. Dense keys use ``bincount``; sparse keys are sorted with their indices.

        If ``weights`` is None, every entry has weight 1.
        """
        if keys.max(initial=0) <= 4 * len(keys):
            weight_sums = np.bincount(keys, weights)
            nonempty_keys = np.flatnonzero(weight_sums > 0)
            return cls(
                width,
                nonempty_keys,
                weight_sums[nonempty_keys].astype(float),
                np.bincount(keys, totals)[nonempty_keys],
            )
        weights = np.ones(len(keys)) if weights is None else weights
        index_bits = len(keys).bit_length()
        packed = np.sort(keys << index_bits | np.arange(len(keys)))
        order = packed & ((1 << index_bits) - 1)
        keys = packed >> index_bits
        starts, _ = find_runs(keys)
        sums = (
            np.add.reduceat(column[order], starts, dtype=float)
            for column in (weights, totals)
        )
        return cls(width, keys[starts], *sums)

    @classmethod
    def merge(cls, histograms: Iterable[Histogram]) -> Histogram:
        widths, *columns = zip(*histograms)
        return cls.tally(widths[0], *map(np.concatenate, columns))

    def shards(self) -> Iterator[tuple[int, Histogram]]:
        shard_ids = self.keys // (self.width * _SHARD_NODES)
        for start, length in zip(*find_runs(shard_ids)):
            yield int(shard_ids[start]), Histogram(
                self.width, *(column[start : start + length] for column in self[1:])
            )


class _PackedHistogram(NamedTuple):
    """A histogram compressed for shuffling, with delta-encoded keys."""

    width: int
    key_gaps: CompressedArray
    weights: CompressedArray
    totals: CompressedArray

    @classmethod
    def of(cls, histogram: Histogram) -> _PackedHistogram:
        width, keys, *sums = histogram
        return cls(width, *map(CompressedArray.of, (np.diff(keys, prepend=0), *sums)))

    def histogram(self) -> Histogram:
        return Histogram(
            self.width,
            self.key_gaps.array().cumsum(),
            self.weights.array(),
            self.totals.array(),
        )


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    bounds = is_boundary.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def segmented_cumsum(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each value, return the inclusive cumulative sum within its segment and the segment total."""
    sums = values.cumsum()
    sums -= (sums[starts] - values[starts]).repeat(lengths)
    return sums, sums[starts + lengths - 1].repeat(lengths)


def decide_on_histograms(
    blocks: RDD,
    build_histograms: Callable[[Any], Iterable[tuple[int, Histogram]]],
    evaluate: Callable[[int, Histogram], np.ndarray],
    num_nodes: int,
) -> dict[int, np.ndarray]:
    """Build per-model histograms for each block, merge them and ``evaluate`` a result per node, in one pass.

    Each shard is merged by tree aggregation, and only the results are collected. If ``num_nodes`` fits in a
    single shard, the partial histograms are collected and merged on the driver instead, to skip the final shuffle.
    An ensemble makes around a thousand passes, so each pass cleans up its shuffle files immediately.
    """

    def emit_shards(block) -> Iterator[tuple[tuple[int, int], _PackedHistogram]]:
        return (
            ((model, shard_id), _PackedHistogram.of(shard))
            for model, histogram in build_histograms(block)
            for shard_id, shard in histogram.shards()
        )

    partials = blocks.flatMap(emit_shards)
    num_shards = -(-num_nodes // _SHARD_NODES)
    max_useful_tasks = -(-num_shards // _FEWEST_SHARDS_PER_TASK)
    num_tasks = max(
        min(max_useful_tasks, blocks.context.defaultParallelism),
        num_shards // _MOST_SHARDS_PER_TASK,
    )
    partials_per_shard = blocks.getNumPartitions()
    if partials_per_shard > _FAN_IN:
        partials = partials.mapPartitionsWithIndex(
            lambda partition_id, pairs: (
                ((key, partition_id), partial) for key, partial in pairs
            )
        )
        while partials_per_shard > _FAN_IN:
            partials_per_shard = -(-partials_per_shard // _FAN_IN)
            rekeyed = partials.map(
                lambda pair: ((pair[0][0], pair[0][1] // _FAN_IN), pair[1])
            )
            partials = rekeyed.groupByKey(max(partials_per_shard, num_tasks)).mapValues(
                lambda packed_histograms: _PackedHistogram.of(
                    _merge_packed_histograms(packed_histograms)
                )
            )
        partials = partials.map(lambda pair: (pair[0][0], pair[1]))

    def evaluate_shard(group):
        (model, shard_id), packed_histograms = group
        return (
            model,
            shard_id,
            evaluate(model, _merge_packed_histograms(packed_histograms)),
        )

    needs_shuffle = num_nodes > _SHARD_NODES
    final_rdd = (
        partials.groupByKey(num_tasks, spread_evenly).map(evaluate_shard)
        if needs_shuffle
        else partials
    )
    shard_results = (
        final_rdd.collect()
        if needs_shuffle
        else map(evaluate_shard, _group_by_key(final_rdd.collect()).items())
    )
    final_rdd.cleanShuffleDependencies()
    results_by_model = _group_by_key(
        (model, result)
        for model, _, result in sorted(shard_results, key=lambda item: item[:2])
    )
    return {
        model: np.concatenate(results) for model, results in results_by_model.items()
    }


def spread_evenly(key: tuple[int, int]) -> int:
    """Partition (model, index) keys round-robin. There are often so few keys that hashing would leave tasks idle."""
    return key[0] * 7919 + key[1]


def _merge_packed_histograms(
    packed_histograms: Iterable[_PackedHistogram],
) -> Histogram:
    return Histogram.merge(packed.histogram() for packed in packed_histograms)


def _group_by_key(pairs: Iterable[tuple]) -> dict[Any, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
