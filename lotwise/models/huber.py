"""Residual quantiles and Huber leaf values, computed from histograms that can be merged across tasks."""

from __future__ import annotations

import numpy as np

from lotwise.models.histograms import Histogram, segmented_cumsum, find_runs

# Bin width grows with the residual, at about 1/128 of its magnitude. Each bin is represented by its exact mean.
_RESOLUTION = 128
_NUM_CELLS = 1 << 14

LEAF_VALUE = np.dtype([("node", "i8"), ("value", "f8")])


def residual_histogram(node_ids: np.ndarray | int, residuals: np.ndarray) -> Histogram:
    scaled = np.arcsinh(residuals)
    scaled *= _RESOLUTION
    bins = np.rint(scaled, out=scaled).astype(np.int64)
    # Within the observed bin range, keys are usually dense enough to use bincount instead of sorting.
    min_bin = bins.min(initial=0)
    num_bins = bins.max(initial=0) - min_bin + 1
    bins += node_ids * num_bins - min_bin
    _, keys, *sums = Histogram.tally(num_bins, bins, None, residuals)
    return Histogram(
        _NUM_CELLS,
        keys // num_bins * _NUM_CELLS + keys % num_bins + min_bin + _NUM_CELLS // 2,
        *sums,
    )


def node_quantiles(histogram: Histogram, probability: float) -> np.ndarray:
    """Return each node's approximate residual quantile at the given probability."""
    starts, lengths = find_runs(histogram.keys // _NUM_CELLS)
    cumulative_weights, node_weights = segmented_cumsum(
        histogram.weights, starts, lengths
    )
    candidate_indices = (cumulative_weights >= probability * node_weights).nonzero()[0]
    quantile_indices = candidate_indices[candidate_indices.searchsorted(starts)]
    return np.rint(
        histogram.totals[quantile_indices] / histogram.weights[quantile_indices]
    )


def leaf_values(histogram: Histogram, threshold: float) -> np.ndarray:
    """Return each leaf's median residual plus the mean clipped deviation from that median (Friedman, 2001)."""
    _, keys, weights, totals = histogram
    starts, lengths = find_runs(keys // _NUM_CELLS)
    medians = node_quantiles(histogram, 0.5)
    clipped_deviations = (totals - weights * medians.repeat(lengths)).clip(
        -threshold * weights, threshold * weights
    )
    leaves = np.zeros(len(starts), LEAF_VALUE)
    leaves["node"] = keys[starts] // _NUM_CELLS
    leaves["value"] = medians + np.add.reduceat(
        clipped_deviations, starts
    ) / np.add.reduceat(weights, starts)
    return leaves
