"""Gradient-boosted trees with squared or Huber loss.

Fits in a batch are trained together and share every pass over the data. Cross-validation and learning curves
therefore need as many passes as a single fit, and a hyperparameter search needs that many per batch. Fits that
differ only in ``min_leaf`` and ``min_split`` are deduplicated for as long as their trees are identical: only the
first fit in each group, its leader, is computed.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache, cached_property, lru_cache, partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from lotwise.models import huber
from lotwise.models.base import CompactModel, Learner
from lotwise.models.growth import MAX_SUBTREE_ROWS, Trees, grow_trees
from lotwise.models.histograms import Histogram, decide_on_histograms
from lotwise.models.training_set import (
    Block,
    CheckpointedBlocks,
    Quantizer,
    TrainingSet,
    hash_uniform,
)
from lotwise.models.trees import NODE, Rows, TreeSettings, take_rows, tree_values
from lotwise.operators.splits import SEED, TrainingSubset
from lotwise.session import run_concurrently

# Each fit uses four bytes per row and its trees are sent to every task, so batches are capped by fit, node and
# residual count. Batches are as large as the caps allow, because each one launches its own tasks on every pass.
_BATCH_FITS = 1280
_BATCH_NODES = 1 << 19
_BATCH_RESIDUALS = 1 << 29
_BATCHES_AT_ONCE = 3
# Growing subtrees in single tasks shuffles each fit's rows for every tree. Above this, histogram passes are cheaper.
_MOST_SHUFFLED_ROWS = 1 << 21
# With many fits, the residuals are much larger than the input rows, so they are checkpointed less often.
_MANY_FITS, _STEPS_PER_LARGE_CHECKPOINT = 16, 30


@dataclass(frozen=True)
class BoostedTreesModel(CompactModel):
    grid: Quantizer
    trees: Sequence[np.ndarray]

    @property
    def features(self) -> Sequence[str]:
        return self.grid.features

    def predict_matrix(self, matrix: np.ndarray) -> np.ndarray:
        bins = self.grid.to_bins(matrix)
        return self.grid.from_steps(sum(tree_values(tree, bins) for tree in self.trees))

    def after(self, iterations: int) -> BoostedTreesModel:
        """Return the model truncated to ``iterations`` rounds. The first tree is the constant initial prediction."""
        return BoostedTreesModel(self.grid, self.trees[: iterations + 1])

    def describe(self) -> dict:
        return {
            "kind": "tree_sum",
            "grid": asdict(self.grid),
            "trees": [tree.tolist() for tree in self.trees],
        }


@dataclass(frozen=True)
class GradientBoosting(Learner):
    """Uses squared loss by default, or Huber loss with its threshold at the ``huber_quantile`` of absolute errors."""

    tree: TreeSettings
    iterations: int = 100
    rate: float = 0.1
    row_share: float = 1.0
    huber_quantile: float | None = None
    branch_rows: int = MAX_SUBTREE_ROWS

    def fit_each(
        self, data: TrainingSet, subsets: Sequence[TrainingSubset]
    ) -> list[BoostedTreesModel]:
        fits = [FitSpec(self, subset) for subset in subsets]
        iterations = self.iterations if data.count else 0
        return boost(data, fits, iterations, keep=range(len(fits))).models


class FitSpec(NamedTuple):
    settings: GradientBoosting
    selection: TrainingSubset

    @property
    def draw(self) -> tuple[TrainingSubset, float]:
        """The sample key. Fits with the same key train every tree on the same rows."""
        return self.selection, self.settings.row_share


class FitErrors(NamedTuple):
    """Training and validation mean squared errors; None for an empty split."""

    train_mse: float | None
    valid_mse: float | None


@dataclass
class _BlockState:
    """A block plus, for each leader fit, the residuals of all rows and the sample mask for the next tree.

    Fits with the same sample key share a mask, so processing them consecutively selects their rows only once.
    """

    block: Block
    residuals: dict[int, np.ndarray]
    drawn: dict[int, np.ndarray]
    _latest: _Sample | None = None

    def sample(self, model: int) -> _Sample:
        if self._latest is None or self._latest.drawn is not self.drawn[model]:
            self._latest = _Sample(self.block, self.drawn[model])
        return self._latest

    def drawn_residuals(self, model: int) -> np.ndarray:
        return take_rows(self.residuals[model], self.sample(model).positions).astype(
            float
        )


@dataclass
class _Sample:
    block: Block
    drawn: np.ndarray

    @cached_property
    def positions(self) -> np.ndarray:
        return self.drawn.nonzero()[0]

    @cached_property
    def bins(self) -> np.ndarray:
        return take_rows(self.block.features, self.positions)


class BoostingResult(NamedTuple):
    """The models for the requested fits, and the errors of all fits keyed by iteration."""

    models: list[BoostedTreesModel]
    errors: dict[int, list[FitErrors]]


def boost(
    data: TrainingSet,
    fits: Sequence[FitSpec],
    iterations: int,
    keep: Sequence[int] = (),
    measure: Collection[int] = (),
) -> BoostingResult:
    """Train a batch of fits, which must all use the same ``bins``.

    Return models for the fit indices in ``keep``, and the errors of all fits at the iterations in ``measure``.
    """
    (bins,) = {fit.settings.tree.bins for fit in fits}
    quantizer = data.grid(bins)
    trees_by_model = {model: [] for model in keep}
    errors = {}
    leaders = _first_occurrence_indices(map(_fit_group_key, fits))
    can_shuffle = len(fits) * data.count <= _MOST_SHUFFLED_ROWS
    max_subtree_rows = (
        min(fit.settings.branch_rows for fit in fits) if can_shuffle else 0
    )

    def init_state(tile: tuple[Sequence[int], Block]) -> _BlockState:
        models, block = tile
        get_mask = cache(lambda subset: subset.learns_from(block.ranks))
        masks = {model: get_mask(fits[model].selection) for model in models}
        return _BlockState(
            block._replace(target=None),
            dict.fromkeys(models, _downcast_residuals(block.target)),
            masks,
        )

    sample_ids = {
        sample_key: i
        for i, sample_key in enumerate(dict.fromkeys(fit.draw for fit in fits))
    }
    initial = data.tiles(
        quantizer,
        {leader: sample_ids[fits[leader].draw] for leader in leaders},
        len(fits),
    ).map(init_state)
    with (
        CheckpointedBlocks(initial, _STEPS_PER_LARGE_CHECKPOINT)
        if len(fits) > _MANY_FITS
        else CheckpointedBlocks(initial)
    ) as states:
        for iteration in range(iterations + 1):
            if iteration:
                trees = _fit_next_trees(
                    states, fits, leaders, iteration, max_subtree_rows
                )
            else:
                trees = _fit_initial_trees(states.blocks, fits, leaders)
            prev_leaders, leaders = leaders, _first_occurrence_indices(
                (leader, trees[i].tobytes()) for i, leader in enumerate(leaders)
            )
            steps = {
                model: (prev_leaders[model], trees[model], fits[model].draw)
                for model in sorted(set(leaders))
            }
            states.advance(
                partial(_update_residuals_and_resample, steps, SEED + iteration)
            )
            for model in keep:
                trees_by_model[model].append(trees[model])
            if iteration in measure:
                fit_errors = _compute_errors(states.blocks, fits, quantizer.step)
                errors[iteration] = [fit_errors[leader] for leader in leaders]
    return BoostingResult(
        [BoostedTreesModel(quantizer, trees) for trees in trees_by_model.values()],
        errors,
    )


def staged_errors(
    data: TrainingSet, fits: Sequence[FitSpec], stages: Collection[int]
) -> dict[int, list[FitErrors]]:
    """Return the errors of all fits at each iteration count in ``stages``, training in batches of bounded size."""
    max_leaves = max(min(2**fit.settings.tree.max_depth, data.count) for fit in fits)
    max_fits = max(_MANY_FITS, _BATCH_RESIDUALS // data.count)
    batch_size = max(1, min(_BATCH_FITS, _BATCH_NODES // (2 * max_leaves), max_fits))
    batch_size = math.ceil(len(fits) / math.ceil(len(fits) / batch_size))
    order = np.lexsort(
        (
            _first_occurrence_indices(map(_fit_group_key, fits)),
            _first_occurrence_indices(fit.draw for fit in fits),
        )
    )
    batches = (
        [fits[model] for model in order[i : i + batch_size]]
        for i in range(0, len(fits), batch_size)
    )
    jobs = (
        partial(boost, data, batch, max(stages), measure=stages) for batch in batches
    )
    results = run_concurrently(data.rows.sparkSession, *jobs, at_most=_BATCHES_AT_ONCE)
    errors_by_stage = {
        stage: [errors for result in results for errors in result.errors[stage]]
        for stage in stages
    }
    return {
        stage: [errors_by_stage[stage][i] for i in order.argsort()] for stage in stages
    }


def _fit_group_key(fit: FitSpec) -> FitSpec:
    return fit._replace(
        settings=replace(
            fit.settings, tree=replace(fit.settings.tree, min_leaf=1, min_split=2)
        )
    )


def _first_occurrence_indices(keys: Iterable[Hashable]) -> list[int]:
    """Return, for each key, the index of its first occurrence."""
    first_indices = {}
    return [first_indices.setdefault(key, i) for i, key in enumerate(keys)]


def _downcast_residuals(residuals: np.ndarray) -> np.ndarray:
    """Cast the integer-valued residuals to int32 to halve their memory use, unless they would overflow."""
    max_abs = max(residuals.max(initial=0), -residuals.min(initial=0))
    return residuals.astype(np.int32) if max_abs < 2**31 else residuals


def _compute_errors(
    states: RDD[_BlockState], fits: Sequence[FitSpec], step: float
) -> list[FitErrors]:
    subsets = [fit.selection for fit in fits]

    def sum_squared_errors(state: _BlockState) -> np.ndarray:
        sums = np.zeros((len(subsets), 2, 2))
        ranks = state.block.ranks
        get_splits = lru_cache(1)(
            lambda subset: (
                subset.learns_from(ranks).nonzero()[0],
                subset.holds_out(ranks).nonzero()[0],
            )
        )
        for model, residuals in state.residuals.items():
            for split, indices in enumerate(get_splits(subsets[model])):
                sums[model, split] = np.square(
                    take_rows(residuals, indices), dtype=float
                ).sum(), len(indices)
        return sums

    sums = states.map(sum_squared_errors).treeAggregate(
        np.zeros((len(fits), 2, 2)), np.add, np.add
    )
    return [
        FitErrors(*(total / count * step**2 if count else None for total, count in fit))
        for fit in sums.tolist()
    ]


def _fit_initial_trees(
    states: RDD[_BlockState], fits: Sequence[FitSpec], leaders: Sequence[int]
) -> Trees:
    """Return a single-leaf tree per fit that predicts the median for Huber loss or the mean for squared loss."""

    def build_histograms(state: _BlockState) -> Iterator[tuple[int, Histogram]]:
        for model in state.residuals:
            yield model, huber.residual_histogram(0, state.drawn_residuals(model))

    def compute_baseline(model: int, histogram: Histogram) -> np.ndarray:
        if fits[model].settings.huber_quantile:
            return huber.node_quantiles(histogram, 0.5)
        return np.rint([histogram.totals.sum() / histogram.weights.sum()])

    trees = {model: np.zeros(1, NODE) for model in range(len(fits))}
    for model, value in decide_on_histograms(
        states, build_histograms, compute_baseline, len(fits)
    ).items():
        trees[model]["value"] = value
    return {model: trees[leader] for model, leader in enumerate(leaders)}


def _fit_next_trees(
    states: CheckpointedBlocks,
    fits: Sequence[FitSpec],
    leaders: Sequence[int],
    iteration: int,
    branch_rows: int,
) -> Trees:
    if thresholds := _huber_thresholds(states.blocks, fits):
        states.drop_earlier()
    settings = {
        model: replace(
            fit.settings.tree,
            seed=-iteration,
            huber_threshold=thresholds.get(leaders[model]),
        )
        for model, fit in enumerate(fits)
    }
    trees = grow_trees(
        states.blocks,
        partial(_get_sampled_rows, leaders),
        settings,
        branch_rows,
        leaders,
    )
    for model, tree in trees.items():
        tree["value"] = np.rint(tree["value"] * fits[model].settings.rate)
    return trees


def _huber_thresholds(
    states: RDD[_BlockState], fits: Sequence[FitSpec]
) -> dict[int, float]:
    quantiles = {
        model: fit.settings.huber_quantile
        for model, fit in enumerate(fits)
        if fit.settings.huber_quantile
    }

    def build_histograms(state: _BlockState) -> Iterator[tuple[int, Histogram]]:
        for model in sorted(quantiles.keys() & state.residuals.keys()):
            yield model, huber.residual_histogram(0, abs(state.drawn_residuals(model)))

    def compute_threshold(model: int, histogram: Histogram) -> np.ndarray:
        return huber.node_quantiles(histogram, quantiles[model])

    thresholds = (
        decide_on_histograms(
            states, build_histograms, compute_threshold, len(quantiles)
        )
        if quantiles
        else {}
    )
    return {model: threshold.item() for model, threshold in thresholds.items()}


def _get_sampled_rows(
    leaders: Sequence[int], state: _BlockState, model: int
) -> Rows | None:
    if (leader := leaders[model]) not in state.drawn:
        return None
    residuals = state.drawn_residuals(leader)
    return Rows(state.sample(leader).bins, residuals, np.ones(len(residuals), np.uint8))


def _update_residuals_and_resample(
    steps: Mapping[int, tuple], seed: int, state: _BlockState
) -> _BlockState:
    """Subtract the new trees' predictions from the residuals and sample rows for the next iteration.

    ``steps`` maps each leader fit to its previous leader (whose residuals it inherits), new tree and sample key.
    """
    block, residuals, masks = state.block, {}, {}
    random_values = hash_uniform(block.ids, seed)
    get_mask = cache(
        lambda subset, fraction: subset.learns_from(block.ranks)
        & (random_values < fraction)
    )
    for model, (prev_leader, tree, sample_key) in steps.items():
        if prev_leader in state.residuals:
            residuals[model] = _downcast_residuals(
                state.residuals[prev_leader] - tree_values(tree, block.features)
            )
            masks[model] = get_mask(*sample_key)
    return _BlockState(block, residuals, masks)
