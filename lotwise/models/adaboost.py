"""AdaBoost.R2 (Drucker, 1997) with linear loss, using sample weights instead of resampling."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from lotwise.models.base import CompactModel, Learner
from lotwise.models.boosting import BoostedTreesModel
from lotwise.models.growth import grow_like
from lotwise.models.linear import LeastSquares
from lotwise.models.training_set import (
    Block,
    CheckpointedBlocks,
    TrainingSet,
    reduce_blocks,
)
from lotwise.models.trees import (
    Rows,
    TreeSettings,
    finalize_tree,
    take_rows,
    tree_values,
)
from lotwise.operators.moments import Moments
from lotwise.operators.splits import TrainingSubset

_PERFECT_FIT = 1e-10
_WEIGHT_LEVELS = 1 << 16


@dataclass(frozen=True)
class WeightedMedian(CompactModel):
    """Ensemble that returns the smallest member prediction whose cumulative weight reaches half of the total."""

    members: Sequence[CompactModel]
    votes: Sequence[float]

    @property
    def features(self) -> Sequence[str]:
        return self.members[0].features

    def predict_matrix(self, matrix: np.ndarray) -> np.ndarray:
        predictions = np.column_stack(
            [member.predict_matrix(matrix) for member in self.members]
        )
        order = predictions.argsort(axis=1)
        cumulative_weights = np.take(self.votes, order).cumsum(axis=1)
        rows = np.arange(len(matrix))
        return predictions[
            rows,
            order[
                rows,
                (cumulative_weights >= cumulative_weights[:, -1:] / 2).argmax(axis=1),
            ],
        ]

    def describe(self) -> dict:
        return {
            "kind": "weighted_median",
            "members": [member.describe() for member in self.members],
            "votes": self.votes,
        }


class _WeightedBlock(NamedTuple):
    features: np.ndarray
    target: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class AdaBoost(Learner):
    """Boosts linear models, or regression trees if ``tree_depth`` is set."""

    iterations: int = 50
    rate: float = 0.001
    tree_depth: int | None = None
    bins: int = TreeSettings.bins

    def fit_each(
        self, data: TrainingSet, subsets: Sequence[TrainingSubset]
    ) -> list[WeightedMedian]:
        return [self._fit(data, subset) for subset in subsets]

    def _fit(self, data: TrainingSet, subset: TrainingSubset) -> WeightedMedian:
        if not subset.size:
            return WeightedMedian(LeastSquares().fit_each(data, [subset]), [1.0])
        quantizer = data.grid(self.bins) if self.tree_depth else None

        def init_weights(block: Block) -> list[_WeightedBlock]:
            block, indices = (
                quantizer.snap(block) if quantizer else block
            ), subset.learns_from(block.ranks).nonzero()[0]
            weighted = _WeightedBlock(
                take_rows(block.features, indices),
                block.target[indices],
                np.ones(len(indices)),
            )
            return [weighted] if len(indices) else []

        members, member_weights, stages = [], [], []
        with CheckpointedBlocks(data.blocks().flatMap(init_weights)) as state:
            for _ in range(self.iterations):
                member, predict, stages = self._fit_member(data, state.blocks, stages)
                max_error, weighted_error, total_weight = _compute_error_stats(
                    state.blocks, predict
                )
                if (
                    max_error <= _PERFECT_FIT
                    or (loss := weighted_error / total_weight / max_error) >= 0.5
                ):
                    return WeightedMedian(members or [member], member_weights or [1.0])
                members.append(member)
                member_weights.append(self.rate * math.log((1 - loss) / loss))
                state.advance(
                    partial(
                        _update_weights,
                        predict,
                        max_error,
                        member_weights[-1],
                        subset.size / total_weight,
                    )
                )
        return WeightedMedian(members, member_weights)

    def _fit_member(
        self,
        data: TrainingSet,
        blocks: RDD[_WeightedBlock],
        previous_stages: Sequence[np.ndarray],
    ) -> tuple[CompactModel, Callable, Sequence[np.ndarray]]:
        """Fit a base model to the weighted rows and return it with its block-level predict function and tree stages.

        Weights change slowly, so a tree usually has the same splits as ``previous_stages``.
        """
        if not self.tree_depth:
            moments = blocks.map(
                lambda rows: Moments.of(
                    np.column_stack([rows.features, rows.target]), rows.weight
                )
            )
            linear_model = LeastSquares().solve(
                data.features, reduce_blocks(moments, add)
            )
            return linear_model, linear_model.predict_matrix, []

        def quantize_weights(rows: _WeightedBlock, _: int) -> Rows:
            return Rows(
                rows.features, rows.target, np.ceil(rows.weight * _WEIGHT_LEVELS)
            )

        # A node's row count can't be inferred from its weight, so no subtree can safely be grown in a single task.
        stages = grow_like(
            blocks,
            quantize_weights,
            TreeSettings(self.tree_depth, bins=self.bins),
            previous_stages,
        )
        tree = finalize_tree(stages[-1])
        return (
            BoostedTreesModel(data.grid(self.bins), [tree]),
            partial(tree_values, tree),
            stages,
        )


def _compute_error_stats(
    blocks: RDD[_WeightedBlock], predict: Callable
) -> tuple[float, float, float]:
    """Return the maximum absolute error, the weighted sum of absolute errors and the total weight."""

    def compute_block_stats(rows: _WeightedBlock) -> tuple[float, float, float]:
        errors = np.abs(predict(rows.features) - rows.target)
        return errors.max(), errors @ rows.weight, rows.weight.sum()

    return reduce_blocks(
        blocks.map(compute_block_stats),
        lambda a, b: (max(a[0], b[0]), a[1] + b[1], a[2] + b[2]),
    )


def _update_weights(
    predict: Callable, worst: float, vote: float, rescale: float, rows: _WeightedBlock
) -> _WeightedBlock:
    loss = np.abs(predict(rows.features) - rows.target) / worst
    return rows._replace(weight=rows.weight * np.exp(vote * (loss - 1)) * rescale)
