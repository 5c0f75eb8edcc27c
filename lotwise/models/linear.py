"""Least squares, ridge and lasso. Moments are computed in one pass; solver cost is independent of the row count."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.models.base import CompactModel, Learner
from lotwise.models.training_set import TrainingSet
from lotwise.operators.moments import Moments, moments_by
from lotwise.operators.splits import TrainingSubset

_COLLINEARITY_TOLERANCE = 1e-12
_LASSO_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel(CompactModel):
    features: Sequence[str]
    coefficients: Sequence[float]
    intercept: float
    converged: bool = True

    def predict(
        self, df: DataFrame, output_column: str, id_column: str = "listing_id"
    ) -> DataFrame:
        terms = (
            F.col(name) * coef
            for name, coef in zip(self.features, self.coefficients)
            if coef
        )
        return df.withColumn(output_column, sum(terms, F.lit(self.intercept)))

    def predict_matrix(self, matrix: np.ndarray) -> np.ndarray:
        return np.nansum(matrix * self.coefficients, axis=1) + self.intercept

    def describe(self) -> dict:
        return {"kind": "linear", **asdict(self)}


@dataclass(frozen=True)
class LeastSquares(Learner):
    """Linear regression with an unpenalised intercept, on the original feature scales.

    ``ridge`` is the L2 penalty strength relative to the sum of squared errors, and ``lasso`` is the L1 penalty
    strength relative to half the mean squared error. Constant features get a coefficient of 0.
    """

    ridge: float = 0.0
    lasso: float = 0.0
    max_iterations: int = 10_000

    def fit_each(
        self, data: TrainingSet, subsets: Sequence[TrainingSubset]
    ) -> list[LinearModel]:
        """Bucket the training ranks at subset boundaries, then fit each subset from its buckets' merged moments."""
        bounds = {
            1,
            *(
                bound
                for subset in subsets
                for bound in (
                    subset.last + 1,
                    subset.held_out.start,
                    subset.held_out.stop,
                )
            ),
        }
        bucket = F.coalesce(
            *(
                F.when(F.col("train_rank") >= bound, bound)
                for bound in sorted(bounds, reverse=True)
            )
        )
        bucket_moments = sorted(
            moments_by(data.rows, [*data.features, data.target], bucket).items()
        )
        zero_model = LinearModel(data.features, [0.0] * len(data.features), 0.0)
        models = []
        for subset in subsets:
            subset_moments = [
                moments
                for start, moments in bucket_moments
                if subset.learns_from(np.int64(start))
            ]
            models.append(
                self.solve(data.features, reduce(add, subset_moments))
                if subset_moments
                else zero_model
            )
        return models

    def solve(self, features: Sequence[str], moments: Moments) -> LinearModel:
        """Fit a model from the moments of the features and the target, with the target last."""
        nonconstant = np.flatnonzero(moments.varies[:-1])
        gram = moments.scatter[np.ix_(nonconstant, nonconstant)] + self.ridge * np.eye(
            len(nonconstant)
        )
        # Features differ by many orders of magnitude; solve on a common scale and convert back.
        scale = np.sqrt(np.diag(gram))
        gram = gram / np.outer(scale, scale)
        xty = moments.scatter[nonconstant, -1] / scale
        if self.lasso:
            scaled_coefs, converged = self._descend(
                gram, xty, self.lasso * moments.weight / scale
            )
        else:
            scaled_coefs = np.linalg.lstsq(gram, xty, rcond=_COLLINEARITY_TOLERANCE)[0]
            converged = True
        coefficients = np.zeros(len(features))
        coefficients[nonconstant] = scaled_coefs / scale
        intercept = float(moments.mean[-1] - coefficients @ moments.mean[:-1])
        return LinearModel(list(features), coefficients.tolist(), intercept, converged)

    def _descend(
        self, gram: np.ndarray, xty: np.ndarray, penalty: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        """Run coordinate descent with soft thresholding. Return the solution and whether it converged."""
        solution = np.zeros(len(xty))
        for _ in range(self.max_iterations):
            previous = solution.copy()
            for i in range(len(solution)):
                unpenalised = solution[i] + xty[i] - gram[i] @ solution
                solution[i] = unpenalised - np.clip(
                    unpenalised, -penalty[i], penalty[i]
                )
            if np.abs(solution - previous).max(initial=0) <= _LASSO_TOLERANCE * np.abs(
                solution
            ).max(initial=0):
                return solution, True
        return solution, False
