"""A sparse ensemble of conjunctive rules (Friedman and Popescu, Annals of Applied Statistics 2008).

Shallow boosted trees generate one candidate rule for the path to each node. A lasso logistic regression weights
the rules and drops most of them. The resulting model is human-readable and compiles to a single column expression.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.llm.expressions import logistic
from lotwise.llm.logistic_regression import fit_logistic, sigmoid

_LEARNING_RATE, _LEAST_LEAF_ROWS = 0.1, 3


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on either a struct column or a mapping of NumPy arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    bias: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: dict[str, np.ndarray],
        labels: np.ndarray,
        num_trees: int = 40,
        max_depth: int = 3,
        penalty: float = 1e-3,
    ) -> RuleEnsemble:
        """Fit the ensemble. If either class is missing, it has no rules and predicts the smoothed positive rate."""
        num_positives = int(labels.sum())
        prior = math.log((num_positives + 1) / (len(labels) - num_positives + 1))
        # Deduplicate rules that cover the same examples, keeping the shortest.
        candidates = sorted(
            _generate_candidate_rules(features, labels, prior, num_trees, max_depth),
            key=len,
            reverse=True,
        )
        rules = sorted(
            {
                np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
                for rule in candidates
            }.values(),
            key=len,
        )
        if not rules:
            return cls(prior, {})
        matches = np.column_stack([_evaluate_rule(rule, features) for rule in rules])
        _, unique_idx, inverse = np.unique(
            np.packbits(matches, axis=1), axis=0, return_index=True, return_inverse=True
        )
        counts = np.bincount(inverse)
        bias, weights = fit_logistic(
            matches[unique_idx], np.bincount(inverse, labels) / counts, counts, penalty
        )
        return cls(
            bias,
            {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
        )

    def chance(self, features: Column) -> Column:
        """Compile the rules into a probability expression over a struct column of features."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return logistic(
            F.aggregate(
                F.array(F.lit(0.0), *terms),
                F.lit(self.bias),
                lambda acc, term: acc + term,
            )
        )

    def describe(self) -> dict:
        """Return the ensemble as a JSON-serializable dict."""
        rules = [
            {"if": [cond._asdict() for cond in rule], "add": weight}
            for rule, weight in self.weights.items()
        ]
        return {"bias": self.bias, "rules": rules}

    @classmethod
    def from_description(cls, description: dict) -> RuleEnsemble:
        weights = {
            tuple(Condition(**cond) for cond in rule["if"]): rule["add"]
            for rule in description["rules"]
        }
        return cls(description["bias"], weights)

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.bias:+.3f}", *lines])


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _generate_candidate_rules(
    features: dict, labels: np.ndarray, prior: float, num_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Grow gradient-boosted trees, each on a 50% subsample, and yield the path to every node as a rule."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    for _ in range(num_trees):
        probs = sigmoid(log_odds)
        residuals = labels - probs
        sample_mask = rng.random(len(labels)) < 0.5
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            rows = np.flatnonzero(node_mask & sample_mask)
            feature_names = rng.permutation(list(features))[
                : (len(features) + 1) // 2
            ].tolist()
            if split := len(path) < max_depth and _best_split(
                features, feature_names, rows, residuals
            ):
                for condition in (split, split._replace(above=True)):
                    nodes.append(
                        ((*path, condition), node_mask & condition.holds(features))
                    )
                    yield nodes[-1][0]
            else:
                log_odds[node_mask] += (
                    _LEARNING_RATE
                    * residuals[rows].sum()
                    / (1 + probs[rows] @ (1 - probs[rows]))
                )


def _best_split(
    features: dict,
    feature_names: Sequence[str],
    rows: np.ndarray,
    residuals: np.ndarray,
) -> Condition | None:
    """Return the midpoint split that most reduces residual variance, or None if no split reduces it."""
    if len(rows) < 2 * _LEAST_LEAF_ROWS:
        return None
    best_split, best_gain = None, 1e-9
    centred = residuals[rows] - residuals[rows].mean()
    left_counts = np.arange(1, len(rows))
    meets_min_leaf_size = (
        np.minimum(left_counts, len(rows) - left_counts) >= _LEAST_LEAF_ROWS
    )
    for name in feature_names:
        order = np.argsort(features[name][rows])
        values = features[name][rows[order]]
        gains = (
            np.cumsum(centred[order])[:-1] ** 2
            * len(rows)
            / (left_counts * (len(rows) - left_counts))
        )
        gains *= meets_min_leaf_size & (values[1:] > values[:-1])
        if gains.max() > best_gain:
            idx = gains.argmax()
            best_split = Condition(
                name, False, float(values[idx] + values[idx + 1]) / 2
            )
            best_gain = gains[idx]
    return best_split
