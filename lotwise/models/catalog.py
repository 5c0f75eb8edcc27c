"""Registry of the learners used by the jobs, and a loader for saved models."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import SparkSession

from lotwise.models.adaboost import AdaBoost, WeightedMedian
from lotwise.models.base import Learner, Model
from lotwise.models.boosting import GradientBoosting, BoostedTreesModel
from lotwise.models.forest import Forest, RandomForest
from lotwise.models.linear import LeastSquares, LinearModel
from lotwise.models.training_set import Quantizer
from lotwise.models.trees import NODE, TreeSettings
from lotwise.storage import read_json

HUBER_BOOSTING = GradientBoosting(
    TreeSettings(max_depth=9, min_leaf=10, min_split=18, feature_share=0.85),
    iterations=100,
    rate=0.1,
    row_share=0.9,
    huber_quantile=0.95,
)

SMALL_HUBER_BOOSTING = replace(
    HUBER_BOOSTING,
    tree=TreeSettings(max_depth=3, min_leaf=10, min_split=10, feature_share=0.5),
    iterations=50,
)

LEARNERS: dict[str, Learner] = {
    "linear": LeastSquares(),
    "ridge": LeastSquares(ridge=1.0),
    "lasso": LeastSquares(lasso=0.5),
    "tree": RandomForest(trees=1, bootstrap=False),
    "random_forest": RandomForest(trees=100),
    "huber_boosting": HUBER_BOOSTING,
    "squared_boosting": GradientBoosting(
        TreeSettings(max_depth=5), iterations=100, rate=0.1, row_share=0.8
    ),
    "leafwise_boosting": GradientBoosting(
        TreeSettings(max_leaves=31, min_leaf=20), iterations=100, rate=0.1
    ),
    "adaboost": AdaBoost(iterations=50, rate=0.001),
    "adaboost_trees": AdaBoost(iterations=50, rate=0.001, tree_depth=3),
}


def get_learners(*names: str) -> dict[str, Learner]:
    return {name: LEARNERS[name] for name in names}


def load_model(spark: SparkSession, location: str) -> Model:
    """Load the model written to ``location`` by ``Model.save``."""

    def build_model(kind: str, **params) -> Model:
        match kind:
            case "linear":
                return LinearModel(**params)
            case "tree_sum":
                trees = [
                    np.array(list(map(tuple, nodes)), NODE) for nodes in params["trees"]
                ]
                return BoostedTreesModel(Quantizer(**params["grid"]), trees)
            case "weighted_median":
                return WeightedMedian(
                    [build_model(**member) for member in params["members"]],
                    params["votes"],
                )
            case "forest":
                subtrees_df = spark.read.parquet(f"{location}/pieces")
                return Forest(Quantizer(**params["grid"]), params["trees"], subtrees_df)
        raise ValueError(f"unknown kind of model at {location}: {kind}")

    return build_model(**read_json(spark, f"{location}/model.json"))
