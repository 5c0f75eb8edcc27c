"""Base classes for learners and fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.models.training_set import TrainingSet, feature_matrix
from lotwise.operators.splits import TrainingSubset
from lotwise.session import ship_package
from lotwise.storage import write_json


class Model(ABC):
    """A fitted regressor. Its ``features`` are resolved by name, regardless of column order."""

    @abstractmethod
    def predict(
        self, rows: DataFrame, output_column: str, id_column: str = "listing_id"
    ) -> DataFrame:
        """Add predictions as ``output_column``. Each row must have a unique id."""

    @abstractmethod
    def describe(self) -> dict:
        """Return the model type, feature names and parameters as a JSON-serializable dict."""

    def save(self, spark: SparkSession, location: str) -> None:
        write_json(spark, f"{location}/model.json", self.describe())

    def move_to(self, spark: SparkSession, location: str) -> Model:
        """Save the model and release its temporary storage. Only the returned model may be used afterwards."""
        self.save(spark, location)
        return self

    def discard(self) -> None:
        """Release the temporary storage of a model that is no longer needed. Saved files are not deleted."""


class CompactModel(Model):
    """A model whose size is bounded by its hyperparameters, so it fits in every task and predicts without a shuffle."""

    @abstractmethod
    def predict_matrix(self, matrix: np.ndarray) -> np.ndarray:
        """Return predictions for a matrix with one column per feature."""

    def predict(
        self, rows: DataFrame, output_column: str, id_column: str = "listing_id"
    ) -> DataFrame:
        @F.arrow_udf("double")
        def predict_udf(*columns: pa.Array) -> pa.Array:
            return pa.array(self.predict_matrix(feature_matrix(*columns)))

        ship_package(rows.sparkSession)
        return rows.withColumn(output_column, predict_udf(*self.features))


class Learner(ABC):
    """An estimator that holds the hyperparameters for one model type."""

    @abstractmethod
    def fit_each(
        self, data: TrainingSet, subsets: Sequence[TrainingSubset]
    ) -> list[Model]:
        """Fit one model per training subset, sharing passes over the data where that is more efficient."""

    def fit(self, data: TrainingSet) -> Model:
        return self.fit_each(data, [data.everything])[0]
