"""Listing feature engineering, shared by training and scoring to prevent training/serving skew."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators.clustering import Centroids, fit_kmeans
from lotwise.operators.encoding import UNSEEN_CODE, OrdinalEncoder, TargetEncoder
from lotwise.operators.splits import Holdout
from lotwise.operators.targets import NUMERIC_FEATURES
from lotwise.operators.tfidf import Vocabulary, select_titles
from lotwise.session import run_concurrently
from lotwise.storage import TempCheckpoints, exists, settle

NUM_TITLE_CLUSTERS = 50

TARGET_ENCODED_FEATURES = ("item_condition", "brand", "located_in")
TABULAR_FEATURES = (*TARGET_ENCODED_FEATURES, "category", *NUMERIC_FEATURES)
ALL_FEATURES = ("name_cluster", *TABULAR_FEATURES)


@dataclass(frozen=True)
class TitleClusterModel:
    """Clusters similar titles using k-means on their TF-IDF vectors."""

    vocabulary: Vocabulary
    centres: Centroids

    @classmethod
    def fit(
        cls, titles: DataFrame, stop_words: DataFrame
    ) -> tuple[TitleClusterModel, DataFrame]:
        """Return the fitted model and the cluster assignment of each training title."""
        vocabulary = Vocabulary.fit(titles, stop_words)
        with TempCheckpoints() as scratch:
            centroids, assignments = fit_kmeans(
                vocabulary.matrix(titles, scratch), NUM_TITLE_CLUSTERS
            )
        return cls(vocabulary, centroids), assignments.withColumnRenamed(
            "cluster", "name_cluster"
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> TitleClusterModel:
        return cls(
            Vocabulary.load(spark, f"{location}/vocabulary"),
            Centroids.load(spark, f"{location}/centres"),
        )

    def save(self, location: str) -> TitleClusterModel:
        return TitleClusterModel(
            self.vocabulary.save(f"{location}/vocabulary"),
            self.centres.save(f"{location}/centres"),
        )

    def assign(self, titles: DataFrame) -> DataFrame:
        """Return the ``id``, nearest ``name_cluster`` and ``squared_distance`` for each title."""
        with TempCheckpoints() as scratch:
            nearest = settle(
                self.centres.nearest(self.vocabulary.matrix(titles, scratch))
            )
        return nearest.selectExpr("id", "cluster AS name_cluster", "squared_distance")

    def transform(self, df: DataFrame, id_column: str) -> DataFrame:
        """Replace ``name`` with ``name_cluster``. Values in ``id_column`` must be unique."""
        clusters = self.assign(select_titles(df, id_column)).selectExpr(
            f"id AS {id_column}", "name_cluster"
        )
        return df.drop("name").join(clusters, id_column)


def encode_holdout(holdout: Holdout) -> Holdout:
    """Encode the tabular features of all rows, fitting the encoders on the training set only."""
    target_encoder, ordinal_encoder = run_concurrently(
        holdout.rows.sparkSession,
        lambda: TargetEncoder.fit(holdout.train, TARGET_ENCODED_FEATURES, "price_log"),
        lambda: OrdinalEncoder.fit(holdout.train, ["category"]),
    )
    return replace(
        holdout,
        rows=ordinal_encoder.transform(
            target_encoder.transform(holdout.rows, TARGET_ENCODED_FEATURES),
            ["category"],
        ),
    )


@dataclass(frozen=True)
class ListingFeaturePipeline:
    """Transforms listings or offers into numeric model features. The ordinal encoder for ``category`` is optional."""

    titles: TitleClusterModel
    encoder: TargetEncoder
    book: OrdinalEncoder | None

    @classmethod
    def fit(cls, listings: DataFrame, stop_words: DataFrame) -> ListingFeaturePipeline:
        """Fit on listings with a ``price_log`` target. The ordinal encoder is fitted only if ``category`` is present."""
        (title_model, _), target_encoder, ordinal_encoder = run_concurrently(
            listings.sparkSession,
            lambda: TitleClusterModel.fit(
                select_titles(listings, "listing_id"), stop_words
            ),
            lambda: TargetEncoder.fit(listings, TARGET_ENCODED_FEATURES, "price_log"),
            lambda: (
                OrdinalEncoder.fit(listings, ["category"])
                if "category" in listings.columns
                else None
            ),
        )
        return cls(title_model, target_encoder, ordinal_encoder)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> ListingFeaturePipeline:
        stages = run_concurrently(
            spark,
            lambda: TitleClusterModel.load(spark, f"{location}/titles"),
            lambda: TargetEncoder.load(spark, f"{location}/encoders"),
            lambda: (
                OrdinalEncoder.load(spark, f"{location}/codes")
                if exists(spark, f"{location}/codes")
                else None
            ),
        )
        return cls(*stages)

    def save(self, spark: SparkSession, location: str) -> None:
        run_concurrently(
            spark,
            lambda: self.titles.save(f"{location}/titles"),
            lambda: self.encoder.save(f"{location}/encoders"),
            lambda: self.book and self.book.save(f"{location}/codes"),
        )

    def transform(self, df: DataFrame, id_column: str) -> DataFrame:
        """Encode the features of rows with a unique id. A missing ``category`` column defaults to ``UNSEEN_CODE``."""
        encoded = self.encoder.transform(
            self.titles.transform(df, id_column), TARGET_ENCODED_FEATURES
        )
        if "category" not in df.columns:
            return encoded.withColumn("category", F.lit(UNSEEN_CODE))
        return self.book.transform(encoded, ["category"]) if self.book else encoded
