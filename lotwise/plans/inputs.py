"""Training data loaders and feature builders shared by several jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lotwise.frames import ensure_parallelism
from lotwise.operators.features import TABULAR_FEATURES, ListingFeaturePipeline
from lotwise.operators.splits import Holdout, split_holdout
from lotwise.operators.targets import select_usable_listings
from lotwise.operators.tfidf import Vocabulary, select_titles
from lotwise.sources.tables import read_table
from lotwise.storage import settle


def load_usable_listings(spark: SparkSession, source: str) -> DataFrame:
    return select_usable_listings(read_table(spark, source, "priced_listings"))


def load_listing_holdout(spark: SparkSession, source: str, *columns: str) -> Holdout:
    """Split the usable listings into train and test sets, selecting only the ID and the given columns."""
    return split_holdout(
        load_usable_listings(spark, source).select("listing_id", *columns)
    )


def fit_model_features(
    spark: SparkSession, source: str
) -> tuple[ListingFeaturePipeline, Holdout]:
    """Return the pipeline fitted on the training rows, and the holdout with price, log price and all ten features."""
    holdout = load_listing_holdout(
        spark, source, "name", "price", "price_log", *TABULAR_FEATURES
    )
    pipeline = ListingFeaturePipeline.fit(
        holdout.train, read_table(spark, source, "stop_words")
    )
    return pipeline, replace(
        holdout, rows=settle(pipeline.transform(holdout.rows, "listing_id"))
    )


def build_model_features(spark: SparkSession, source: str) -> Holdout:
    return fit_model_features(spark, source)[1]


def load_listing_titles(spark: SparkSession, source: str) -> DataFrame:
    return ensure_parallelism(
        select_titles(read_table(spark, source, "priced_listings"), "listing_id")
    )


def fit_listing_vocabulary(spark: SparkSession, source: str) -> Vocabulary:
    return Vocabulary.fit(
        load_listing_titles(spark, source), read_table(spark, source, "stop_words")
    )


def build_listing_vectors(spark: SparkSession, source: str) -> DataFrame:
    return fit_listing_vocabulary(spark, source).transform(
        load_listing_titles(spark, source)
    )
