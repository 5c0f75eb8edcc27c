"""Compare raw, log and Box-Cox prices as candidate training targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.frames import from_records
from lotwise.functions.numbers import boxcox, inverse_boxcox
from lotwise.operators.distributions import (
    compute_kde_curves,
    compute_dense_histograms,
    compute_skewness_kurtosis,
)
from lotwise.operators.targets import fit_boxcox, compute_positive_shift
from lotwise.plans.inputs import load_usable_listings

# Box-Cox lambda fitted on an earlier lot. It is fixed so that results are comparable across lots.
DEFAULT_BOXCOX_LAMBDA = 0.18301396146066823

TARGETS = ("price", "price_log", "price_boxcox")


def boxcox_lambda(spark: SparkSession, source: str) -> DataFrame:
    """Return the Box-Cox lambda that brings prices closest to a normal distribution, with its log-likelihood."""
    fit_result = fit_boxcox(load_usable_listings(spark, source), "price")
    schema = {"listings": "bigint", "best_lambda": "double", "log_likelihood": "double"}
    return from_records(spark, [dict(zip(schema, fit_result))], schema)


def target_transforms(
    spark: SparkSession, source: str, exponent: float = DEFAULT_BOXCOX_LAMBDA
) -> DataFrame:
    """Apply every target transform to each usable price, then invert it to recover the price."""
    targets = _load_targets(spark, source, exponent).withColumn(
        "price_ln", F.log("price")
    )
    shift = compute_positive_shift(targets, F.col("price_boxcox"))
    return targets.withColumn("shifted", F.col("price_boxcox") + shift).select(
        "listing_id",
        "price",
        "price_log",
        "price_ln",
        "price_boxcox",
        "shifted",
        F.expm1("price_log").alias("from_log"),
        F.exp("price_ln").alias("from_ln"),
        inverse_boxcox(F.col("shifted") - shift, exponent).alias("from_shifted"),
    )


def target_histograms(spark: SparkSession, source: str, bins: int = 50) -> DataFrame:
    """Compute a histogram of each target over its own range."""
    histograms = compute_dense_histograms(_load_targets(spark, source), TARGETS, bins)
    return histograms.selectExpr(
        "label AS target",
        "int(bin_no) AS bin_no",
        "lower_edge",
        "upper_edge",
        "listings",
    )


def target_density(spark: SparkSession, source: str, points: int = 200) -> DataFrame:
    """Compute a kernel density estimate of each target over its own range."""
    return compute_kde_curves(
        _load_targets(spark, source), TARGETS, points
    ).withColumnRenamed("label", "target")


def target_moments(spark: SparkSession, source: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of each target; values nearer 0 are closer to normal."""
    return compute_skewness_kurtosis(
        _load_targets(spark, source), TARGETS
    ).withColumnRenamed("label", "target")


def _load_targets(
    spark: SparkSession, source: str, exponent: float = DEFAULT_BOXCOX_LAMBDA
) -> DataFrame:
    listings = load_usable_listings(spark, source)
    return listings.withColumn("price_boxcox", boxcox(F.col("price"), exponent))
