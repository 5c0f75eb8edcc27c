"""Training targets: filters for listings with a usable price, and transforms that make prices approximately normal."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.numbers import is_finite

# Listing features that are already numeric.
NUMERIC_FEATURES = (
    "shipping",
    "return_policy",
    "money_back",
    "seller_item_sold",
    "trending",
)

# Logarithms of doubles span less than 1,500, so capping the bin width at 1/256 yields fewer than 400,000 bins.
_MIN_BINS = 4096
_MAX_BIN_WIDTH = 1 / 256


class BoxCoxFit(NamedTuple):
    rows: int
    exponent: float | None
    log_likelihood: float | None


def has_finite_features() -> Column:
    return reduce(and_, (is_finite(F.col(name)) for name in NUMERIC_FEATURES))


def is_usable() -> Column:
    """Check whether a listing is usable for training: it has a positive, finite price and finite numeric features."""
    return (F.col("price") > 0) & is_finite(F.col("price")) & has_finite_features()


def select_usable_listings(listings: DataFrame) -> DataFrame:
    """Filter to usable listings and add the target column ``price_log``."""
    return listings.filter(is_usable()).withColumn("price_log", F.log1p("price"))


def compute_positive_shift(df: DataFrame, target: Column) -> float:
    """Return an offset that shifts every target value to at least 1."""
    return abs(df.agg(F.min(target)).first()[0] or 0.0) + 1


def fit_boxcox(df: DataFrame, column: str) -> BoxCoxFit:
    """Fit the maximum-likelihood Box-Cox exponent to a column's positive values. The exponent is None unless they vary.

    Only two passes over the data are needed, regardless of the number of search iterations: the log values are
    aggregated into narrow bins, each represented by two points that preserve its exact count, mean and variance.
    """
    logs = df.filter(F.col(column) > 0).select(F.log(column).alias("log"))
    count, min_log, max_log = logs.agg(
        F.count("log"), F.min("log"), F.max("log")
    ).first()
    if min_log == max_log:
        return BoxCoxFit(count, None, None)
    bin_width = min((max_log - min_log) / _MIN_BINS, _MAX_BIN_WIDTH)
    bins = logs.groupBy(
        F.floor((F.col("log") - min_log) / bin_width).alias("slice_no")
    ).agg(F.count("log"), F.avg("log"), F.stddev_pop("log"))
    _, bin_counts, means, stddevs = np.array(sorted(bins.collect())).T
    weights = np.tile(bin_counts / count / 2, 2)
    mean_log = float(bin_counts @ means / count)
    points = np.concatenate([means - stddevs, means + stddevs]) - mean_log

    def log_variance(exponent: float) -> float:
        """Return the log variance of the transformed points, factoring out the largest power to avoid overflow."""
        pivot = points.max() if exponent > 0 else points.min()
        values = (
            np.expm1(exponent * (points - pivot)) / exponent if exponent else points
        )
        return math.log(
            weights @ (values - weights @ values) ** 2
        ) + 2 * exponent * float(pivot)

    exponent = _minimise_convex(log_variance, step=1 / (max_log - min_log))
    return BoxCoxFit(count, exponent, -count * (mean_log + log_variance(exponent) / 2))


def _minimise_convex(objective: Callable[[float], float], step: float) -> float:
    """Expand an interval around 0 until it brackets the minimum, then bisect on the sign of the slope."""

    def is_increasing(x: float) -> bool:
        return objective(x + step * 1e-3) > objective(x - step * 1e-3)

    low, high = -step, step
    while is_increasing(low) or not is_increasing(high):
        low, high = 2 * low, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if is_increasing(middle) else (middle, high)
    return (low + high) / 2
