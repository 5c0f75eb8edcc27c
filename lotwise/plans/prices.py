"""Price distributions of complete raw listings, before and after outlier removal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators.cleaning import complete_listings, price_quartiles
from lotwise.operators.countries import to_countries
from lotwise.operators.distributions import (
    auto_bin_count,
    compute_box_plot_stats,
    compute_sparse_histograms,
)
from lotwise.operators.quantiles import (
    QUARTILES,
    Quartiles,
    approximate_quartiles,
    exact_quartiles,
    group_quantiles,
    value_counts,
)
from lotwise.sources.tables import read_table
from lotwise.storage import checkpoint


def price_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return listings priced outside the IQR fences, labelled as low or high outliers."""
    listings = _load_complete_listings(spark, source)
    quartiles = price_quartiles(listings)
    price = F.col("price")
    return listings.filter(~quartiles.within_fences(price)).select(
        "id",
        "price",
        F.when(price < quartiles.lower_fence, "low").otherwise("high").alias("side"),
        quartiles.lower_fence.alias("lower_fence"),
        quartiles.upper_fence.alias("upper_fence"),
    )


def approx_price_fences(spark: SparkSession, source: str) -> DataFrame:
    """Compute IQR fences from approximate quartiles and the exact count outside them, without shuffling prices."""
    listings = _load_complete_listings(spark, source)
    counts = listings.select(F.col("price").alias("value"), F.lit(1).alias("rows"))
    stats = compute_box_plot_stats(counts, approximate_quartiles(listings, "price"))
    return stats.select(
        "listings", "q1", "q3", "lower_fence", "upper_fence", "outliers"
    )


def price_box_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute price quartiles, fences, whiskers and outlier counts before and after outlier removal."""
    summaries = [
        compute_box_plot_stats(counts, quartiles).select(
            F.lit(stage).alias("stage"), "*"
        )
        for stage, counts, quartiles in _price_stats_by_stage(spark, source)
    ]
    column_renames = {
        "minimum": "min_price",
        "median": "median_price",
        "maximum": "max_price",
    }
    return reduce(DataFrame.union, summaries).withColumnsRenamed(column_renames)


def price_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute price histograms with 10, 30 and an automatic number of bins, before and after outlier removal."""
    histograms = []
    for stage, counts, quartiles in _price_stats_by_stage(spark, source):
        bins = compute_sparse_histograms(
            counts, quartiles, {"10": 10, "30": 30, "auto": auto_bin_count(quartiles)}
        )
        histograms.append(bins.select(F.lit(stage).alias("stage"), "*"))
    return reduce(DataFrame.union, histograms)


def price_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, mean and exact quartiles of cleaned prices for each country that sellers ship from."""
    listings = _load_complete_listings(spark, source).select(
        "id", "price", "located_in"
    )
    with_country = to_countries(listings, read_table(spark, source, "countries"))
    counts = checkpoint(value_counts(with_country, "price", ["located_in"]))
    overall_quartiles = exact_quartiles(
        counts.groupBy("value").agg(F.sum("rows").alias("rows"))
    )
    stats = group_quantiles(
        counts.filter(overall_quartiles.within_fences(F.col("value"))),
        ["located_in"],
        QUARTILES,
    )
    return stats.toDF("country", "listings", "mean_price", "q1", "median_price", "q3")


def _load_complete_listings(spark: SparkSession, source: str) -> DataFrame:
    return complete_listings(read_table(spark, source, "scraped_links"))


def _price_stats_by_stage(
    spark: SparkSession, source: str
) -> list[tuple[str, DataFrame, Quartiles]]:
    """Return price counts and quartiles with and without outliers, from a single scan of the listing table."""
    counts = checkpoint(value_counts(_load_complete_listings(spark, source), "price"))
    quartiles = exact_quartiles(counts)
    inlier_counts = counts.filter(quartiles.within_fences(F.col("value")))
    return [
        ("before", counts, quartiles),
        ("after", inlier_counts, exact_quartiles(inlier_counts)),
    ]
