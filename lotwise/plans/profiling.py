"""Profile the raw listings table to decide what to retain during cleaning and how to size the encoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import profiling
from lotwise.schemas import LISTING_FIELDS
from lotwise.sources.outputs import JobOutput
from lotwise.sources.tables import read_table

# Fields that describe the item or the offer, and are therefore candidate features for price prediction.
DESCRIPTIVE_FIELDS = (
    "name",
    "price",
    "item_condition",
    "shipping",
    "located_in",
    "last_price",
    "return_policy",
    "category",
    "authenticity",
    "money_back",
    "seller_item_sold",
    "trending",
    "stock",
    "brand",
    "watchers",
)

# Corrupted forms of 'Free' and 'Located' produced by a legacy crawler.
GARBLED_WORDS = ("Fee", "Lcted")


def listing_column_profile(
    spark: SparkSession, source: str, output: str | None = None, preview_rows: int = 5
) -> DataFrame:
    """Return each column's type and row, missing and distinct counts. Report the lowest-id rows as a preview."""
    listings = read_table(spark, source, "scraped_links")
    JobOutput(spark, output).report_rows(
        "preview", listings.orderBy("id").limit(preview_rows)
    )
    return profiling.profile_columns(listings)


def approx_distinct_values(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct count of each text column, shuffling only small sketches."""
    return profiling.estimate_distinct(
        read_table(spark, source, "scraped_links"), LISTING_FIELDS
    )


def nullity_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Count the listings with each combination of present and missing fields."""
    return profiling.count_presence_patterns(
        read_table(spark, source, "scraped_links"), DESCRIPTIVE_FIELDS
    )


def nullity_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation between the missing-value indicators of each pair of fields."""
    return profiling.compute_nullity_correlations(
        read_table(spark, source, "scraped_links"), DESCRIPTIVE_FIELDS
    )


def shipping_text_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the shipping values that contain each garbled word."""
    return profiling.count_markers(
        read_table(spark, source, "scraped_links"), "shipping", GARBLED_WORDS
    )
