"""Field extraction from item pages, one group of fields at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.frames import ensure_parallelism
from lotwise.functions.urls import canonical_url
from lotwise.operators import item_pages
from lotwise.operators.pages import select_successful_fetches
from lotwise.sources.outputs import JobOutput
from lotwise.sources.tables import read_table


def listing_offer_fields(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract the title, condition and price strings per fetch. A price containing 'U' is treated as the US price."""
    return _extract_fields_per_fetch(
        source, JobOutput(spark, output), item_pages.OFFER_FIELDS
    )


def listing_catalog_fields(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract the category path, brand and description URL per fetch."""
    return _extract_fields_per_fetch(
        source, JobOutput(spark, output), item_pages.CATALOG_FIELDS
    )


def listing_delivery_fields(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract the shipping cost, location, return policy and guarantee badges per fetch."""
    return _extract_fields_per_fetch(
        source, JobOutput(spark, output), item_pages.DELIVERY_FIELDS
    )


def listing_seller_fields(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract the seller's rating, sales count, feedback URL and buyer comments per fetch."""
    return _extract_fields_per_fetch(
        source, JobOutput(spark, output), item_pages.SELLER_FIELDS
    )


def listing_demand_fields(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract the trending signal, stock and watcher count per fetch."""
    return _extract_fields_per_fetch(
        source, JobOutput(spark, output), item_pages.DEMAND_FIELDS
    )


def length_cap_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report the lengths of extracted values and how many the listing table's length limits would truncate."""
    pages = ensure_parallelism(
        select_successful_fetches(read_table(spark, source, "item_pages"), "url")
    )
    listings = item_pages.extract_fields(pages, *item_pages.ALL_FIELDS).withColumn(
        "url", canonical_url(F.col("url"))
    )
    return item_pages.measure_against_caps(
        listings, JobOutput(spark, output).screen("item")
    )


def _extract_fields_per_fetch(
    source: str, out: JobOutput, group: item_pages.FieldGroup
) -> DataFrame:
    """Extract a field group, then deduplicate, so that only the fields are shuffled rather than whole pages."""
    pages = ensure_parallelism(
        select_successful_fetches(read_table(out.spark, source, "item_pages"))
    )
    return out.screen("item")(item_pages.extract_fields(pages, group).distinct())
