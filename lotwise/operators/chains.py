"""Pagination traversal over stored result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.frames import ensure_parallelism
from lotwise.functions.text import first
from lotwise.functions.urls import resolve_link
from lotwise.operators.joins import fits_broadcast, lookup_join
from lotwise.operators.pages import (
    Extractor,
    PageFilter,
    select_successful_fetches,
    parse_pages,
)
from lotwise.operators.ranking import keep_first_per_key
from lotwise.session import run_concurrently
from lotwise.storage import checkpoint

MAX_PAGES = 500


def extract_pagination_links(
    fetches: DataFrame,
    page_filter: PageFilter,
    next_links: Extractor,
    **extractors: Extractor,
) -> DataFrame:
    """Return the first valid fetch per ``url``, with its ``next_url`` and any extra columns from ``extractors``."""
    parsed_pages = page_filter(
        parse_pages(
            ensure_parallelism(select_successful_fetches(fetches, "url")),
            {"next_links": next_links, **extractors},
        )
    )
    href = first(F.col("next_links"))
    with_next_url = parsed_pages.withColumn(
        "next_url", F.when(href != "", resolve_link(F.col("url"), href))
    )
    return checkpoint(
        keep_first_per_key(with_next_url.drop("next_links"), ["url"], ["fetch_id"])
    )


def follow_pagination_with_urls(
    start_urls: DataFrame, pages: DataFrame, max_pages: int
) -> DataFrame:
    """Run ``follow_pagination`` and add the ``url`` of each visited page."""
    visits = lookup_join(
        follow_pagination(start_urls, pages, max_pages),
        pages.select("fetch_id", "url"),
        "fetch_id",
    )
    return visits.select("start_id", "page_no", "url", "fetch_id")


def follow_pagination(
    start_urls: DataFrame, pages: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Follow next-page links from each start URL and return each page's ``start_id``, ``page_no`` and ``fetch_id``.

    Uses pointer jumping: each iteration advances along the jump table and self-joins it to double the depth, so
    500 pages take nine iterations. Keeping only the first visit to each page stops the traversal at cycles.
    Start URLs that share a ``start_id`` form one traversal, with each page numbered from the nearest of them.
    """
    url_lookup = pages.select("url", F.col("fetch_id").alias("target"))
    can_broadcast = fits_broadcast(url_lookup)
    next_urls = pages.filter(F.col("next_url").isNotNull()).select(
        "fetch_id", F.col("next_url").alias("url")
    )
    jumps = checkpoint(
        lookup_join(next_urls, url_lookup, "url", "inner", can_broadcast).select(
            "fetch_id", "target"
        )
    )
    first_pages = lookup_join(start_urls, url_lookup, "url", "inner", can_broadcast)
    visits, depth = (
        first_pages.selectExpr("start_id", "target AS fetch_id", "1 AS page_no"),
        1,
    )

    def extend_visits() -> DataFrame:
        next_visits = lookup_join(
            visits.filter(F.col("page_no") <= max_pages - depth),
            jumps,
            "fetch_id",
            "inner",
            can_broadcast,
        )
        all_visits = visits.union(
            next_visits.select("start_id", "target", F.col("page_no") + depth)
        )
        return checkpoint(
            all_visits.groupBy("start_id", "fetch_id").agg(
                F.min("page_no").alias("page_no")
            )
        )

    def double_jumps() -> DataFrame:
        first_hops = jumps.selectExpr("fetch_id AS origin", "target AS fetch_id")
        return checkpoint(
            lookup_join(
                first_hops, jumps, "fetch_id", "inner", can_broadcast
            ).selectExpr("origin AS fetch_id", "target")
        )

    while depth < max_pages:
        visits, jumps = run_concurrently(
            pages.sparkSession, extend_visits, double_jumps
        )
        depth *= 2
        if visits.filter(F.col("page_no") == depth).isEmpty():
            break
    return visits
