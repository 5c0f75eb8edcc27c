"""Streaming jobs that update the link queue and the listing store from crawled pages.

No watermarks are used, so late pages are never dropped. The stores themselves hold the state, and
merges are idempotent, so replaying a micro-batch after a restart is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.frames import ensure_parallelism
from lotwise.operators.browse_pages import ITEM_LINKS, ITEM_LINK_ORDER, item_links
from lotwise.operators.item_pages import storable_listings, with_store_key
from lotwise.operators.pages import select_successful_fetches, parse_pages
from lotwise.sources.outputs import JobOutput
from lotwise.sources.stores import StreamedStore
from lotwise.sources.tables import stream_table
from lotwise.storage import checkpoint
from lotwise.streaming.running import run_stream


def stream_item_links(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge item links from incoming result pages into the queue, keeping the lowest ``fetch_id`` per link."""
    job_output = JobOutput(spark, output)
    queue = StreamedStore(spark, "scrape_links", source, job_output.folder)

    def merge_batch(fetches_df: DataFrame, _: int) -> None:
        pages_df = checkpoint(
            parse_pages(
                ensure_parallelism(select_successful_fetches(fetches_df)), ITEM_LINKS
            )
        )
        job_output.append_table(
            "unreadable_pages",
            pages_df.select("fetch_id", "reason").dropna().distinct(),
            ["fetch_id"],
        )
        links_df = item_links(pages_df)
        rejected_df = links_df.filter(F.col("reason").isNotNull()).select(
            *ITEM_LINK_ORDER, "url_txt", "reason"
        )
        job_output.append_table(
            "rejected_links", rejected_df.distinct(), ITEM_LINK_ORDER
        )
        queue.insert(links_df.filter(F.col("reason").isNull()), ITEM_LINK_ORDER)

    stream_df = stream_table(spark, source, "browse_pages", files_per_batch)
    run_stream(stream_df, merge_batch, job_output, "item_links", every)
    return queue.rows()


def stream_listing_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge listings from incoming item pages into the store, keeping the lowest ``fetch_id`` per listing."""
    job_output = JobOutput(spark, output)
    store = StreamedStore(spark, "scraped_links", source, job_output.folder)

    def merge_batch(fetches_df: DataFrame, _: int) -> None:
        keyed_df = with_store_key(fetches_df)
        failure_reason = F.when(F.col("html").isNull(), "no page").when(
            F.col("url").isNull(), "not an http(s) address"
        )
        listings_df = checkpoint(
            storable_listings(
                ensure_parallelism(
                    select_successful_fetches(
                        keyed_df.filter(failure_reason.isNull()), "url", "url_full"
                    )
                )
            )
        )
        failures_df = listings_df.select("fetch_id", "url_full", "reason").union(
            keyed_df.select("fetch_id", "url_full", failure_reason)
        )
        job_output.append_table(
            "failed_fetches", checkpoint(failures_df.dropna().distinct()), ["fetch_id"]
        )
        store.insert(listings_df.filter(F.col("reason").isNull()), ["fetch_id"])

    stream_df = stream_table(spark, source, "item_pages", files_per_batch)
    run_stream(stream_df, merge_batch, job_output, "listings", every)
    return store.rows()
