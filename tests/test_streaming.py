"""Check that streaming jobs produce the same tables regardless of batching, input order and restarts."""

import pytest

from lotwise.sources.tables import read_table
from lotwise.streaming import crawl, lots
from tests import plain_crawler as plain
from tests.awkward import MARKET_URL, make_fetch, make_result_page
from tests.plain_files import read_lot_rows, unpack_export_files
from tests.support import (
    assert_merged,
    assert_same_rows,
    delete_last_commit,
    collect_rows,
    read_table_rows,
    write_tables,
)


def run_stream_with_restart(
    spark, job, source: str, tmp_path, pages_table: str, target_table: str
) -> list[dict]:
    """Run the job with the latest fetches first, simulating one crash between a batch's writes and its commit."""
    fetches = sorted(
        read_table_rows(source, pages_table), key=lambda row: -row["fetch_id"]
    )
    chunk_size = len(fetches) // 3
    output_dir = tmp_path / "out"
    input_dir = write_tables(
        tmp_path / "in",
        **{
            target_table: read_table_rows(source, target_table),
            pages_table: fetches[:chunk_size],
        },
    )
    job(spark, input_dir, str(output_dir))
    delete_last_commit(output_dir)
    write_tables(
        tmp_path / "in", "part-1", **{pages_table: fetches[chunk_size : 2 * chunk_size]}
    )
    write_tables(
        tmp_path / "in",
        "part-2",
        **{pages_table: fetches[2 * chunk_size :] + fetches[:2]},
    )
    result_df = job(spark, input_dir, str(output_dir), files_per_batch=1)
    assert_same_rows(
        collect_rows(read_table(spark, str(output_dir), target_table)),
        collect_rows(result_df.drop("is_new")),
    )
    return collect_rows(result_df)


def test_item_link_stream_handles_out_of_order_input(spark, source, tmp_path):
    stored = read_table_rows(source, "scrape_links")
    expected = plain.find_new_rows(
        stored, plain.item_links(read_table_rows(source, "browse_pages"))
    )
    result = run_stream_with_restart(
        spark, crawl.stream_item_links, source, tmp_path, "browse_pages", "scrape_links"
    )
    assert_merged(result, stored, expected)
    assert len(read_table_rows(tmp_path / "out", "scrape_links")) == len(result)
    rejected = [
        (row["fetch_id"], row["position"])
        for row in read_table_rows(tmp_path / "out", "rejected_links")
    ]
    assert len(set(rejected)) == len(rejected) > 0


def test_listing_stream_handles_out_of_order_input(spark, odd, tmp_path):
    stored = read_table_rows(odd, "scraped_links")
    expected = plain.find_new_rows(
        stored, plain.listings(read_table_rows(odd, "item_pages"))
    )
    result = run_stream_with_restart(
        spark, crawl.stream_listing_ingest, odd, tmp_path, "item_pages", "scraped_links"
    )
    assert_merged(plain.with_decoded_comments(result), stored, expected)
    assert sorted(
        row["fetch_id"] for row in read_table_rows(tmp_path / "out", "failed_fetches")
    ) == [1, 7]


@pytest.mark.parametrize(
    ("job", "pages", "store", "address"),
    [
        (crawl.stream_listing_ingest, "item_pages", "scraped_links", "url_full"),
        (crawl.stream_item_links, "browse_pages", "scrape_links", "url_txt"),
    ],
)
def test_in_place_restart_keeps_earliest_fetch_and_flags_new_rows(
    spark, tmp_path, job, pages, store, address
):
    data_dir = write_tables(
        tmp_path, **{store: [{"id": 5, "url": "old", address: "old"}]}
    )
    for fetch_id in (9, 2, 4):
        url = f"{MARKET_URL}/itm/1?fetch={fetch_id}"
        write_tables(
            tmp_path,
            f"part-{fetch_id}",
            **{pages: [make_fetch(fetch_id, url, make_result_page(None, url))]},
        )
        result_df = job(spark, data_dir, data_dir)
    earliest_url = f"{MARKET_URL}/itm/1?fetch=2"
    assert sorted(result_df.select("id", address, "is_new").collect()) == [
        (5, "old", False),
        (6, earliest_url, True),
    ]
    assert sorted(
        read_table(spark, data_dir, store).select("id", address).collect()
    ) == [(5, "old"), (6, earliest_url)]


def test_listing_stream_reads_single_file(spark, tiny):
    stored = read_table_rows(tiny, "scraped_links")
    expected = plain.find_new_rows(
        stored, plain.listings(read_table_rows(tiny, "item_pages"))
    )
    assert_merged(
        plain.with_decoded_comments(
            collect_rows(crawl.stream_listing_ingest(spark, tiny))
        ),
        stored,
        expected,
    )


def test_lot_stream_reads_packed_table(spark, source):
    assert_same_rows(
        collect_rows(lots.stream_listing_lots(spark, source)), read_lot_rows(source)
    )


def test_lot_stream_loads_each_file_exactly_once(spark, source, tmp_path, configure):
    configure("spark.lotwise.wholeFileBytes", 50_000)
    files = [
        row
        for row in read_table_rows(source, "export_files")
        if row["file_path"].startswith("lots/")
    ]
    output_dir = tmp_path / "out"
    lots.stream_listing_lots(
        spark, unpack_export_files(files[:2], tmp_path / "in"), str(output_dir)
    )
    delete_last_commit(output_dir)
    result_df = lots.stream_listing_lots(
        spark,
        unpack_export_files(files[2:], tmp_path / "in"),
        str(output_dir),
        files_per_batch=20,
    )
    assert_same_rows(collect_rows(result_df), read_lot_rows(source))
    rejected = read_table_rows(output_dir, "streamed_rejects")
    assert rejected and all(
        row["file_path"] and row["reason"] and row["record"] for row in rejected
    )
