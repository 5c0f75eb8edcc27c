"""Unparseable pages must be recorded in an error table and never treated as empty pages."""

import pytest

from lotwise.plans import item_fields, shops
from lotwise.streaming.crawl import stream_item_links
from tests.awkward import UNPARSEABLE_HTML
from tests.support import assert_same_rows, collect_rows, read_table_rows, write_tables


@pytest.mark.parametrize(
    ("job", "pages", "fetch_id", "record"),
    [
        (item_fields.listing_offer_fields, "item_pages", 4, "unreadable_item_pages"),
        (item_fields.length_cap_report, "item_pages", 11, "unreadable_item_pages"),
        (stream_item_links, "browse_pages", 1, "unreadable_pages"),
        (shops.scrape_retailer, "shop_pages", 9, "unreadable_product_pages"),
        (shops.start_url_coverage, "shop_pages", 0, "unreadable_list_pages"),
    ],
)
def test_unparseable_first_fetch_is_recorded_and_next_fetch_is_used(
    spark, odd, tmp_path, job, pages, fetch_id, record
):
    tables = {
        name: read_table_rows(odd, name)
        for name in (pages, "page_links", "scrape_links", "export_files")
    }
    original_row = next(row for row in tables[pages] if row["fetch_id"] == fetch_id)
    tables[pages].append(original_row | {"fetch_id": -1, "html": UNPARSEABLE_HTML})
    result_df = job(
        spark, write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
    )
    assert_same_rows(
        collect_rows(result_df.drop("id")), collect_rows(job(spark, odd).drop("id"))
    )
    assert [row["fetch_id"] for row in read_table_rows(tmp_path / "out", record)] == [
        -1
    ]
