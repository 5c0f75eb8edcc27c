from collections import Counter
from itertools import product

import pytest

from lotwise.plans import shops
from tests import plain_crawler as plain
from tests.awkward import make_fetch, make_search_page
from tests.plain_files import parse_csv_files
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    collect_rows,
    read_table_rows,
    write_tables,
)


def test_product_links(spark, source, tmp_path):
    fetches = read_table_rows(source, "shop_pages")
    expected = list(plain.product_links(fetches))
    assert_same_rows(
        collect_rows(shops.shop_product_links(spark, source, str(tmp_path))), expected
    )
    list_pages = plain.deduplicate_and_sort(
        row for row in fetches if row["page_kind"] == "list" and row["shop"] != "other"
    )
    ids_without_products = {row["fetch_id"] for row in list_pages} - {
        row["fetch_id"] for row in expected
    }
    assert {
        row["fetch_id"]
        for row in read_table_rows(tmp_path, "list_pages_without_products")
    } == ids_without_products


def test_start_urls_are_matched_to_list_pages(spark, source):
    fetches = [
        row
        for row in read_table_rows(source, "shop_pages")
        if row["shop"] == "department"
    ]
    pages = plain.index_pages_by_url(
        row for row in fetches if row["page_kind"] == "list"
    )
    product_counts = Counter(link["fetch_id"] for link in plain.product_links(fetches))
    expected = []
    for path, records in parse_csv_files(source, "navs").items():
        for record_no, url in enumerate(
            (record[0].strip() for record in records), start=1
        ):
            fetch_id = pages[url]["fetch_id"] if url in pages else None
            coverage = {
                "fetch_id": fetch_id,
                "products": product_counts[fetch_id] if url in pages else None,
            }
            expected.append(
                {"file_path": path, "record_no": record_no, "url": url, **coverage}
            )
    assert any(row["products"] for row in expected)
    assert_same_rows(collect_rows(shops.start_url_coverage(spark, source)), expected)


def test_retailer_pagination_matches_reference(spark, source):
    fetches = [
        row
        for row in read_table_rows(source, "shop_pages")
        if row["shop"] == "retailer"
    ]
    pages = plain.index_pages_by_url(
        row for row in fetches if row["page_kind"] == "list"
    )
    css = ".s-pagination-container a"
    next_urls = {
        next_url
        for url, row in pages.items()
        if (next_url := plain.next_url(row, css)) != url
    }
    start_pages = [
        {"id": row["fetch_id"], "url": url}
        for url, row in pages.items()
        if url not in next_urls
    ]
    expected = list(plain.follow_pagination(start_pages, pages.values(), css))
    assert_same_rows(
        collect_rows(shops.retailer_result_chains(spark, source)), expected
    )


def test_retailer_pagination_stops_at_page_limit(spark, tmp_path):
    page_fields = {"shop": "retailer", "page_kind": "list"}
    pages = [
        make_fetch(
            i,
            f"https://s.example/s?p={i}",
            make_search_page(f"?p={i + 1}"),
            **page_fields,
        )
        for i in range(1, 13)
    ]
    chain_df = shops.retailer_result_chains(
        spark, write_tables(tmp_path, shop_pages=pages), budget=11
    )
    assert sorted(chain_df.collect()) == [
        (1, i, f"https://s.example/s?p={i}", i) for i in range(1, 12)
    ]


@pytest.mark.parametrize("bounds", [{}, {"after": 0, "before": 3}])
def test_menu_links_report_position_followed_flag_and_product_count(
    spark, source, tmp_path, bounds
):
    fetches = [
        row
        for row in read_table_rows(source, "shop_pages")
        if row["shop"] == "department"
    ]
    list_pages = plain.index_pages_by_url(
        row for row in fetches if row["page_kind"] == "list"
    )
    product_counts = Counter(link["fetch_id"] for link in plain.product_links(fetches))
    expected = []
    home_pages = plain.deduplicate_and_sort(
        row
        for row in read_table_rows(source, "menu_pages")
        if row["site"] == "department"
    )
    for row, menu_no in product(home_pages, (2, 5)):
        page = plain.Document(row["html"])
        menu = plain.first_match(
            page.select(f"li.nav-item:nth-child({menu_no}) ul.show")
        )
        hrefs = [
            link.attributes.get("href")
            for link in page.select("a.dropdown-link")
            if menu in link.ancestors()
        ]
        for link_no, url in enumerate(
            plain.resolve_url(row["url"], href) if href else None for href in hrefs
        ):
            followed = bool(url) and (
                menu_no == 5
                or bounds.get("after", 8) < link_no < bounds.get("before", 10)
            )
            list_fetch_id = (
                list_pages[url]["fetch_id"] if followed and url in list_pages else None
            )
            count = None if list_fetch_id is None else product_counts[list_fetch_id]
            expected.append(
                (row["fetch_id"], menu_no, link_no, url, followed, list_fetch_id, count)
            )
    assert (
        sorted(
            shops.department_menu_links(
                spark, source, str(tmp_path), **bounds
            ).collect()
        )
        == expected
    )
    urls_without_products = {
        url for *_, url, followed, _, count in expected if followed and not count
    }
    assert (
        {
            row["url"]
            for row in read_table_rows(tmp_path, "followed_links_without_products")
        }
        == urls_without_products
        != set()
    )


def test_search_collects_products_from_all_result_pages(spark, odd):
    actual = shops.search_result_products(spark, odd).collect()
    assert sorted(
        (term, url[-1], first_page, page_count)
        for term, url, first_page, page_count in actual
    ) == [
        ("cap", "1", 3, 2),
        ("cap", "2", 1, 2),
        ("cap", "3", 2, 1),
        ("hat", "1", 1, 2),
        ("hat", "2", 2, 1),
        ("hat", "3", 3, 1),
    ]


def test_retailer_products(spark, source):
    expected = plain.retailer_products(read_table_rows(source, "shop_pages"))
    assert_same_rows(collect_rows(shops.scrape_retailer(spark, source)), list(expected))


def test_department_product_append_is_idempotent(spark, source, tmp_path):
    expected = list(plain.department_products(read_table_rows(source, "shop_pages")))
    for _ in range(2):
        assert_same_rows(
            collect_rows(shops.scrape_department_store(spark, source, str(tmp_path))),
            expected,
        )

    def get_sorted_urls(rows):
        return sorted(row["url"] for row in rows)

    assert get_sorted_urls(
        read_csv_rows(tmp_path / "department_products")
    ) == get_sorted_urls(expected)
    assert get_sorted_urls(
        read_csv_rows(tmp_path / "department_errors")
    ) == get_sorted_urls(row for row in expected if row["failed"])
    log_rows = read_csv_rows(tmp_path / "department_log")
    assert len({row["fetch_id"] for row in log_rows}) == len(log_rows) > 0
    assert all(row["processed_at"] for row in log_rows)
