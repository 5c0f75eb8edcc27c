"""Extract product links and product fields from department store and retailer HTML."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.frames import ensure_parallelism
from lotwise.functions.html import Selector
from lotwise.functions.text import first, fill_null, trimmed, remove_phrases
from lotwise.functions.urls import resolve_link
from lotwise.operators.pages import (
    PageFilter,
    attributes,
    select_successful_fetches,
    first_href_in_each,
    hrefs_in_first,
    markup,
    nested_texts,
    parse_pages,
    texts,
    texts_beside_heading,
)
from lotwise.operators.ranking import keep_first_per_key

# Per-shop extractors for the links on list pages and the fields on product pages.
_LIST_EXTRACTORS = {
    "department": {
        "tile_links": first_href_in_each(Selector("div", "pdp-link"), Selector("a")),
        "heading_links": first_href_in_each(
            Selector("h3"), Selector("a"), containing="/product/show"
        ),
    },
    "retailer": {
        "tile_links": first_href_in_each(
            Selector(classes="s-result-item"), Selector("h2"), Selector("a")
        ),
    },
}
_PRODUCT_EXTRACTORS = {
    "department": {
        "titles": texts(Selector(classes="product-name")),
        "prices": texts(Selector("span", "formatted_sale_price")),
        "brands": texts(Selector("a", "product-brand")),
        "details": markup(Selector("div", "collapsible-xl")),
        "breadcrumbs": texts(Selector("div", "product-breadcrumb"), Selector("a")),
    },
    "retailer": {
        "titles": texts(Selector(id="productTitle")),
        "prices": texts(Selector("span", "a-offscreen")),
        "brands": texts(Selector("span", "po-break-word")),
        "makers": texts_beside_heading(
            "Manufacturer",
            Selector(id="prodDetails"),
            Selector("td", "a-size-base prodDetAttrValue"),
        ),
        "departments": attributes(
            "data-category", Selector(id="nav-subnav"), default=""
        ),
        "department_names": texts(Selector("span", "nav-a-content")),
        "bullets": nested_texts(
            Selector(id="feature-bullets"), Selector("ul"), Selector("li")
        ),
    },
}

RETAILER_NEXT_LINKS = attributes(
    "href", Selector(classes="s-pagination-container"), Selector("a")
)
RETAILER_PRODUCT_LINKS = _LIST_EXTRACTORS["retailer"]["tile_links"]

# Positions of the department store's menus in the navigation bar. One is crawled partially, the other in full.
SLICED_MENU, WHOLE_MENU = 2, 5
_MENU_EXTRACTORS = {
    menu_no: hrefs_in_first(
        (Selector("li", "nav-item", nth_child=menu_no), Selector("ul", "show")),
        Selector("a", "dropdown-link"),
    )
    for menu_no in (SLICED_MENU, WHOLE_MENU)
}

SHOPS = tuple(_LIST_EXTRACTORS)


def filter_fetches(fetches: DataFrame, shop: str, page_kind: str) -> DataFrame:
    return fetches.filter((F.col("shop") == shop) & (F.col("page_kind") == page_kind))


def parse_list_pages(
    fetches: DataFrame, page_filter: PageFilter, *shops: str
) -> DataFrame:
    """Return ``fetch_id``, ``shop``, ``url`` and the distinct absolute ``product_urls`` for each fetched list page."""

    def parse_shop_pages(shop: str) -> DataFrame:
        parsed = parse_pages(
            _select_pages(fetches, shop, "list"), _LIST_EXTRACTORS[shop]
        )
        hrefs = F.concat(*_LIST_EXTRACTORS[shop])
        return parsed.select(
            "fetch_id", F.lit(shop).alias("shop"), "url", hrefs.alias("hrefs"), "reason"
        )

    pages = reduce(DataFrame.union, map(parse_shop_pages, shops)).withColumn(
        "product_urls", resolve_product_urls("hrefs")
    )
    return page_filter(pages.drop("hrefs").dropDuplicates(["fetch_id"]))


def resolve_product_urls(hrefs_col: str) -> Column:
    """Resolve the non-empty hrefs in an array column against the page ``url`` and deduplicate the results."""
    return F.array_distinct(
        F.transform(
            F.array_remove(hrefs_col, ""), lambda href: resolve_link(F.col("url"), href)
        )
    )


def extract_menu_links(fetches: DataFrame, page_filter: PageFilter) -> DataFrame:
    """Return ``fetch_id``, ``menu_no``, zero-based ``link_no`` and absolute ``url`` for links in the store's open menus."""
    extractors = {
        f"menu_{menu_no}": extractor for menu_no, extractor in _MENU_EXTRACTORS.items()
    }
    pages = page_filter(
        parse_pages(
            ensure_parallelism(select_successful_fetches(fetches, "url")), extractors
        ).dropDuplicates(["fetch_id"])
    )
    menus = F.explode(
        F.map_from_arrays(F.lit(list(_MENU_EXTRACTORS)), F.array(*extractors))
    ).alias("menu_no", "hrefs")
    links = pages.select("fetch_id", "url", menus).select(
        "*", F.posexplode("hrefs").alias("link_no", "href")
    )
    absolute_url = F.when(
        F.col("href") != "", resolve_link(F.col("url"), F.col("href"))
    )
    return links.select("fetch_id", "menu_no", "link_no", absolute_url.alias("url"))


def department_products(
    fetches: DataFrame, list_pages: DataFrame, page_filter: PageFilter
) -> DataFrame:
    """Extract the department store products linked from the list pages.

    If the brand or details are missing, the product is flagged as ``failed``; that field and all later ones are ''.
    """
    has_brand = F.size("brands") > 0
    is_complete = has_brand & (F.size("details") > 0)
    summary = trimmed(F.substring_index(first(F.col("details")), "<br>", 1))
    description = remove_phrases(
        F.regexp_replace(summary, r"<[^>\n]*+>", ""), "\n", "Details"
    )
    breadcrumbs = F.array_distinct("breadcrumbs")
    category_path = F.array_join(
        F.slice(breadcrumbs, 1, F.greatest(F.size(breadcrumbs) - 1, F.lit(0))), "/"
    )
    return _parse_linked_products(
        fetches, list_pages, page_filter, "department"
    ).select(
        "url",
        first(F.col("titles")).alias("title"),
        first(F.col("prices")).alias("price"),
        fill_null(remove_phrases(first(F.col("brands")), "\n"), "").alias("brand"),
        F.when(is_complete, description).otherwise("").alias("description"),
        F.when(is_complete, remove_phrases(trimmed(category_path), "\n", " "))
        .otherwise("")
        .alias("category"),
        (~is_complete).alias("failed"),
    )


def extract_retailer_products(
    fetches: DataFrame, list_pages: DataFrame, page_filter: PageFilter
) -> DataFrame:
    """Extract the retailer products linked from the list pages. A missing manufacturer is null; other missing fields are ''."""
    return _parse_linked_products(fetches, list_pages, page_filter, "retailer").select(
        "url",
        fill_null(trimmed(first(F.col("titles"))), "").alias("title"),
        fill_null(trimmed(first(F.col("prices"))), "").alias("price"),
        fill_null(trimmed(first(F.col("brands"))), "").alias("brand"),
        first(F.col("makers")).alias("manufacturer"),
        fill_null(first(F.col("departments")), "").alias("category"),
        fill_null(remove_phrases(first(F.col("department_names")), "\n"), "").alias(
            "category_display"
        ),
        F.array_join("bullets", "").alias("description"),
    )


def _select_pages(fetches: DataFrame, shop: str, page_kind: str) -> DataFrame:
    return ensure_parallelism(
        select_successful_fetches(filter_fetches(fetches, shop, page_kind), "url")
    )


def _parse_linked_products(
    fetches: DataFrame, list_pages: DataFrame, page_filter: PageFilter, shop: str
) -> DataFrame:
    """Parse product pages and keep the first valid fetch of each linked URL.

    Nearly every product is linked, so pages are parsed before the join and only the extracted fields are shuffled.
    """
    parsed = page_filter(
        parse_pages(_select_pages(fetches, shop, "product"), _PRODUCT_EXTRACTORS[shop])
    )
    linked_urls = (
        list_pages.filter(F.col("shop") == shop)
        .select(F.explode("product_urls").alias("url"))
        .distinct()
    )
    return keep_first_per_key(parsed, ["url"], ["fetch_id"]).join(linked_urls, "url")
