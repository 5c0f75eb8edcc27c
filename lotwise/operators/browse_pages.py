"""Link extraction from the marketplace's section and result pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.frames import ensure_parallelism
from lotwise.functions.html import Selector
from lotwise.functions.urls import canonical_url, store_key
from lotwise.operators.joins import lookup_join
from lotwise.operators.pages import (
    PageFilter,
    attributes,
    select_successful_fetches,
    parse_pages,
)
from lotwise.operators.ranking import keep_first_per_key
from lotwise.storage import checkpoint

# Menu sections by layout: tiles, cards (mapped to the number of card links to follow) or a list.
TILE_SECTIONS = ("Women's Clothing", "Men's Clothing")
CARD_SECTIONS = {"Women's Shoes": 2, "Men's Shoes": 5}
LIST_SECTION = "Men's Accessories"

# Sort keys that determine the first occurrence of a duplicate URL.
SECTION_LINK_ORDER = ("followed", "fetch_id", "card_no", "position")
ITEM_LINK_ORDER = ("fetch_id", "position")

# CSS classes and IDs that identify each link type in the marketplace's HTML.
TILE_LINKS = {"tiles": attributes("href", Selector("a", "b-visualnav__tile"))}
CARD_LINKS = {
    "cards": attributes(
        "href",
        Selector(
            "a", "b-guidancecard__link", lacks_class="b-guidancecard__link--noimg"
        ),
    )
}
LIST_LINKS = {
    "listed": attributes(
        "href",
        Selector(id="s0-27-9-0-1[0]-0-1[0]-0-12-list"),
        Selector("li"),
        Selector("a"),
    )
}
NEXT_LINKS = attributes("href", Selector("a", "pagination__next"))
ITEM_LINKS = {
    "item_links": attributes(
        "href",
        Selector(classes="b-list__items_nofooter"),
        Selector("a", "s-item__link"),
    )
}


def section_links(
    fetches: DataFrame, menu_filter: PageFilter, followed_filter: PageFilter
) -> DataFrame:
    """Extract category links from menu pages and the pages their first cards link to, named by section."""
    section = F.col("menu_section")
    menus = select_successful_fetches(
        fetches.filter(section.isin(*TILE_SECTIONS, *CARD_SECTIONS)),
        "url",
        "menu_section",
    )
    menus = menu_filter(
        parse_pages(menus, {**TILE_LINKS, **CARD_LINKS}).withColumn("card_no", F.lit(0))
    )
    card_menus = menus.filter(section.isin(*CARD_SECTIONS))

    max_cards = F.map_from_arrays(
        F.lit(list(CARD_SECTIONS)), F.lit(list(CARD_SECTIONS.values()))
    )[section]
    card_links = card_menus.select(
        "fetch_id",
        section,
        F.posexplode(F.slice("cards", 1, max_cards)).alias("card_no", "url"),
    )
    card_links = checkpoint(
        keep_first_per_key(
            card_links, ["url"], ["fetch_id", "card_no"]
        ).withColumnRenamed("fetch_id", "menu_id")
    )
    linked_pages = followed_filter(
        parse_pages(
            lookup_join(
                select_successful_fetches(fetches, "url"), card_links, "url", "inner"
            ),
            CARD_LINKS,
        )
    )
    followed = keep_first_per_key(linked_pages, ["url"], ["fetch_id"]).withColumn(
        "fetch_id", F.col("menu_id")
    )

    suffix = F.when(F.col("position") == 0, " Main").otherwise(" Category")
    return (
        _extract_link_candidates(
            menus.filter(section.isin(*TILE_SECTIONS)), F.col("tiles"), section
        )
        .union(
            _extract_link_candidates(
                card_menus,
                F.array_prepend("cards", F.col("url")),
                F.concat(section, suffix),
            )
        )
        .union(
            _extract_link_candidates(followed, F.col("cards"), section, followed=True)
        )
    )


def accessory_links(fetches: DataFrame, page_filter: PageFilter) -> DataFrame:
    """Return each marketplace accessory page's own URL, followed by the links in its category list."""
    section = F.col("menu_section")
    pages = select_successful_fetches(
        fetches.filter((F.col("site") == "market") & (section == LIST_SECTION)),
        "url",
        "menu_section",
    )
    parsed_pages = page_filter(
        parse_pages(ensure_parallelism(pages), LIST_LINKS)
    ).withColumn("card_no", F.lit(0))
    return _extract_link_candidates(
        parsed_pages, F.array_prepend("listed", F.col("url")), section
    )


def _extract_link_candidates(
    pages: DataFrame, urls: Column, name: Column, followed: bool = False
) -> DataFrame:
    links = pages.select(
        "fetch_id",
        "menu_section",
        "card_no",
        F.posexplode(urls).alias("position", "url_txt"),
    )
    return links.withColumn("followed", F.lit(followed)).select(
        store_key(F.col("url_txt")).alias("url"),
        name.alias("name"),
        "url_txt",
        *SECTION_LINK_ORDER,
    )


def item_links(pages: DataFrame) -> DataFrame:
    """Return one queue candidate per item link in ``pages``, with a rejection ``reason`` if it can't be queued."""
    links = pages.select(
        "fetch_id", F.posexplode("item_links").alias("position", "url_txt")
    )
    candidates = links.withColumns(
        {
            "url": store_key(canonical_url(F.col("url_txt"))),
            "name": F.lit(None).cast("string"),
        }
    )
    return candidates.withColumn(
        "reason", F.when(F.col("url").isNull(), "not an http(s) address")
    )
