"""Parse the ``html`` column of fetched pages into columns of raw extracted values."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.html import Page, Selector
from lotwise.schemas import to_ddl
from lotwise.session import limit_arrow_batch_size, ship_package

Extractor = Callable[[Page], list]
# Takes the output of ``parse_pages``, records the pages that failed to parse and returns the rest.
PageFilter = Callable[[DataFrame], DataFrame]


def select_successful_fetches(pages: DataFrame, *columns: str) -> DataFrame:
    """Select ``fetch_id``, the given columns and ``html`` from successful fetches."""
    return pages.filter(F.col("html").isNotNull()).select("fetch_id", *columns, "html")


def parse_pages(pages: DataFrame, extractors: Mapping[str, Extractor]) -> DataFrame:
    """Replace ``html`` with one string array column per extractor, parsing each page once.

    Pages that fail to parse get empty arrays and an error message in ``reason``, which is otherwise null.
    """
    passthrough = {name: dtype for name, dtype in pages.dtypes if name != "html"}

    def parse_page(html: bytes) -> list:
        try:
            page = Page(html.decode(errors="replace"))
            return [*(extractor(page) for extractor in extractors.values()), None]
        except ValueError as error:
            return [*([] for _ in extractors), f"unreadable page: {error}"]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            *extracted, reasons = zip(
                *(
                    parse_page(html.as_py())
                    for html in batch["html"].cast(pa.large_binary())
                )
            )
            arrays = [pa.array(values, pa.list_(pa.string())) for values in extracted]
            columns = [
                *(batch[name] for name in passthrough),
                *arrays,
                pa.array(reasons, pa.string()),
            ]
            yield pa.record_batch(columns, names=[*passthrough, *extractors, "reason"])

    ship_package(pages.sparkSession)
    limit_arrow_batch_size(pages.sparkSession)
    return pages.mapInArrow(
        parse_batches,
        to_ddl(
            {
                **passthrough,
                **dict.fromkeys(extractors, "array<string>"),
                "reason": "string",
            }
        ),
    )


def texts(*path: Selector) -> Extractor:
    """Build an extractor for the direct text nodes of matching elements."""
    return lambda page: page.own_texts(*page.find(*path))


def nested_texts(*path: Selector) -> Extractor:
    """Build an extractor for all descendant text nodes of matching elements."""
    return lambda page: page.all_texts(*page.find(*path))


def markup(*path: Selector) -> Extractor:
    """Build an extractor for the raw outer HTML of the first matching element."""
    return lambda page: [page.markup(element) for element in page.find(*path)[:1]]


def attributes(name: str, *path: Selector, default: str | None = None) -> Extractor:
    """Build an extractor for an attribute of matching elements. Elements without it are skipped unless ``default`` is set."""

    def extract(page: Page) -> list[str]:
        values = (
            page.tags[element].attributes.get(name, default)
            for element in page.find(*path)
        )
        return [value for value in values if value is not None]

    return extract


def hrefs_in_first(
    container_path: tuple[Selector, ...], link_selector: Selector
) -> Extractor:
    """Build an extractor for the href of every link in the first matching container. A missing href becomes ''."""

    def extract(page: Page) -> list[str]:
        links = (
            link
            for container in page.find(*container_path)[:1]
            for link in page.find(link_selector, inside=container)
        )
        return [page.tags[link].attributes.get("href", "") for link in links]

    return extract


def first_href_in_each(
    tile_selector: Selector, *path: Selector, containing: str = ""
) -> Extractor:
    """Build an extractor for the first href in each tile that includes the substring ``containing``."""

    def find_first_href(page: Page, tile: int) -> list[str]:
        hrefs = (
            page.tags[link].attributes.get("href")
            for link in page.find(*path, inside=tile)
        )
        return [href for href in hrefs if href is not None and containing in href][:1]

    return lambda page: [
        href
        for tile in page.find(tile_selector)
        for href in find_first_href(page, tile)
    ]


def texts_after_label(
    label: str, label_path: tuple[Selector, ...], value_selector: Selector
) -> Extractor:
    """Build an extractor for the text of the first ``value_selector`` match after the first element with text ``label``."""

    def extract(page: Page) -> list[str]:
        label_ends = (
            page.end[element]
            for element in page.find(*label_path)
            if label in page.own_texts(element)
        )
        label_end = next(label_ends, len(page.tags))
        return page.own_texts(
            *[element for element in page.find(value_selector) if element >= label_end][
                :1
            ]
        )

    return extract


def texts_beside_heading(heading: str, *path: Selector) -> Extractor:
    """Build an extractor for the text of table cells that directly follow a ``th`` containing ``heading``."""

    def extract(page: Page) -> list[str]:
        cells = (
            cell
            for cell in page.find(*path)
            if page.tags[page.previous[cell]].name == "th"
        )
        return page.own_texts(
            *(
                cell
                for cell in cells
                if heading in "".join(page.all_texts(page.previous[cell]))
            )
        )

    return extract
