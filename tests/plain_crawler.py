"""Naive, sequential reference implementations of the page jobs, using the standard library's HTML parser."""

import json
import re
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin, urlparse

from lotwise.schemas import MAX_FIELD_LENGTHS


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []
        self.position = len(parent.children) + 1 if parent else 0

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def matches(self, selector_parts):
        *ancestor_parts, target_selector = selector_parts
        node_selectors = {
            self.tag,
            f"#{self.attributes.get('id')}",
            f":nth-child({self.position})",
        }
        node_selectors.update(
            f".{name}" for name in self.attributes.get("class", "").split()
        )
        if not node_selectors.issuperset(re.findall(r"[.#:]?[^.#:]+", target_selector)):
            return False
        if ancestor_parts[-1:] == [">"]:
            return self.parent.matches(ancestor_parts[:-1])
        return not ancestor_parts or any(
            ancestor.matches(ancestor_parts) for ancestor in self.ancestors()
        )


class Document(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.html = html
        self.current = Node("", {}, None)
        self.nodes = []
        self.text_nodes = []
        self.in_text = False
        self.feed(html)
        self.close()

    def here(self):
        line, column = self.getpos()
        return sum(len(text) + 1 for text in self.html.split("\n")[: line - 1]) + column

    def handle_starttag(self, tag, attrs):
        node = Node(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        node.start, self.in_text = self.here(), False
        self.current.children.append(node)
        self.nodes.append(node)
        if tag not in ("br", "img", "meta"):
            self.current = node

    def handle_endtag(self, tag):
        self.in_text = False
        for node in [self.current, *self.current.ancestors()]:
            if node.tag == tag:
                node.end, self.current = self.here() + len(tag) + 3, node.parent
                break

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        if self.in_text:
            data = self.text_nodes.pop()[1] + data
        self.text_nodes.append((self.current, data))
        self.in_text = True

    def select(self, selector):
        tag = re.match(r"\w*", selector.split()[-1])[0]
        return [
            node
            for node in self.nodes
            if tag in ("", node.tag) and node.matches(selector.split())
        ]

    def texts(self, selector):
        return self.own(*self.select(selector))

    def own(self, *nodes):
        return [text for parent, text in self.text_nodes if parent in nodes]

    def deep(self, *nodes):
        return "".join(
            text
            for parent, text in self.text_nodes
            if {parent, *parent.ancestors()} & set(nodes)
        )

    def values(self, selector, attribute="href"):
        return [
            node.attributes[attribute]
            for node in self.select(selector)
            if attribute in node.attributes
        ]


def first_match(values, default=None, containing=None):
    return next(
        (value for value in values if containing is None or containing in value),
        default,
    )


def canonicalise_url(url):
    if not url.lower().startswith(("http://", "https://")):
        return None
    parts = urlparse(url)
    return f"{parts.scheme}://{parts.netloc}{parts.path}"


def resolve_url(base_url, href):
    return urldefrag(urljoin(base_url, href)).url


def deduplicate_and_sort(fetches):
    fetches_by_id = {row["fetch_id"]: row for row in fetches if row["html"] is not None}
    return [fetches_by_id[fetch_id] for fetch_id in sorted(fetches_by_id)]


def index_pages_by_url(fetches):
    return {row["url"]: row for row in reversed(deduplicate_and_sort(fetches))}


def find_new_rows(existing_rows, candidates):
    rows_by_url = {row["url"]: None for row in existing_rows}
    for candidate in candidates:
        rows_by_url.setdefault(candidate["url"], candidate)
    return [row for row in rows_by_url.values() if row]


@cache
def item_fields(html):
    page = Document(html)
    prices = {"price": "", "us_price": ""}
    for selector in (
        ".x-price-primary span.ux-textspans",
        ".x-price-approx__price > span:nth-child(1)",
    ):
        for text in page.texts(selector)[:1]:
            prices["us_price" if "U" in text else "price"] = text

    def has_class(node, tag, class_name):
        return node.tag == tag and node.attributes.get("class") == class_name

    spans = page.select("span")
    row_spans = (
        s
        for s in spans
        if any(has_class(a, "div", "ux-layout-section-evo__row") for a in s.ancestors())
    )
    brand_label = first_match(span for span in row_spans if "Brand" in page.own(span))
    brand_node = brand_label and first_match(
        s
        for s in spans
        if s.start >= brand_label.end and has_class(s, "span", "ux-textspans")
    )
    badges = page.texts(".ux-section-icon-with-details__data-title span.ux-textspans")
    shipping_costs = page.texts(
        "div#SRPSection div.ux-labels-values-with-hints--SECONDARY-SMALL span.ux-textspans--BOLD"
    )
    location = first_match(
        page.texts(".d-shipping-minview span.ux-textspans--SECONDARY"), "", "Located in"
    )
    return_policy = " ".join(
        page.texts(".ux-layout-section--returns span.ux-textspans")
    )
    rating = first_match(
        page.texts(".ux-seller-section__content span.ux-textspans"), "", "feedback"
    )
    items_sold_texts = page.texts(
        ".d-stores-info-categories__container__info__section__item:nth-child(3) span:nth-child(1)"
    )
    signal_text = "".join(
        text.strip() for text in page.texts(".x-wtb-signals span.ux-textspans")
    )
    watchers_text = first_match(page.texts("#why2buy span.w2b-sgl"), "", "watcher")
    return {
        "name": first_match(page.texts("h1.x-item-title__mainTitle span")),
        "item_condition": first_match(
            page.texts("div.x-item-condition-value span.ux-textspans")
        ),
        **prices,
        "last_price": first_match(
            page.texts(
                ".x-additional-info__textual-display span.ux-textspans--STRIKETHROUGH"
            ),
            "",
        ),
        "category": "/".join(
            text.strip()
            for text in page.texts("nav.breadcrumbs ul li a.seo-breadcrumb-text span")
        ),
        "brand": first_match(page.own(brand_node)),
        "description_url": first_match(page.values("iframe#desc_ifr", "src")),
        "shipping": first_match(shipping_costs, "Free", "approx"),
        "located_in": location.replace("Located in:", "").strip(),
        "return_policy": return_policy.replace("See details", "")
        .replace("Returns:", "")
        .strip(),
        "authenticity": (
            "Yes" if first_match(badges, containing="Authenticity Guarantee") else ""
        ),
        "money_back": (
            "Yes" if first_match(badges, containing="Money Back Guarantee") else "No"
        ),
        "seller_positive_feedback": rating.strip(),
        "seller_item_sold": first_match(items_sold_texts, "").strip(),
        "seller_all_feedback_url": first_match(
            page.values(".fdbk-detail-list__btn-container__btn")
        ),
        "seller_feedback_comments": page.texts(
            ".d-stores-info-categories__details-container__tabbed-list div.fdbk-container__details__comment span"
        ),
        "trending": (
            "Yes/" + extract_first_integer(signal_text)
            if "trending" in signal_text
            else "No"
        ),
        "stock": "".join(
            text.strip()
            for text in page.texts(".d-quantity__availability span.ux-textspans")
        ),
        "watchers": extract_first_integer(watchers_text),
    }


def extract_first_integer(text):
    return first_match(filter(str.isdecimal, re.split(r"\W", text)), "")


def listings(fetches):
    """Yield the expected listing record for each item fetch that has a canonical URL."""
    for row in deduplicate_and_sort(fetches):
        if url := canonicalise_url(row["url"]):
            fields = {"url": url, "url_full": row["url"], **item_fields(row["html"])}
            yield {
                name: value and value[: MAX_FIELD_LENGTHS.get(name)]
                for name, value in fields.items()
            }


def with_decoded_comments(rows):
    comments_col = "seller_feedback_comments"
    return [
        row | {comments_col: json.loads(row[comments_col])} if row["is_new"] else row
        for row in rows
    ]


def section_links(fetches):
    def extract_card_links(html):
        page = Document(html)
        text_only_cards = page.select("a.b-guidancecard__link--noimg")
        card_attributes = (
            card.attributes
            for card in page.select("a.b-guidancecard__link")
            if card not in text_only_cards
        )
        return [attrs["href"] for attrs in card_attributes if "href" in attrs]

    pages_by_url, menu_links, nested_links = index_pages_by_url(fetches), [], []
    for row in deduplicate_and_sort(fetches):
        section = row["menu_section"]
        if section in ("Women's Clothing", "Men's Clothing"):
            menu_links += [
                (href, section)
                for href in Document(row["html"]).values("a.b-visualnav__tile")
            ]
        elif follow_limit := {"Women's Shoes": 2, "Men's Shoes": 5}.get(section):
            hrefs = extract_card_links(row["html"])
            menu_links += [
                (row["url"], f"{section} Main"),
                *((href, f"{section} Category") for href in hrefs),
            ]
            targets = [
                pages_by_url[href]
                for href in hrefs[:follow_limit]
                if href in pages_by_url
            ]
            nested_links += [
                (href, section)
                for target in targets
                for href in extract_card_links(target["html"])
            ]
    return [
        {"url": href[:255], "name": name, "url_txt": href}
        for href, name in menu_links + nested_links
    ]


def next_url(row, selector):
    href = first_match(Document(row["html"]).values(selector))
    return resolve_url(row["url"], href) if href else None


def follow_pagination(
    start_pages, fetches, selector="a.pagination__next", max_pages=500
):
    pages_by_url = index_pages_by_url(fetches)
    for start_page in start_pages:
        url, visited = start_page["url"], set()
        while url in pages_by_url and url not in visited and len(visited) < max_pages:
            visited.add(url)
            yield {
                "start_id": start_page["id"],
                "page_no": len(visited),
                "url": url,
                "fetch_id": pages_by_url[url]["fetch_id"],
            }
            url = next_url(pages_by_url[url], selector)


def reachable_fetches(start_pages, fetches):
    visited_ids = {
        visit["fetch_id"] for visit in follow_pagination(start_pages, fetches)
    }
    return [row for row in fetches if row["fetch_id"] in visited_ids]


def item_links(fetches):
    for row in deduplicate_and_sort(fetches):
        for href in Document(row["html"]).values(
            ".b-list__items_nofooter a.s-item__link"
        ):
            if url := canonicalise_url(href):
                yield {"url": url[:255], "name": None, "url_txt": href}


def product_links(fetches):
    rules_by_shop = {
        "department": [("div.pdp-link", "a", ""), ("h3", "a", "/product/show")],
        "retailer": [(".s-result-item", "h2 a", "")],
    }
    for row in deduplicate_and_sort(
        row for row in fetches if row["page_kind"] == "list"
    ):
        page, hrefs = Document(row["html"]), set()
        for tile_selector, link_selector, href_substring in rules_by_shop.get(
            row["shop"], []
        ):
            links = [
                link for link in page.select(link_selector) if "href" in link.attributes
            ]
            for tile in page.select(tile_selector):
                hrefs.add(
                    first_match(
                        (
                            link.attributes["href"]
                            for link in links
                            if tile in link.ancestors()
                        ),
                        "",
                        href_substring,
                    )
                )
        for url in {resolve_url(row["url"], href) for href in hrefs if href}:
            yield {"fetch_id": row["fetch_id"], "shop": row["shop"], "url": url}


def product_pages(fetches, shop):
    linked_urls = {
        link["url"] for link in product_links(fetches) if link["shop"] == shop
    }
    pages_by_url = index_pages_by_url(
        row for row in fetches if (row["shop"], row["page_kind"]) == (shop, "product")
    )
    return [
        (url, Document(row["html"]))
        for url, row in pages_by_url.items()
        if url in linked_urls
    ]


def department_products(fetches):
    for url, page in product_pages(fetches, "department"):
        brand = first_match(page.texts("a.product-brand"))
        description_node = first_match(page.select("div.collapsible-xl"))
        failed = brand is None or description_node is None
        description_html = (
            ""
            if failed
            else page.html[description_node.start : description_node.end]
            .partition("<br>")[0]
            .strip()
        )
        breadcrumbs = (
            [] if failed else [*dict.fromkeys(page.texts("div.product-breadcrumb a"))]
        )
        yield {
            "url": url,
            "title": first_match(page.texts(".product-name")),
            "price": first_match(page.texts("span.formatted_sale_price")),
            "brand": (brand or "").replace("\n", ""),
            "description": re.sub(r"<[^>\n]*>|\n", "", description_html).replace(
                "Details", ""
            ),
            "category": re.sub("[\n ]", "", "/".join(breadcrumbs[:-1]).strip()),
            "failed": failed,
        }


def retailer_products(fetches):
    for url, page in product_pages(fetches, "retailer"):
        cells = (
            cell
            for cell in page.select("#prodDetails td.a-size-base.prodDetAttrValue")
            if cell.position > 1
        )
        header_by_cell = {
            cell: cell.parent.children[cell.position - 2] for cell in cells
        }
        manufacturer_cells = [
            cell
            for cell, th in header_by_cell.items()
            if th.tag == "th" and "Manufacturer" in page.deep(th)
        ]
        yield {
            "url": url,
            "title": first_match(page.texts("#productTitle"), "").strip(),
            "price": first_match(page.texts("span.a-offscreen"), "").strip(),
            "brand": first_match(page.texts("span.po-break-word"), "").strip(),
            "manufacturer": first_match(page.own(*manufacturer_cells)),
            "category": first_match(
                (
                    node.attributes.get("data-category", "")
                    for node in page.select("#nav-subnav")
                ),
                "",
            ),
            "category_display": first_match(
                page.texts("span.nav-a-content"), ""
            ).replace("\n", ""),
            "description": page.deep(*page.select("#feature-bullets ul li")),
        }
