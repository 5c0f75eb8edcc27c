"""Small edge-case tables. All URLs, addresses, pages and malformed strings are synthetic test data."""

import math
import random
from datetime import UTC, datetime
from itertools import cycle

MARKET_URL = "https://m.example"
# Deliberately malformed: the numeric character reference is too long to convert to an integer.
UNPARSEABLE_HTML = f'<a href="&#{"9" * 5000};">x</a>'
LONG_ITEM_URL = f"{MARKET_URL}/itm/{'9' * 260}"

PRICES = (
    "C $1,249.00",
    "GBP 7.50",
    "24,99 $",
    "C $12.00 to C $15.00",
    "C $9.99 ea.",
    " ",
    "C $0.00",
    "5.",
    ".5",
    ".",
    "1.#IND",
    "9" * 400,
    None,
    "N/A",
    "-3",
    *(f"C ${100 + step / 4:.2f}" for step in range(32)),
)
SALES = (
    "901",
    "4.8K",
    "2.1M",
    "32.3K",
    "2 K",
    ".5M",
    "1e3",
    "5k",
    "5f",
    "1,204",
    "1_000",
    "10K+",
    "1.5KM",
    "K",
    "nan",
    None,
    "\xa07\n",
    "-2.7",
    "1e30",
    "1e999",
    "K1K",
    "Infinity",
    "0x10",
    *map(str, range(20)),
)
COMMENTS = (
    '["a", "", "a"]',
    "[]",
    '["cut',
    '["a", 1]',
    '["a", null]',
    '[["a"]]',
    '{"a": "b"}',
    '"a"',
    "['a']",
    '["a"] x',
    ' [ "\\ud83d\\ude00\\n" ,"\\u00e9\\\\" ] ',
    None,
    "null",
)
TITLES = (
    "Red wool coat",
    "COAT, wool; red!",
    "the red wool coat",
    "red red coat",
    "The and",
    "",
    "x y z",
    "***",
    "Caf\xe9 cr\xe8me scarf",
    "Cafe\N{COMBINING ACUTE ACCENT} scarf",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}zmir rug",
    "snake_case 42 a b blue denim jacket",
    "blue denim jacket blue denim jacket",
    "\N{MATHEMATICAL BOLD SMALL A}\N{MATHEMATICAL BOLD SMALL B} \N{FULLWIDTH LATIN SMALL LETTER A}b boots",
    "\N{GREEK CAPITAL LETTER OMICRON}\N{GREEK CAPITAL LETTER SIGMA} hat \N{TOP HAT}",
)

ITEM_PAGE = f"""<!DOCTYPE html><html><head><title>a <b> c</title>
<script>var s = '<h1 class="x-item-title__mainTitle"><span>In a script</span></h1>';</script></head><body>
<!-- <div class="x-price-primary"><span class="ux-textspans">C $0</span></div> -->
<NAV data-x='a>b' CLASS='wide breadcrumbs'><ul><li><a class=seo-breadcrumb-text><span>&nbsp;A &amp; B </span></a></li>
<li><a class="seo-breadcrumb-text"><span>C<span>D</span>E</span></a></li></ul></NAV>
<h1 class="x-item-title__mainTitle"><span><b>Bold</b> 1 < 2 {"&#128512;" * 600}<!-- cut -->tail</span></h1>
<div class="x-price-primary-not"><span class="ux-textspans">C $1</span></div>
<div class="x-price-primary"><div><div></div></div><span class="ux-textspans">EUR 5</span></div>
<span class="x-price-approx__price"><span>US $6</span><span>C $7</span></span>
<div class="ux-layout-section-evo__row wide"><span>Brand</span><span class="ux-textspans">Wrong row</span></div>
<div class="ux-layout-section-evo__row"><span>Brand<span class="ux-textspans">Inside</span></span></div>
<span class="ux-textspans x">Extra class</span><p><span class="ux-textspans"> N/A</span></p>
<iframe id="desc_ifr"></iframe><iframe src="/d?a=1&amp;b=2" id="desc_ifr"></iframe>
<div class="d-shipping-minview"><span class="ux-textspans--SECONDARY">Located in: Located in: X&#160;</span></div>
<div class="ux-layout-section--returns"><span class="ux-textspans">RetSee detailsurns:</span></div>
<div><br><i></i><div class="d-stores-info-categories__container__info__section__item"><b></b><span>no</span>
<u><span> 12K </span></u></div></div>
<div class="x-wtb-signals"><span class="ux-textspans">24h trending, </span><span class="ux-textspans">1,204</span></div>
<div id="why2buy"><span class="w2b-sgl">many watchers_3</span><span class="w2b-sgl">7 watchers</span></div>
</body></html>"""


def build_tables() -> dict[str, list[dict]]:
    return {
        "item_pages": _item_pages(),
        "browse_pages": _browse_pages(),
        "shop_pages": _shop_pages(),
        "search_pages": _search_pages(),
        "menu_pages": _menu_pages(),
        "page_links": _links(
            ["/b/loop", "/b/joins", "/b/self", "/b/failed", "/b/nowhere"]
        ),
        "scrape_links": _links(
            [
                "/itm/1",
                "/itm/new",
                "/itm/notice",
                "/itm/NEW",
                "/itm/x",
                LONG_ITEM_URL[len(MARKET_URL) :],
            ]
        ),
        "scraped_links": _raw_listings(),
        "export_files": _export_files(),
        "priced_listings": _priced_listings(),
        "price_requests": _price_requests(),
        "countries": [
            {"list_order": order, "country": name}
            for order, name in [
                (7, "Avaland"),
                (2, "Ava"),
                (3, "B (x)"),
                (9, "Non"),
                (1, "\xc9ria"),
                (11, "Ava"),
            ]
        ],
        "stop_words": [{"word": "the"}, {"word": "and"}],
    }


def make_fetch(fetch_id: int, url: str, html: str | None, **extra_fields) -> dict:
    return {
        "fetch_id": fetch_id,
        "url": url,
        "html": html,
        "fetched_at": datetime(2025, 1, 1, tzinfo=UTC),
        **extra_fields,
    }


def make_title_html(title: str) -> str:
    return f'<h1 class="x-item-title__mainTitle"><span>{title}</span></h1>'


def make_result_page(next_href: str | None, *item_hrefs: str) -> str:
    links = "".join(
        f'<li><a class="s-item__link" href="{href}">x</a></li>' for href in item_hrefs
    )
    next_link = (
        ""
        if next_href is None
        else f'<a class="pagination__next" href="{next_href}">n</a>'
    )
    return f'<ul class="b-list__items_nofooter">{links}</ul><a class="pagination__next">none</a>{next_link}'


def make_search_page(next_href: str, *product_hrefs: str) -> str:
    tiles = "".join(
        f'<div class="s-result-item"><h2><a href="{href}">x</a></h2></div>'
        for href in product_hrefs
    )
    return f'{tiles}<div class="s-pagination-container"><a href="{next_href}">n</a><a href="/last">n</a></div>'


def _links(paths: list[str]) -> list[dict]:
    return [
        {
            "id": 3 * i + 1,
            "url": (MARKET_URL + path)[:255],
            "url_txt": MARKET_URL + path,
        }
        for i, path in enumerate(paths)
    ]


def _item_pages() -> list[dict]:
    return [
        make_fetch(9, f"{MARKET_URL}/itm/new#top", make_title_html("Later")),
        make_fetch(1, f"{MARKET_URL}/itm/new", None),
        *[make_fetch(4, "HTTPS://m.example/itm/new;v=1?x=/;", ITEM_PAGE)] * 3,
        make_fetch(5, f"{MARKET_URL}/itm/notice", ""),
        make_fetch(6, f"{MARKET_URL}/itm/1", make_title_html("Stored already")),
        make_fetch(7, "/itm/x", make_title_html("Relative")),
        make_fetch(8, "http://M.example:80;p", make_title_html("Not queued")),
        make_fetch(10, f"{MARKET_URL}/a;b/c;d;e", "<p>Gone"),
        make_fetch(12, LONG_ITEM_URL + "1", make_title_html("Long, later")),
        make_fetch(11, LONG_ITEM_URL + "2", make_title_html("Long")),
    ]


def _browse_pages() -> list[dict]:
    def make_cards(*paths: str) -> str:
        no_image_card = '<a class="b-guidancecard__link b-guidancecard__link--noimg" href="/no">x</a>'
        return no_image_card + "".join(
            f'<a href="{MARKET_URL}{path}" class="b-guidancecard__link">x</a>'
            for path in paths
        )

    tiles = "".join(
        f'<a class="b-visualnav__tile" href="{MARKET_URL}{path}">x</a>'
        for path in ("/b/t?a&amp;b", "/b/f1")
    )
    return [
        make_fetch(
            1,
            f"{MARKET_URL}/b/loop",
            make_result_page(
                "?p=2#x",
                f"{MARKET_URL}/itm/a?first",
                f"{MARKET_URL}/itm/a?second",
                "/rel",
            ),
        ),
        *[
            make_fetch(
                2,
                f"{MARKET_URL}/b/loop?p=2",
                make_result_page("../b/./loop?p=3", f"{MARKET_URL}/itm/1"),
            )
        ]
        * 2,
        make_fetch(
            3,
            f"{MARKET_URL}/b/loop?p=3",
            make_result_page("//m.example/b/loop?p=2", "http://M.example:80;p"),
        ),
        make_fetch(
            30,
            f"{MARKET_URL}/b/loop?p=3",
            make_result_page(None, f"{MARKET_URL}/itm/refetched"),
        ),
        make_fetch(4, f"{MARKET_URL}/b/joins", None),
        make_fetch(
            5,
            f"{MARKET_URL}/b/joins",
            make_result_page("loop?p=3", "", f"{MARKET_URL}/itm/{'b' * 300}"),
        ),
        make_fetch(6, f"{MARKET_URL}/b/self", make_result_page("#again")),
        make_fetch(7, f"{MARKET_URL}/b/failed", None),
        make_fetch(
            8,
            f"{MARKET_URL}/b/unreached",
            make_result_page("", f"{MARKET_URL}/itm/unreached"),
        ),
        make_fetch(
            20,
            f"{MARKET_URL}/m/1",
            make_cards("/b/c1", "/b/c2", "/b/c3", "/b/loop"),
            menu_section="Women's Shoes",
        ),
        make_fetch(
            21,
            f"{MARKET_URL}/m/2",
            make_cards("/b/c2", "/b/" + "c" * 300),
            menu_section="Men's Shoes",
        ),
        make_fetch(
            22,
            f"{MARKET_URL}/m/3",
            tiles + make_cards("/b/ignored"),
            menu_section="Men's Clothing",
        ),
        make_fetch(23, f"{MARKET_URL}/m/4", tiles, menu_section="Jewellery"),
        make_fetch(24, f"{MARKET_URL}/m/5", None, menu_section="Men's Shoes"),
        make_fetch(
            10,
            f"{MARKET_URL}/b/c1",
            make_cards("/b/f1", "/b/c3") + make_result_page("", f"{MARKET_URL}/a;b/c"),
        ),
        make_fetch(12, f"{MARKET_URL}/b/c2", make_cards("/b/late")),
        make_fetch(11, f"{MARKET_URL}/b/c2", make_cards("/b/f2")),
        make_fetch(13, f"{MARKET_URL}/b/c3", make_cards("/b/unfollowed")),
    ]


def _shop_pages() -> list[dict]:
    department_list = """<div class="pdp-link"><a>x</a><a href="../p/1#r">x</a><a href="/p/no">x</a></div>
        <div class="pdp-link"><a href="">x</a><a href="/p/no">x</a></div><div class="pdp-link"><a href="/p/1">x</a>
        <div class="pdp-link"><a href="//s.example/p/2">x</a></div></div>
        <h3><a href="/brands">x</a><a href="/product/show/3?a&amp;b">x</a></h3>"""
    department_product = """<div class="product-breadcrumb"><a> A b\n</a><a>C</a><a> A b\n</a><a>Last</a></div>
        <a class="product-brand">\n B\n</a><div class="collapsible-xl"> <h2>Details</h2>x &amp; <i\n>y</i><br>z</div>"""
    retailer_list = "".join(
        f'<li class="s-result-item"><a href="/z"></a><h2><a href="/p/{n}"></a></h2>'
        for n in "12"
    )
    retailer_product = """<span id="productTitle">&nbsp;T </span><div id="nav-subnav"></div>
        <div id="nav-subnav" data-category="second"></div><div id="prodDetails"><table>
        <tr><th>manufacturer</th><td class="a-size-base prodDetAttrValue">lower case</td></tr>
        <tr><th><b>Manu</b>facturer:</th> <td class="prodDetAttrValue a-size-base"> M </td></tr></table></div>
        <div id="feature-bullets"><ul> <li>a<ul><li><b>b</b></li></ul>c</li> </ul></div>"""
    pages = [
        ("department", "list", "/c/1", department_list),
        ("department", "list", "/c/2", "<p>Nothing here</p>"),
        ("department", "product", "/p/1", None),
        ("department", "product", "/p/1", department_product),
        ("department", "product", "/p/1", "<p>Later</p>"),
        (
            "department",
            "product",
            "/p/2",
            '<b class="product-name">N/A</b>'
            + department_product.replace("product-brand", "x"),
        ),
        (
            "department",
            "product",
            "/product/show/3?a&b",
            department_product.replace("collapsible-xl", "x"),
        ),
        ("department", "product", "/p/unlinked", department_product),
        ("retailer", "list", "/s", retailer_list.replace("</h2>", "</h2></li>")),
        ("retailer", "product", "/p/1", retailer_product),
        ("retailer", "product", "/p/2", ""),
        ("other", "list", "/c/1", department_list),
    ]
    rows = [
        make_fetch(i, f"https://s.example{path}", html, shop=shop, page_kind=kind)
        for i, (shop, kind, path, html) in enumerate(pages)
    ]
    return [*rows, rows[0], rows[3]]


def _search_pages() -> list[dict]:
    pages = [
        (
            "/s?k=hat",
            "hat",
            make_search_page("?k=hat&amp;p=2", "/p/1", "/p/1#again", ""),
        ),
        ("/s?k=hat", "hat", make_search_page("", "/p/refetched")),
        ("/s?k=hat&p=2", None, make_search_page("/s?k=hat&amp;p=3", "/p/2", "/p/1")),
        ("/s?k=hat&p=3", None, make_search_page("/s?k=hat", "/p/3")),
        ("/s?k=cap", "cap", make_search_page("/s?k=hat&amp;p=3", "/p/2")),
        ("/s?k=rug", "rug", None),
        ("/s?k=stray", None, make_search_page("", "/p/stray")),
    ]
    base_url = "https://s.example"
    return [
        make_fetch(i, base_url + path, html, search_term=term)
        for i, (path, term, html) in enumerate(pages)
    ]


def _menu_pages() -> list[dict]:
    def make_menu(state: str, *hrefs: str) -> str:
        links = "".join(
            f'<li><a class="dropdown-link" {href}>x</a></li>' for href in hrefs
        )
        return f'<ul class="dropdown {state}">{links}</ul>'

    second_menu = make_menu(
        "show", "", 'href=""', *['href="/c/1"'] * 7, 'href="c/2#top"', 'href="/c/1"'
    )
    fifth_menu = (
        make_menu("hidden", 'href="/no"')
        + make_menu("show", 'href="/c/1"', "", 'href="/c/9"')
        + make_menu("show", 'href="/no"')
    )
    navbar = f'<ul><li></li><li class="nav-item">{second_menu}</li><b></b><li></li><li class="nav-item">{fifth_menu}</li></ul>'
    category_list = f"""<div id="s0-27-9-0-1[0]-0-1[0]-0-12-list"><a href="/outside">x</a><ul><li><a>x</a>
        <a href="/b/belts?a&amp;b">x</a><ul><li><a href="{LONG_ITEM_URL}1">x</a><a href="{LONG_ITEM_URL}2">x</a></li></ul></li>
        <li><a href="{MARKET_URL}/b/loop">x</a><!-- <a href="/comment">x</a> --></li></ul></div>"""
    accessories_fields = {"site": "market", "menu_section": "Men's Accessories"}
    return [
        *[make_fetch(1, "https://s.example/", navbar, site="department")] * 2,
        make_fetch(2, "https://s.example/", "<p>Closed</p>", site="department"),
        make_fetch(3, "https://s.example/", None, site="department"),
        *[
            make_fetch(
                5, f"{MARKET_URL}/m/belts", category_list + navbar, **accessories_fields
            )
        ]
        * 2,
        make_fetch(6, f"{MARKET_URL}/m/bare", "", **accessories_fields),
        make_fetch(
            4,
            f"{MARKET_URL}/m/other",
            category_list,
            site="market",
            menu_section="Women's Accessories",
        ),
    ]


def _raw_listings() -> list[dict]:
    column_values = {
        "name": (
            'Coat, "new"',
            " padded\t",
            "a\r\nb\rc\nd",
            "back\\slash\\",
            '\\"',
            "None",
            "none",
            '"',
            "#1",
            "\x00",
        ),
        "price": PRICES,
        "seller_item_sold": SALES,
        "seller_feedback_comments": COMMENTS,
        "item_condition": ("Used", "New", "new", None, "Used", "New", "NULL"),
        "shipping": (
            "Free",
            "(approx. C $1)",
            "Fee Fee",
            "Lcted in: Fee",
            "no fee",
            None,
        ),
        "located_in": (
            "Avaland",
            "avaland",
            "B (x), Ava",
            "B x",
            "None",
            "Avaville, \xc9ria",
            None,
            " ",
            "B (x)",
        ),
        "return_policy": (
            "30 days",
            "NOT accepted",
            "economy",
            " ",
            "",
            None,
            "N/A",
            "Idk",
        ),
        "money_back": ("Yes", "No", "eYES", None, "H"),
        "trending": ("No", "Yes/41", "nan"),
        "category": (
            "A/B",
            "A/C",
            "",
            "A/B",
            "a/b",
            "A/D",
            "A/B",
            "A/C",
            "A/B",
            "A/B",
            "A/E",
        ),
        "brand": ("Acme", "acme ", "<NA>", "Acme"),
        "stock": ("3 left",),
    }
    rows = zip(range(1, 200), *map(cycle, column_values.values()))
    return [
        {"id": i, "url": f"{MARKET_URL}/itm/{i}", **dict(zip(column_values, row))}
        for i, *row in rows
    ]


def _export_files() -> list[dict]:
    files = {
        "bak/a.csv": 'price,title,other\r\n\r\n" 1,5 ","say ""hi""\r\n\nthere",x\nN/A,back\\\n1,2,3,\n \n""\n1,2\n1,2',
        "bak/b c+d%20.csv": "\n\nmanufacturer\nM\n",
        "bak/header.csv": "title,price",
        "bak/empty.csv": "",
        "bak/upper.CSV": "title\nx\n",
        "bak/deeper/c.csv": "title\nx\n",
        "lots/a.csv": f'name,id,extra\nx,1,y\n"a\nb",-007\nx,1,y\nx,1.0\nx,+1\nx, 1\nx,\nx,{2**63}\nx,1,,\nx',
        "lots/b.csv": 'id,name\n"1\n",x\n-9223372036854775808,"'
        + 'long ""text"", ' * 5000
        + '"\n',
        "lots/no_id.csv": "Id,name\n1,x\n",
        "lots/header.csv": "id,url\r\n",
        "lots/blank.csv": "\n\r\n",
        "lots/empty.csv": "",
        "lots/old.csv.old": "id\n1\n",
        "navs/a.csv": 'https://s.example/c/1 ,x\n\n,y\n"https://s.example/?a,b"\r\nN/A\nN/A\n""',
        "proxies/a.csv": "port,ip\n8080,192.0.2.1\n8080,192.0.2.1\n,192.0.2.2\n80,nan\n80,192.0.2.3,x\n080, h\n",
    }
    return [{"file_path": path, "file_text": text} for path, text in files.items()]


def _random_offer(rng: random.Random) -> dict:
    return {
        "name": rng.choice(TITLES),
        "brand": rng.choice(
            ["Acme"] * 6 + ["acme", "Acme ", "", "Unknown", f"rare {rng.randrange(99)}"]
        ),
        "item_condition": rng.choice(
            ["New", "Used", "\N{TOP HAT}", "\N{FULLWIDTH LATIN SMALL LETTER A}"]
        ),
        "located_in": "Ava",
        "shipping": float(rng.randrange(2)),
        "return_policy": rng.randrange(2),
        "money_back": 1,
        "trending": rng.randrange(2),
        "seller_item_sold": float(10 ** rng.randrange(7)),
    }


def _priced_listings() -> list[dict]:
    rng = random.Random(1)
    rows = [
        {
            "listing_id": 7 * i - 20,
            "price": float(rng.randrange(1, 90)),
            "category": rng.choice(TITLES),
        }
        | _random_offer(rng)
        for i in range(88)
    ]
    invalid_overrides = [
        {"price": 0.0},
        {"price": -1.0},
        {"price": math.nan},
        {"price": math.inf},
        {"shipping": math.nan},
    ]
    return [row | override for row, override in zip(rows, invalid_overrides)] + rows[
        len(invalid_overrides) :
    ]


def _price_requests() -> list[dict]:
    rng = random.Random(2)
    overrides = [
        {"name": None},
        {"shipping": None},
        {"seller_item_sold": math.inf},
        {"trending": None},
        {"brand": None},
        {"name": "words never seen"},
        {"item_condition": "NEW", "located_in": None},
        *[{}] * 12,
    ]
    requested_at = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        {
            "request_id": i,
            "requested_at": requested_at,
            **_random_offer(rng),
            **override,
        }
        for i, override in enumerate(overrides)
    ]
    return [*rows, rows[0], rows[9], rows[9]]
