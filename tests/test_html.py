from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.frames import from_records
from lotwise.functions.html import Page, Selector
from lotwise.operators import pages
from tests.plain_crawler import Document

SELECTOR_PATHS = {
    "div span": (Selector("div"), Selector("span")),
    ".a .b": (Selector(classes="a"), Selector(classes="b")),
    "div.a.b > span": (Selector("div", "a b"), Selector("span", direct_child=True)),
    "#x div > span:nth-child(2)": (
        Selector(id="x"),
        Selector("div"),
        Selector("span", nth_child=2, direct_child=True),
    ),
}

leaf_nodes = st.sampled_from(
    [
        "one",
        " &amp; ",
        "1 < 2",
        "<br>",
        "<!-- <span>no</span> -->",
        "<script>'<span>'</script>",
    ]
)
attributes = st.sampled_from(
    ["", ' class="a"', " class='b a'", " class=b", ' id="x" title="a>b"', ' CLASS="ab"']
)
documents = st.recursive(
    leaf_nodes,
    lambda child_strategy: st.builds(
        lambda tag, attrs, children: f"<{tag}{attrs}>{''.join(children)}</{tag}>",
        st.sampled_from(["div", "span", "DIV"]),
        attributes,
        st.lists(child_strategy, max_size=4),
    ),
    max_leaves=30,
)


@settings(deadline=None, max_examples=300, database=None)
@given(documents)
def test_selectors_match_reference_parser(html):
    page, document = Page(html), Document(html)
    for css, path in SELECTOR_PATHS.items():
        assert pages.texts(*path)(page) == document.texts(css)
        assert "".join(pages.nested_texts(*path)(page)) == document.deep(
            *document.select(css)
        )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!?-='\" &#;x",
                "<a",
                "</a",
                "<p>",
                "<li",
                "<!--",
                "<script",
                "</script",
            ]
        )
    )
)
def test_parser_tolerates_malformed_html(fragments):
    page = Page(html := "<a>" + "".join(fragments))
    links = page.find(Selector("a"))
    assert links and all(
        page.markup(link).startswith("<a") and page.markup(link) in html
        for link in links
    )
    assert set(page.own_texts(*links)) <= set(page.all_texts(*links))


def test_optional_end_tags_are_implied():
    page = Page("<ul><li><p>a<li>b</ul><table><tr><th>Maker<td>c<tr><td>d</table>")
    assert pages.texts(Selector("li", nth_child=2))(page) == ["b"]
    assert pages.texts_beside_heading("Maker", Selector("td"))(page) == ["c"]


def test_query_parameters_are_not_decoded_as_entities():
    page = Page('<a href="?a&amp;b&copy=1&region=2&#38;c&lt"></a><a href=/x/>y</a>')
    assert pages.attributes("href", Selector("a"))(page) == [
        "?a&b&copy=1&region=2&c<",
        "/x/",
    ]
    assert pages.texts(Selector("a"))(page) == ["y"]


def test_parser_handles_deep_nesting_and_unmatched_end_tags():
    page = Page("<div>" * 50_000 + "</b>" * 50_000 + "<span>deep</span>")
    assert pages.texts(Selector("div"), Selector("span"))(page) == ["deep"]


def test_parse_failure_records_reason_without_affecting_other_pages(spark):
    # The second page is deliberately corrupt: its numeric character reference is too long to convert.
    rows = [
        {"fetch_id": 1, "html": "<b>fine</b>"},
        {"fetch_id": 2, "html": f"<b>&#{'9' * 5000};</b>"},
    ]
    pages_df = from_records(spark, rows, {"fetch_id": "bigint", "html": "string"})
    valid_row, failed_row = sorted(
        pages.parse_pages(pages_df, {"bold": pages.texts(Selector("b"))}).collect()
    )
    assert (valid_row.bold, valid_row.reason, failed_row.bold) == (["fine"], None, [])
    assert failed_row.reason.startswith("unreadable page")


def test_large_pages_use_small_arrow_batches(spark):
    session = spark.newSession()
    pages_df = session.range(0, 400, 1, 1).selectExpr(
        "id AS fetch_id", "repeat(string(id % 10), 20000) AS html"
    )
    assert (
        pages.parse_pages(pages_df, {"bold": pages.texts(Selector("b"))}).count() == 400
    )
    first_per_batch_df = pages_df.mapInArrow(
        lambda batches: (batch.slice(0, 1) for batch in batches), pages_df.schema
    )
    assert first_per_batch_df.count() >= 7
