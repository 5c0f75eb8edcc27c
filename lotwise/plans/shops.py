"""Product extraction jobs for the department store and the retailer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.text import first, trimmed
from lotwise.operators import shop_pages
from lotwise.operators.chains import (
    MAX_PAGES,
    extract_pagination_links,
    follow_pagination_with_urls,
    follow_pagination,
)
from lotwise.operators.joins import lookup_join, skew_join
from lotwise.operators.ranking import keep_first_per_key
from lotwise.session import run_concurrently
from lotwise.sources.csv_files import CsvFiles
from lotwise.sources.outputs import JobOutput
from lotwise.sources.tables import read_table
from lotwise.storage import checkpoint


def shop_product_links(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract each list page's absolute product URLs. Record pages with none, as their markup may have changed."""
    out = JobOutput(spark, output)
    list_pages = shop_pages.parse_list_pages(
        read_table(spark, source, "shop_pages"), out.screen("list"), *shop_pages.SHOPS
    )
    out.table(
        "list_pages_without_products",
        list_pages.filter(F.size("product_urls") == 0).drop("product_urls"),
    )
    return list_pages.select("fetch_id", "shop", F.explode("product_urls").alias("url"))


def start_url_coverage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the first stored list page and its product count for each start URL in ``navs/``.

    A URL without a ``fetch_id`` has not been fetched yet; one without products may be stale.
    """
    records = CsvFiles.read(spark, source, "navs").plain_records()
    start_urls = records.select(
        "file_path", "record_no", trimmed(first(F.col("fields"))).alias("url")
    )
    coverage = lookup_join(
        start_urls, _deduplicate_list_pages(source, JobOutput(spark, output)), "url"
    )
    return coverage.selectExpr(
        "file_path", "record_no", "url", "list_fetch_id AS fetch_id", "products"
    )


def department_menu_links(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    after: int = 8,
    before: int = 10,
) -> DataFrame:
    """Return the department store's navigation links, flagging those a crawl follows and counting their products.

    A crawl follows every link in the fifth menu, and links in the second numbered strictly between ``after`` and
    ``before``. Followed links that yield no products are written to a separate table.
    """
    out = JobOutput(spark, output)
    home_pages = read_table(spark, source, "menu_pages").filter(
        F.col("site") == "department"
    )
    links, list_pages = run_concurrently(
        spark,
        lambda: shop_pages.extract_menu_links(home_pages, out.screen("menu")),
        lambda: _deduplicate_list_pages(source, out),
    )
    is_selected = (F.col("menu_no") == shop_pages.WHOLE_MENU) | F.col(
        "link_no"
    ).between(after + 1, before - 1)
    is_followed = F.col("url").isNotNull() & is_selected
    links_with_counts = lookup_join(links, list_pages, "url").select(
        *links.columns,
        is_followed.alias("followed"),
        F.when(is_followed, F.col("list_fetch_id")).alias("list_fetch_id"),
        F.when(is_followed, F.col("products")).cast("bigint").alias("product_links"),
    )
    saved_links = out.table("menu_links", links_with_counts)
    links_without_products = saved_links.filter(
        "followed AND coalesce(product_links, 0) = 0"
    ).select("url", "list_fetch_id")
    out.table("followed_links_without_products", links_without_products.distinct())
    return saved_links


def search_result_products(
    spark: SparkSession, source: str, output: str | None = None, budget: int = MAX_PAGES
) -> DataFrame:
    """Return the retailer's products in each search term's paginated results, with the first page each appears on."""
    fetches = read_table(spark, source, "search_pages")
    page_filter = JobOutput(spark, output).screen("search")
    selectors = {"hrefs": shop_pages.RETAILER_PRODUCT_LINKS}
    pages = extract_pagination_links(
        fetches, page_filter, shop_pages.RETAILER_NEXT_LINKS, **selectors
    )
    searches = fetches.selectExpr("search_term AS start_id", "url").dropna().distinct()
    products = pages.select(
        "fetch_id",
        F.explode(shop_pages.resolve_product_urls("hrefs")).alias("product_url"),
    )
    search_results = skew_join(
        follow_pagination(searches, pages, budget), products, ["fetch_id"]
    )
    by_product = search_results.groupBy(
        F.col("start_id").alias("search_term"), "product_url"
    )
    return by_product.agg(
        F.min("page_no").alias("first_page_no"), F.count("*").alias("pages")
    )


def retailer_result_chains(
    spark: SparkSession, source: str, output: str | None = None, budget: int = MAX_PAGES
) -> DataFrame:
    """Return the retailer's result pages in pagination order, starting from each list page no other page links to."""
    fetches = shop_pages.filter_fetches(
        read_table(spark, source, "shop_pages"), "retailer", "list"
    )
    pages = extract_pagination_links(
        fetches, JobOutput(spark, output).screen("list"), shop_pages.RETAILER_NEXT_LINKS
    )
    linked_urls = (
        pages.filter(F.col("next_url") != F.col("url"))
        .select(F.col("next_url").alias("url"))
        .distinct()
    )
    start_pages = pages.join(linked_urls, "url", "left_anti").select(
        F.col("fetch_id").alias("start_id"), "url"
    )
    return follow_pagination_with_urls(start_pages, pages, budget)


def scrape_department_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract the department store's linked products.

    Products, failed URLs and processed list pages are appended to three CSV folders. The appends are
    idempotent, so the job can be rerun after an interruption or when more pages have been fetched.
    """
    out = JobOutput(spark, output)
    fetches = read_table(spark, source, "shop_pages")
    list_pages = shop_pages.parse_list_pages(fetches, out.screen("list"), "department")
    products = checkpoint(
        shop_pages.department_products(fetches, list_pages, out.screen("product"))
    )
    out.append_csv("department_products", products.drop("failed"), ["url"])
    out.append_csv(
        "department_errors", products.filter("failed").select("url"), ["url"]
    )
    processed_pages = list_pages.select(
        "fetch_id", "url", F.current_timestamp().alias("processed_at")
    )
    out.append_csv("department_log", processed_pages, ["fetch_id"])
    return products


def scrape_retailer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract and write the products that the retailer's search results link to."""
    out = JobOutput(spark, output)
    fetches = read_table(spark, source, "shop_pages")
    list_pages = shop_pages.parse_list_pages(fetches, out.screen("list"), "retailer")
    return out.table(
        "retailer_products",
        shop_pages.extract_retailer_products(
            fetches, list_pages, out.screen("product")
        ),
    )


def _deduplicate_list_pages(source: str, out: JobOutput) -> DataFrame:
    """Return the department store's first stored list page per ``url``, with its product count as ``products``."""
    list_pages = shop_pages.parse_list_pages(
        read_table(out.spark, source, "shop_pages"), out.screen("list"), "department"
    )
    product_counts = list_pages.selectExpr(
        "url", "fetch_id AS list_fetch_id", "size(product_urls) AS products"
    )
    return checkpoint(keep_first_per_key(product_counts, ["url"], ["list_fetch_id"]))
