"""DuckDB reference queries for the crawl URL jobs."""

CANONICAL_URLS = r"""
WITH parts AS (
    SELECT DISTINCT fetch_id, html IS NOT NULL AS succeeded,
        regexp_extract(url, '^([hH][tT][tT][pP][sS]?)(://[^/?#]*)([^?#]*/)?([^?#;]*)',
                       ['scheme', 'host', 'folder', 'leaf']) AS part
    FROM item_pages
), fetches AS (
    SELECT fetch_id, succeeded,
        lower(nullif(part.scheme, '')) || part.host || coalesce(part.folder, '') || part.leaf AS canonical_url
    FROM parts
)
SELECT fetch_id, canonical_url,
    (SELECT min(fetch_id) FROM fetches other WHERE other.succeeded AND other.canonical_url = fetches.canonical_url)
        AS first_fetch_id
FROM fetches
"""

CRAWL_FRONTIER = "SELECT id, url, url IN (SELECT url FROM scraped_links) AS already_scraped FROM scrape_links"
