"""DuckDB reference queries for the price distribution jobs."""

from lotwise.plans.cleaning_sql import LISTINGS_WITH_FENCES, LISTING_COUNTRIES

PRICE_OUTLIERS = f"""
SELECT id, price, if(price < lower_fence, 'low', 'high') AS side, lower_fence, upper_fence
FROM ({LISTINGS_WITH_FENCES}) WHERE NOT inside
"""

PRICES_BY_COUNTRY = f"""
SELECT country, count(*) AS listings, avg(price) AS mean_price, quantile_cont(price, 0.25) AS q1,
    quantile_cont(price, 0.5) AS median_price, quantile_cont(price, 0.75) AS q3
FROM ({LISTINGS_WITH_FENCES}) JOIN ({LISTING_COUNTRIES}) USING (id) WHERE inside GROUP BY country
"""

_STAGE_CTES = f"""
WITH staged AS (
    SELECT unnest(if(inside, ['before', 'after'], ['before'])) AS stage, price FROM ({LISTINGS_WITH_FENCES})
), figures AS (
    SELECT stage, count(price) AS listings, min(price) AS min_price, quantile_cont(price, 0.25) AS q1,
        quantile_cont(price, 0.5) AS median_price, quantile_cont(price, 0.75) AS q3, max(price) AS max_price,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (VALUES ('before'), ('after')) stages(stage) LEFT JOIN staged USING (stage) GROUP BY stage
)
"""

PRICE_BOX_SUMMARY = f"""
{_STAGE_CTES}, marked AS (
    SELECT *, price BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9 AS inside
    FROM figures LEFT JOIN staged USING (stage)
)
SELECT * EXCLUDE (price, inside), min(price) FILTER (inside) AS lower_whisker,
    max(price) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outliers
FROM marked GROUP BY ALL
"""

PRICE_HISTOGRAMS = f"""
{_STAGE_CTES}, layouts AS (
    SELECT stage, binning, min_price,
        CASE WHEN max_price = min_price THEN 1 WHEN binning != 'auto' THEN binning::BIGINT
            ELSE ceil(greatest(log2(listings) + 1,
                (max_price - min_price) * pow(listings, 1 / 3) / nullif(2 * (q3 - q1), 0)))::BIGINT END AS bins,
        (max_price - min_price) / bins AS width
    FROM (SELECT *, unnest(['10', '30', 'auto']) AS binning FROM figures WHERE listings > 0)
), binned AS (
    SELECT *, if(width = 0, 0, least(floor((price - min_price) / width + 1e-9), bins - 1))::BIGINT AS bin_no
    FROM staged JOIN layouts USING (stage)
)
SELECT stage, binning, bin_no, bins, min_price + bin_no * width AS lower_edge,
    min_price + bin_no * width + width AS upper_edge, count(*) AS listings
FROM binned GROUP BY ALL
"""
