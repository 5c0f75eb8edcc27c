"""DuckDB reference queries for the cleaning jobs."""

from lotwise.plans.files_sql import LISTINGS_WITH_NULLS

PARSED_PRICES = rf"""
WITH numbers AS (
    SELECT id, price AS text, try_cast(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) AS number
    FROM ({LISTINGS_WITH_NULLS})
)
SELECT id, CASE WHEN isfinite(number) THEN number END AS price,
    CASE WHEN text IS NULL THEN 'missing' WHEN isfinite(number) THEN 'parsed' ELSE 'invalid' END AS status
FROM numbers
"""

_SALES_COUNT_PARTS = rf"""
SELECT id, seller_item_sold AS text,
    CASE WHEN contains(text, 'K') THEN 1000 WHEN contains(text, 'M') THEN 1000000 ELSE 1 END AS factor,
    regexp_extract(replace(text, if(contains(text, 'K'), 'K', 'M'), ''),
        '^[\s\v\x85\pZ]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\v\x85\pZ]*$', 1) AS digits
FROM ({LISTINGS_WITH_NULLS})
"""

PARSED_SALES_COUNTS = f"""
WITH numbers AS (SELECT *, try_cast(digits AS DOUBLE) * factor AS number FROM ({_SALES_COUNT_PARTS}))
SELECT id, CASE WHEN isfinite(number) THEN number END AS seller_item_sold,
    CASE WHEN text IS NULL THEN 'missing' WHEN isfinite(number) THEN 'parsed' ELSE 'invalid' END AS status
FROM numbers
"""

LISTING_FLAGS = f"""
SELECT id,
    coalesce(contains(shipping, '$'), false)::DOUBLE AS shipping,
    coalesce(NOT contains(lower(return_policy), 'no'), false)::INTEGER AS return_policy,
    coalesce(contains(lower(money_back), 'yes'), false)::INTEGER AS money_back,
    coalesce(contains(lower(trending), 'yes'), false)::INTEGER AS trending
FROM ({LISTINGS_WITH_NULLS})
"""

LISTING_COUNTRIES = f"""
SELECT id, coalesce(
    (SELECT arg_min(country, list_order) FROM countries WHERE contains(located_in, country)), 'Other'
) AS country
FROM ({LISTINGS_WITH_NULLS})
"""

SELLER_COMMENTS = """
WITH documents AS (
    SELECT id, CASE WHEN json_valid(seller_feedback_comments) THEN seller_feedback_comments::JSON END AS document
    FROM scraped_links
), lists AS (
    SELECT id, json_extract_string(document, '$[*]') AS comments
    FROM documents
    WHERE json_type(document) = 'ARRAY' AND list_distinct(json_type(document, '$[*]')) = ['VARCHAR']
)
SELECT id, generate_subscripts(comments, 1)::INTEGER AS comment_no, unnest(comments) AS comment_text FROM lists
"""

LISTINGS_WITH_FENCES = f"""
WITH complete AS (
    SELECT id, prices.price, sales.seller_item_sold,
        quantile_cont(prices.price, 0.25) OVER () AS q1, quantile_cont(prices.price, 0.75) OVER () AS q3
    FROM ({LISTINGS_WITH_NULLS}) listings
    JOIN ({PARSED_PRICES}) prices USING (id)
    JOIN ({PARSED_SALES_COUNTS}) sales USING (id)
    WHERE name IS NOT NULL AND prices.status = 'parsed' AND sales.status = 'parsed'
)
SELECT id, price, seller_item_sold, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    price BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9 AS inside
FROM complete
"""

CLEANED_LISTINGS_WITHOUT_BOXCOX = f"""
SELECT id, name, fenced.price, coalesce(item_condition, 'Unknown') AS item_condition, flags.shipping,
    country AS located_in, flags.return_policy, coalesce(category, 'Unknown') AS category, flags.money_back,
    fenced.seller_item_sold, flags.trending, coalesce(brand, 'Unknown') AS brand, ln(1 + fenced.price) AS price_log
FROM ({LISTINGS_WITH_NULLS}) listings
JOIN ({LISTINGS_WITH_FENCES}) fenced USING (id)
JOIN ({LISTING_FLAGS}) flags USING (id)
JOIN ({LISTING_COUNTRIES}) located USING (id)
WHERE inside
"""

IMPUTED_LISTINGS = f"""
WITH listings AS ({LISTINGS_WITH_NULLS}), filled AS (
    SELECT id, name, coalesce(prices.price, median(prices.price) OVER ()) AS price,
        coalesce(item_condition, (
            SELECT item_condition FROM listings WHERE item_condition IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )) AS item_condition,
        flags.shipping, country AS located_in,
        if(listings.return_policy IS NULL, 1, flags.return_policy) AS return_policy, category, flags.money_back,
        coalesce(try_cast(trunc(try_cast(digits AS DECIMAL(31, 12))::DECIMAL(38, 12) * factor) AS BIGINT), 0)
            AS seller_item_sold,
        flags.trending, brand
    FROM listings
    JOIN ({PARSED_PRICES}) prices USING (id)
    JOIN ({_SALES_COUNT_PARTS}) sales USING (id)
    JOIN ({LISTING_FLAGS}) flags USING (id)
    JOIN ({LISTING_COUNTRIES}) located USING (id)
), coded AS (
    SELECT * REPLACE (
        if(item_condition IS NULL, NULL, dense_rank() OVER (ORDER BY item_condition) - 1)::INTEGER AS item_condition,
        (dense_rank() OVER (ORDER BY located_in) - 1)::INTEGER AS located_in
    ) FROM filled
), remaining AS (
    SELECT *, quantile_cont(price, 0.25) OVER () AS q1, quantile_cont(price, 0.75) OVER () AS q3
    FROM coded WHERE name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
)
SELECT * EXCLUDE (q1, q3), ln(nullif(price, 0)) AS price_log FROM remaining
WHERE price BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
"""

CLEANING_FUNNEL = f"""
WITH steps(step_no, outcome) AS (
    VALUES (1, 'missing_name'), (2, 'missing_price'), (3, 'missing_items_sold'), (4, 'invalid_price'),
        (5, 'invalid_items_sold'), (6, 'outlier'), (7, 'kept')
), outcomes AS (
    SELECT id, CASE WHEN name IS NULL THEN 1 WHEN prices.status = 'missing' THEN 2 WHEN sales.status = 'missing' THEN 3
        WHEN prices.status = 'invalid' THEN 4 WHEN sales.status = 'invalid' THEN 5 WHEN NOT inside THEN 6 ELSE 7
        END AS step_no
    FROM ({LISTINGS_WITH_NULLS}) listings
    JOIN ({PARSED_PRICES}) prices USING (id)
    JOIN ({PARSED_SALES_COUNTS}) sales USING (id)
    LEFT JOIN ({LISTINGS_WITH_FENCES}) fenced USING (id)
)
SELECT outcome, step_no, count(id) AS listings FROM steps LEFT JOIN outcomes USING (step_no) GROUP BY ALL
"""
