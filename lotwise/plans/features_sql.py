"""DuckDB reference queries for the feature encoding and data splitting jobs."""

from lotwise.plans.targets_sql import USABLE_LISTINGS

ORDINAL_ENCODINGS = """
SELECT feature, feature_value,
    (row_number() OVER (PARTITION BY feature ORDER BY feature_value) - 1)::INTEGER AS code,
    (count(*) OVER (PARTITION BY feature))::INTEGER AS book_size
FROM (
    SELECT DISTINCT feature, feature_value
    FROM (UNPIVOT priced_listings ON category, item_condition, located_in INTO NAME feature VALUE feature_value)
)
"""

ORDINAL_ENCODED_REQUESTS = f"""
WITH books AS ({ORDINAL_ENCODINGS})
SELECT DISTINCT request_id, coalesce(conditions.code, -1) AS item_condition_code,
    coalesce(places.code, -1) AS located_in_code
FROM price_requests
LEFT JOIN books conditions ON conditions.feature = 'item_condition' AND conditions.feature_value = item_condition
LEFT JOIN books places ON places.feature = 'located_in' AND places.feature_value = located_in
"""

# Both fragments expect the training rows in a CTE named ``fitted``.
_ENCODINGS = """
SELECT feature, feature_value, count(*) AS listings, avg(price_log) AS target_mean,
    (SELECT avg(price_log) FROM fitted) AS prior,
    avg(price_log) / (1 + exp(-(count(*) - 20) / 10))
        + (SELECT avg(price_log) FROM fitted) * (1 - 1 / (1 + exp(-(count(*) - 20) / 10))) AS encoding
FROM (UNPIVOT fitted ON item_condition, brand, located_in INTO NAME feature VALUE feature_value)
GROUP BY feature, feature_value
"""
_ENCODED_COLUMNS = ", ".join(f"""coalesce(
        (SELECT encoding FROM ({_ENCODINGS}) WHERE feature = '{name}' AND feature_value = given.{name}),
        (SELECT avg(price_log) FROM fitted)
    ) AS {name}""" for name in ("item_condition", "brand", "located_in"))

TARGET_ENCODINGS = f"WITH fitted AS ({USABLE_LISTINGS}) {_ENCODINGS}"

TARGET_ENCODED_REQUESTS = f"""
WITH fitted AS ({USABLE_LISTINGS}) SELECT request_id, {_ENCODED_COLUMNS} FROM (SELECT DISTINCT * FROM price_requests) given
"""

FEATURE_CORRELATIONS = f"""
WITH fitted AS ({USABLE_LISTINGS}), numbers AS (
    SELECT listing_id, price, shipping, return_policy, money_back, seller_item_sold, trending, {_ENCODED_COLUMNS}
    FROM fitted given
), cells AS (UNPIVOT numbers ON COLUMNS(* EXCLUDE listing_id) INTO NAME label VALUE x)
SELECT a.label AS column_a, b.label AS column_b,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b USING (listing_id) GROUP BY a.label, b.label
"""

HOLDOUT_SPLIT = f"""
SELECT listing_id, row_number() OVER (ORDER BY md5('42:' || listing_id), listing_id) AS shuffle_rank,
    if(shuffle_rank <= ceil(count(*) OVER () / 5), 'test', 'train') AS subset
FROM ({USABLE_LISTINGS})
"""

FOLD_ASSIGNMENT = f"""
SELECT listing_id, row_number() OVER shuffled AS train_rank, (ntile(5) OVER shuffled - 1)::INTEGER AS fold5,
    (ntile(10) OVER shuffled - 1)::INTEGER AS fold10
FROM ({HOLDOUT_SPLIT}) WHERE subset = 'train' WINDOW shuffled AS (ORDER BY shuffle_rank)
"""

HOLDOUT_FEATURES = f"""
WITH given AS (SELECT * FROM ({USABLE_LISTINGS}) JOIN ({HOLDOUT_SPLIT}) USING (listing_id)),
    fitted AS (SELECT * FROM given WHERE subset = 'train'),
    codes AS (
        SELECT category, row_number() OVER (ORDER BY category) - 1 AS code FROM (SELECT DISTINCT category FROM fitted)
    )
SELECT listing_id, subset, price_log, {_ENCODED_COLUMNS}, coalesce(code, -1)::INTEGER AS category,
    shipping, return_policy, money_back, seller_item_sold, trending
FROM given LEFT JOIN codes USING (category)
"""
