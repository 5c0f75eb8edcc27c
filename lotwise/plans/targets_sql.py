"""DuckDB reference queries for the expected output of the target jobs."""

from lotwise.plans.targets import DEFAULT_BOXCOX_LAMBDA

_BOXCOX_LAMBDA = f"'{DEFAULT_BOXCOX_LAMBDA}'::DOUBLE"

USABLE_LISTINGS = """
SELECT *, ln(1 + price) AS price_log FROM priced_listings
WHERE price > 0 AND isfinite(price) AND isfinite(shipping) AND isfinite(seller_item_sold)
"""

TARGET_TRANSFORMS = f"""
WITH targets AS (
    SELECT listing_id, price, price_log, ln(price) AS price_ln,
        (pow(price, {_BOXCOX_LAMBDA}) - 1) / {_BOXCOX_LAMBDA} AS price_boxcox
    FROM ({USABLE_LISTINGS})
)
SELECT * EXCLUDE (shift), price_boxcox + shift AS shifted, exp(price_log) - 1 AS from_log, exp(price_ln) AS from_ln,
    pow({_BOXCOX_LAMBDA} * (shifted - shift) + 1, 1 / {_BOXCOX_LAMBDA}) AS from_shifted
FROM (SELECT *, abs(min(price_boxcox) OVER ()) + 1 AS shift FROM targets)
"""

_UNPIVOTED_TARGETS = f"""
UNPIVOT (SELECT price, price_log, price_boxcox FROM ({TARGET_TRANSFORMS})) ON COLUMNS(*) INTO NAME target VALUE x
"""

TARGET_HISTOGRAMS = f"""
WITH points AS ({_UNPIVOTED_TARGETS}), layouts AS (
    SELECT target, min(x) AS low, (max(x) - min(x)) / 50 AS width FROM points GROUP BY target
), binned AS (
    SELECT target, x, if(width = 0, 0, least(floor((x - low) / width + 1e-9), 49)) AS bin_no
    FROM points JOIN layouts USING (target)
)
SELECT target, bins.bin_no::INTEGER AS bin_no, low + bins.bin_no * width AS lower_edge,
    low + bins.bin_no * width + width AS upper_edge, count(x) AS listings
FROM (SELECT *, unnest(range(if(width = 0, 1, 50))) AS bin_no FROM layouts) bins
LEFT JOIN binned USING (target, bin_no) GROUP BY ALL
"""

TARGET_MOMENTS = f"""
WITH deviations AS (SELECT target, x - avg(x) OVER (PARTITION BY target) AS d FROM ({_UNPIVOTED_TARGETS}))
SELECT target, count(d) AS listings,
    CASE WHEN min(d) < max(d) THEN avg(pow(d, 3)) / pow(avg(d * d), 1.5) END AS skewness,
    CASE WHEN min(d) < max(d) THEN avg(pow(d, 4)) / pow(avg(d * d), 2) - 3 END AS excess_kurtosis
FROM (VALUES ('price'), ('price_log'), ('price_boxcox')) targets(target)
LEFT JOIN deviations USING (target) GROUP BY target
"""
