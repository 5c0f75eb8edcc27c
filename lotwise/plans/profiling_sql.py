"""DuckDB reference queries for the expected output of the profiling jobs."""

from lotwise.plans.files_sql import LISTINGS_WITH_NULLS
from lotwise.plans.profiling import DESCRIPTIVE_FIELDS

_UNPIVOTED_CELLS = f"""
SELECT * FROM (SELECT id AS row_id, COLUMNS(*)::VARCHAR FROM ({LISTINGS_WITH_NULLS}))
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
"""

COLUMN_PROFILE = f"""
SELECT column_name, if(column_name = 'id', 'bigint', 'string') AS data_type, count(row_id) AS total_rows,
    count(row_id) - count(cell) AS missing_rows, count(DISTINCT cell) AS distinct_values
FROM (SELECT column_name FROM (DESCRIBE scraped_links)) LEFT JOIN ({_UNPIVOTED_CELLS}) USING (column_name)
GROUP BY column_name
"""

_PRESENCE_MASK = " || ".join(
    f"if({name} IS NULL, '0', '1')" for name in DESCRIPTIVE_FIELDS
)

PRESENCE_PATTERNS = f"""
SELECT presence, length(replace(presence, '0', ''))::INTEGER AS present_fields, count(*) AS listings
FROM (SELECT {_PRESENCE_MASK} AS presence FROM ({LISTINGS_WITH_NULLS})) GROUP BY presence
"""

NULLITY_CORRELATIONS = f"""
WITH gaps AS (
    SELECT row_id, column_name, (cell IS NULL)::DOUBLE AS gap FROM ({_UNPIVOTED_CELLS}) WHERE column_name IN {DESCRIPTIVE_FIELDS}
)
SELECT a.column_name AS column_a, b.column_name AS column_b, corr(a.gap, b.gap) AS correlation
FROM gaps a JOIN gaps b ON a.row_id = b.row_id AND a.column_name < b.column_name
GROUP BY ALL HAVING min(a.gap) < max(a.gap) AND min(b.gap) < max(b.gap)
"""

GARBLED_SHIPPING_TEXTS = """
SELECT 'Fee' AS marker, count(*) AS listings FROM scraped_links WHERE contains(shipping, 'Fee')
UNION ALL SELECT 'Lcted', count(*) FROM scraped_links WHERE contains(shipping, 'Lcted')
"""
