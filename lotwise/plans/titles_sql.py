"""DuckDB reference queries for the expected output of the vocabulary, TF-IDF and trigram jobs."""

# DuckDB's lower() does not handle two Unicode special cases: the dotted capital I and the final sigma.
_TOKENS = r"""regexp_extract_all(
    lower(regexp_replace(replace(text, chr(304), 'i' || chr(775)),
        '(\pL)\x{3a3}(\PL|$)', '\1' || chr(962) || '\2', 'g')),
    '[\pL\pN_]{2,}')"""

TITLE_VOCABULARY = f"""
WITH words AS (SELECT listing_id, name AS text, unnest({_TOKENS}) AS term FROM priced_listings)
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(DISTINCT listing_id) AS doc_count,
    ln((1 + (SELECT count(*) FROM priced_listings)) / (1 + doc_count)) + 1 AS idf
FROM words WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY term
"""

# Requires a ``titles`` relation with ``id`` and ``text`` columns.
_TFIDF_WEIGHTS = f"""
SELECT id, term, count(*)::INTEGER AS occurrences,
    count(*) * idf / sqrt(sum(pow(count(*) * idf, 2)) OVER (PARTITION BY id)) AS weight
FROM (SELECT id, unnest({_TOKENS}) AS term FROM titles) JOIN ({TITLE_VOCABULARY}) USING (term) GROUP BY id, term, idf
"""

LISTING_TFIDF = f"""
WITH titles AS (SELECT listing_id AS id, name AS text FROM priced_listings)
SELECT * RENAME (id AS listing_id) FROM ({_TFIDF_WEIGHTS})
"""

REQUEST_TFIDF = f"""
WITH titles AS (SELECT DISTINCT request_id AS id, name AS text FROM price_requests)
SELECT * RENAME (id AS request_id) FROM ({_TFIDF_WEIGHTS})
"""

TRIGRAM_COUNTS = f"""
WITH texts AS (
    SELECT feature, listing_id, {_TOKENS} AS words
    FROM (UNPIVOT priced_listings ON name, category INTO NAME feature VALUE text)
), found AS (
    SELECT feature, listing_id,
        unnest([array_to_string(words[start:start + 2], ' ') FOR start IN range(1, len(words) - 1)]) AS trigram
    FROM texts
), vocabulary AS (
    SELECT feature, trigram, count(*) AS total_occurrences FROM found GROUP BY feature, trigram
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, trigram) <= if(feature = 'name', 2000, 100)
)
SELECT feature, listing_id, trigram, count(*)::INTEGER AS occurrences, total_occurrences
FROM found JOIN vocabulary USING (feature, trigram) GROUP BY ALL
"""
