"""DuckDB reference query for the CSV round trip of an exported lot."""

from lotwise.functions.text import NULL_TOKENS

_NULL_TOKEN_LITERALS = ", ".join(f"'{token}'" for token in NULL_TOKENS)

LISTINGS_WITH_NULLS = f"""
SELECT id, CASE WHEN COLUMNS(* EXCLUDE id) NOT IN ({_NULL_TOKEN_LITERALS}) THEN COLUMNS(* EXCLUDE id) END FROM scraped_links
"""
