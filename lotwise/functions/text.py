"""Column expressions for cleaning and parsing scraped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in scraped fields and CSV files.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD_CHAR = r"[\p{L}\p{N}_]"
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"' + _JSON_WHITESPACE
)
_JSON_STRING_ARRAY = rf"\A{_JSON_WHITESPACE}\[{_JSON_WHITESPACE}(?:{_JSON_STRING}(?:,{_JSON_WHITESPACE}{_JSON_STRING})*+)?\]{_JSON_WHITESPACE}\z"


def is_missing(text: Column) -> Column:
    return text.isNull() | text.isin(*NULL_TOKENS)


def null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*NULL_TOKENS), text)


def fill_null(value: Column, default: object) -> Column:
    return F.coalesce(value, F.lit(default))


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_phrases(text: Column, *phrases: str) -> Column:
    """Remove all occurrences of each phrase, in the order given."""
    for phrase in phrases:
        text = F.replace(text, F.lit(phrase))
    return text


def first(texts: Column) -> Column:
    return F.get(texts, 0)


def first_containing(texts: Column, phrase: str) -> Column:
    return first(F.filter(texts, lambda text: text.contains(phrase)))


def join_trimmed(texts: Column, separator: str = "") -> Column:
    return F.array_join(F.transform(texts, trimmed), separator)


def first_number(text: Column) -> Column:
    """Extract the first digit sequence between word boundaries as a string, or '' if there is none."""
    return F.regexp_extract(text, rf"(?<!{_WORD_CHAR})\p{{Nd}}++(?!{_WORD_CHAR})", 0)


def tokens(text: Column) -> Column:
    """Tokenize into lowercase sequences of two or more Unicode letters, numbers or underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_CHAR + "{2,}+"), 0)


def trigrams(words: Column) -> Column:
    """Return all word trigrams as space-separated strings."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(
        first_words, lambda word, i: F.concat_ws(" ", word, words[i + 1], words[i + 2])
    )


def json_strings(text: Column) -> Column:
    """Parse a JSON array of strings. Return null for any other input.

    ``from_json`` alone would coerce numbers and objects to strings and ignore trailing text.
    """
    return F.when(text.rlike(_JSON_STRING_ARRAY), F.from_json(text, "array<string>"))
