"""Column expressions for normalizing and resolving URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.schemas import MAX_FIELD_LENGTHS

# Captures scheme, authority, path and query per RFC 3986. Each includes its delimiter, so '' means absent.
_COMPONENTS = r"^([A-Za-z][A-Za-z0-9+.\-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"


def canonical_url(url: Column) -> Column:
    """Strip the query, fragment and trailing ``;`` parameters from an HTTP(S) URL. Return null for other input."""
    scheme = F.when(url.rlike("(?i)^https://"), "https://").when(
        url.rlike("(?i)^http://"), "http://"
    )
    host_and_path = F.regexp_extract(url, "://([^?#]*)", 1)
    return F.concat(
        scheme, F.regexp_replace(host_and_path, r"(/[^/;]*+);[^/]*+\z", "$1")
    )


def store_key(url: Column) -> Column:
    """Truncate a URL to the maximum length used for storage and key comparison."""
    return F.substring(url, 1, MAX_FIELD_LENGTHS["url"])


def resolve_link(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` (RFC 3986, section 5.2), dropping the fragment."""
    base_scheme, base_host, base_path, base_query = _components(base_url)
    scheme, host, path, query = _components(href)
    has_scheme_or_host = (scheme != "") | (host != "")
    is_same_page = ~has_scheme_or_host & (path == "")
    base_dir = F.when((base_host != "") & (base_path == ""), "/").otherwise(
        F.regexp_extract(base_path, "(?s)^.*/", 0)
    )
    full_path = F.when(has_scheme_or_host | path.startswith("/"), path).otherwise(
        F.concat(base_dir, path)
    )
    return F.concat(
        F.when(scheme == "", base_scheme).otherwise(scheme),
        F.when(has_scheme_or_host, host).otherwise(base_host),
        F.when(is_same_page, base_path).otherwise(_remove_dot_segments(full_path)),
        F.when(is_same_page & (query == ""), base_query).otherwise(query),
    )


def _components(url: Column) -> list[Column]:
    return [F.regexp_extract(url, _COMPONENTS, group) for group in (1, 2, 3, 4)]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", F.regexp_replace(acc, r"(?:^|/)[^/]*+\z", ""))
            .otherwise(F.concat(acc, segment))
        )

    stripped_path = F.regexp_replace(path, r"^(?:\.\.?(?:/|\z))++", "")
    terminated_path = F.regexp_replace(stripped_path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.regexp_extract_all(terminated_path, F.lit("/[^/]*|[^/]+"), 0),
        F.lit(""),
        apply_segment,
    )
