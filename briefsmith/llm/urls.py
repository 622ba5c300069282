"""Column expressions for parsing and normalizing URLs, and for extracting URL aliases from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"(?s)\A(.*?)://([^/?#]*)([^?#]*)(\?[^#]*)?"
_SCHEME, _HOST, _PATH, _QUERY = 1, 2, 3, 4

# Query parameters that only track where a visitor came from.
_TRACKING_PARAM_PATTERN = r"(?i)(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*(?:&|\z)"

# Also match comments and scripts, so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)\A[\s\d.]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def extract_host(url: Column) -> Column:
    """Return the lowercased host, from the first `://` up to `/`, `?` or `#`; empty if missing."""
    return lower_ascii(_part(url, _HOST))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to `?` or `#`."""
    return _part(url, _PATH)


def normalized_url_key(url: Column) -> Column:
    """Build a join key without the scheme, fragment or tracking parameters; null if no host."""
    host = F.regexp_replace(extract_host(url), r":(?:80|443)\z", "")
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    query = F.regexp_replace(
        F.regexp_replace(_part(url, _QUERY), _TRACKING_PARAM_PATTERN, ""), r"[?&]\z", ""
    )
    return F.concat(F.nullif(host, F.lit("")), path, query)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"/\.\.?\z", "$0/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against `base` and return the absolute URL."""
    reference_path = F.regexp_extract(reference, r"\A[^?#]*", 0)
    base_dir = F.regexp_replace(extract_path(base), r"\A\z|/[^/]*\z", "/")
    path = (
        F.when(reference_path == "", extract_path(base))
        .when(reference_path.startswith("/"), reference_path)
        .otherwise(F.concat(base_dir, reference_path))
    )
    origin = F.concat(_part(base, _SCHEME), F.lit("://"), _part(base, _HOST))
    query_and_fragment = F.substr(reference, F.length(reference_path) + 1)
    return (
        F.when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(_part(base, _SCHEME), F.lit(":"), reference),
        )
        .when(reference.startswith("#"), base)
        .otherwise(F.concat(origin, _remove_dot_segments(path), query_and_fragment))
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return F.regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def _extract_reference(tag: Column) -> Column:
    """Return the target of a canonical link or meta refresh tag, or null for any other tag."""
    is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(?<!\S)canonical(?!\S)"
    )
    is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
        "refresh"
    )
    raw_target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh,
        F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        ),
    )
    return F.replace(
        F.btrim(raw_target, F.lit(string.whitespace)), F.lit("&amp;"), F.lit("&")
    )


def extract_aliases(url: Column, html: Column) -> Column:
    """Return the distinct absolute URLs of a page's canonical links and meta refresh redirects."""
    tags = F.filter(
        F.regexp_extract_all(html, F.lit(_TAG_PATTERN), 1), lambda tag: tag != ""
    )
    references = F.filter(
        F.transform(tags, _extract_reference), lambda reference: reference != ""
    )
    return F.array_distinct(
        F.transform(references, lambda reference: resolve_url(url, reference))
    )
