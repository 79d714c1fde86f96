"""URL parsing and relative link resolution (RFC 3986). Percent-encoding is left unchanged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"(?:[A-Za-z][A-Za-z0-9+.-]*+:)"
_ORIGIN = rf"{_SCHEME}?+(?://[^/?#]*+)?+"
_DOT_SEGMENT = r"\.(?<![^/:]\.)\.?(?![^/?#])"


def host_of(url: Column) -> Column:
    """Extract the host between ``://`` and the next slash, or the whole URL if it has no ``://``."""
    return F.when(
        url.contains("://"), F.regexp_extract(url, "://([^/]*)", 1)
    ).otherwise(url)


def strip_fragment(url: Column) -> Column:
    """Remove the ``#`` fragment from a URL."""
    return F.substring_index(url, "#", 1)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base``, returning it unchanged if ``base`` is null."""
    prefix = (
        F.when(link.rlike(rf"\A{_SCHEME}"), "")
        .when(link.startswith("//"), _extract_prefix(base, _SCHEME))
        .when(link.startswith("/"), _extract_prefix(base, _ORIGIN))
        .otherwise(_get_base_directory(base))
    )
    # Wrap the concatenated URL in a one-element array so it is evaluated once, not per reference.
    normalized = F.transform(F.array(F.concat(prefix, link)), _remove_dot_segments)[0]
    return (
        F.when(base.isNull(), link)
        .when((link == "") | link.startswith("#"), F.concat(strip_fragment(base), link))
        .when(link.startswith("?"), F.concat(_extract_prefix(base, "[^?#]*"), link))
        .otherwise(normalized)
    )


def _extract_prefix(url: Column, pattern: str) -> Column:
    return F.regexp_extract(url, rf"\A{pattern}", 0)


def _get_base_directory(url: Column) -> Column:
    has_empty_path = url.rlike(rf"\A{_SCHEME}?//[^/?#]*+(?!/)")
    root = F.concat(_extract_prefix(url, _ORIGIN), F.lit("/"))
    return F.when(has_empty_path, root).otherwise(
        _extract_prefix(url, rf"{_ORIGIN}(?:[^?#]*/)?")
    )


def _remove_dot_segments(url: Column) -> Column:
    pattern = rf"(?s)\A({_ORIGIN})(?:\.\.?(?:/|(?![^?#])))*+([^?#]*)(.*)"
    origin, path, suffix = (
        F.regexp_extract(url, pattern, group) for group in (1, 2, 3)
    )
    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "(?=/)")
    resolved_path = F.aggregate(segments, F.lit(""), _apply_path_segment)
    return F.when(
        url.rlike(_DOT_SEGMENT), F.concat(origin, resolved_path, suffix)
    ).otherwise(url)


def _apply_path_segment(path: Column, segment: Column) -> Column:
    return (
        F.when(segment == "/.", path)
        .when(segment == "/..", F.regexp_extract(path, r"(?s)\A(.*)/", 1))
        .otherwise(F.concat(path, segment))
    )
