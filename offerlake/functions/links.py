"""Resolve page links to absolute URLs, following RFC 3986 section 5.2."""

from urllib.parse import urlsplit

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*:"
# Capture groups: (1) scheme and authority, (2) path, (3) query and fragment.
_URL_PARTS_PATTERN = rf"(?s)^({_SCHEME_PATTERN}(?://[^/?#]*)?)([^?#]*)(.*)"
_DOT_SEGMENT_PATTERN = r"^[^?#]*/\.\.?(?:[/?#]|\z)"


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    origin, path, suffix = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    # A path ending in a dot segment refers to a directory, so it needs a trailing slash.
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return concat(
        origin,
        array_join(
            aggregate(segments, array().cast("array<string>"), apply_segment), "/"
        ),
        suffix,
    )


def resolve_links(href: Column, base_url: str) -> Column:
    """Resolve ``href`` against ``base_url`` without re-encoding it. Null or empty links return null."""
    base = urlsplit(base_url)
    if not (base.scheme and base.netloc):
        raise ValueError(f"The base URL must be absolute, got {base_url!r}")
    origin = f"{base.scheme}://{base.netloc}"
    prefix = (
        when(href.startswith("//"), f"{base.scheme}:")
        .when(href.startswith("/"), origin)
        .when(href.rlike(f"^{_SCHEME_PATTERN}"), "")
        .when(href.startswith("?"), origin + base.path)
        .when(href.startswith("#"), base_url.partition("#")[0])
        .when(href != "", f"{origin}{base.path.rpartition('/')[0]}/")
    )
    url = concat(prefix, href)
    return when(
        url.contains("/.") & url.rlike(_DOT_SEGMENT_PATTERN), _remove_dot_segments(url)
    ).otherwise(url)
