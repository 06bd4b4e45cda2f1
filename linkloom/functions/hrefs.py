"""Column expressions that extract the target page or host from an anchor's href."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from linkloom.functions.names import ascii_lower

# Matches a relative link to an article file and captures the article name. Equivalent to
# ^\..*/([^~]+)\.html$ but runs in linear time: the atomic group prevents backtracking to earlier slashes.
ARTICLE_LINK_PATTERN = r"^\.(?>.*/(?!\.html$))([^~]+)\.html$"
INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"
URL_AUTHORITY_PATTERN = r"(?i)^https?://([^/?#]*)"
PORT_PATTERN = r":[0-9]*\z"


def has_invalid_escape(href: Column) -> Column:
    """Return true if any `%` is not followed by two hexadecimal digits. Null input returns false."""
    return href.isNotNull() & href.contains("%") & href.rlike(INVALID_ESCAPE_PATTERN)


def decode_href(href: Column) -> Column:
    """URL-decode an href once as UTF-8, treating `+` as a space. Hrefs with an invalid escape are left unchanged."""
    is_encoded = href.contains("%") | href.contains("+")
    return when(is_encoded & ~has_invalid_escape(href), try_url_decode(href)).otherwise(
        href
    )


def extract_link_target(decoded_href: Column) -> Column:
    """Extract the target article from a decoded href, or null if it is not an article link."""
    return get(regexp_extract_all(decoded_href, lit(ARTICLE_LINK_PATTERN), 1), 0)


def extract_link_targets(hrefs: Column | str) -> Column:
    """Extract the distinct target articles from an array of raw hrefs."""
    return array_compact(
        array_distinct(
            transform(hrefs, lambda href: extract_link_target(decode_href(href)))
        )
    )


def extract_host(href: Column) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without user info or port. Other links give an empty string."""
    host_and_port = substring_index(
        regexp_extract(href, URL_AUTHORITY_PATTERN, 1), "@", -1
    )
    return ascii_lower(regexp_replace(host_and_port, PORT_PATTERN, ""))
