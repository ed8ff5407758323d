"""URL normalization that tolerates the malformed URLs found in browser history.

``parse_url`` is unsuitable here: it rejects spaces and other invalid characters, and it drops the
port, which is part of the lookup key in the domain map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Browsers ignore leading spaces and control characters in a URL, and any tabs and line breaks.
_IGNORED_CHARS_PATTERN = r"^[\x00-\x20]+|[\t\r\n]"
_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*:"
_AUTHORITY_PATTERN = rf"^(?:{_SCHEME_PATTERN})?//([^/?#]*)"

# Fast path: nearly all URLs are simple HTTP(S) URLs that need one regex match, at half the cost.
_SIMPLE_URL_PATTERN = r"^https?://[^?#\t\r\n]*+(?![\t\r\n])"
_SIMPLE_HOST_PATTERN = r"^https?://([-.0-9:a-z]++)(?![^/?#])"


def clean_url(url: Column) -> Column:
    """Lowercase the URL scheme and strip the query and fragment, which may contain secrets."""
    base_url = F.regexp_extract(
        F.regexp_replace(url, _IGNORED_CHARS_PATTERN, ""), "^[^?#]*", 0
    )
    scheme = F.regexp_extract(base_url, f"^{_SCHEME_PATTERN}", 0)
    fallback = F.concat(F.lower(scheme), F.substr(base_url, F.length(scheme) + 1))
    return F.coalesce(F.regexp_substr(url, F.lit(_SIMPLE_URL_PATTERN)), fallback)


def extract_domain(url: Column) -> Column:
    """Extract the URL authority, removing every ``www.`` but preserving port, user info and case.

    Returns an empty string if there is no authority, and null if it has an unbalanced bracket.
    """
    simple_host = F.nullif(F.regexp_extract(url, _SIMPLE_HOST_PATTERN, 1), F.lit(""))
    authority = F.regexp_extract(
        F.regexp_replace(url, _IGNORED_CHARS_PATTERN, ""), _AUTHORITY_PATTERN, 1
    )
    fallback = F.when(authority.contains("[") == authority.contains("]"), authority)
    return F.replace(F.coalesce(simple_host, fallback), F.lit("www."))
