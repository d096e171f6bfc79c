"""Column expressions for parsing URLs and paths.

``parse_url`` rejects spaces and accents, which are common in open-data portal URLs, so this module
applies the generic URI grammar of RFC 3986 with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.\-]*"
_AUTHORITY_PATTERN = rf"\A(?:{_SCHEME_PATTERN}:)?//([^/?#]*)"
_PATH_PATTERN = rf"\A(?:{_SCHEME_PATTERN}:)?(?://[^/?#]*)?([^?#]*)"
# Matches the file extension. Its dot must be neither the first nor the last character of the name.
_SUFFIX_PATTERN = r"(?<=[\s\S])\.[^.]+\z"


def scheme(url: Column | str) -> Column:
    """Return the lowercase scheme, or null if there is none."""
    return F.lower(F.regexp_substr(url, F.lit(rf"\A{_SCHEME_PATTERN}(?=:)")))


def host(url: Column | str) -> Column:
    """Return the raw host and port, or null if the URL has no ``//`` authority."""
    return F.get(F.regexp_extract_all(url, F.lit(_AUTHORITY_PATTERN), 1), 0)


def path(url: Column | str) -> Column:
    """Return the raw path without the query and fragment. The result may be empty."""
    return F.regexp_extract(url, _PATH_PATTERN, 1)


def strip_fragment(url: Column | str) -> Column:
    return F.substring_index(url, "#", 1)


def ensure_trailing_slash(url: Column | str) -> Column:
    return F.regexp_replace(url, r"(?<!/)\z", "/")


def strip_trailing_slashes(text: Column | str) -> Column:
    return F.regexp_replace(text, r"(?<!/)/++\z", "")


def percent_decode(text: Column | str) -> Column:
    """Decode ``%XX`` escapes as UTF-8. Plus signs and malformed escapes are left unchanged."""
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java replaces an encoded surrogate with a single U+FFFD, whereas Unicode recommends one per byte.
    escaped = F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def last_segment(text: Column | str) -> Column:
    """Return the substring after the last slash."""
    return F.substring_index(text, "/", -1)


def url_name(url: Column | str) -> Column:
    """Return the last non-empty path segment, percent-decoded; empty if there is none."""
    return percent_decode(last_segment(strip_trailing_slashes(path(url))))


def suffix(name: Column | str) -> Column:
    """Return the lowercase last extension, including the dot; empty for ``a``, ``a.`` and ``.csv``."""
    return F.lower(F.regexp_extract(name, _SUFFIX_PATTERN, 0))


def stem(name: Column | str) -> Column:
    """Return the name without its last extension."""
    return F.regexp_replace(name, _SUFFIX_PATTERN, "")


def split_name(name: str) -> tuple[str, str]:
    """Split a Python string into its ``stem`` and ``suffix``."""
    base, dot, extension = name.rpartition(".")
    return (base, dot + extension.lower()) if base and extension else (name, "")
