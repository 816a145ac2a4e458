"""Column expressions that extract language signals from a web page's HTML and URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, and elements that contain code or site-wide boilerplate. Anything unclosed matches to
# the end of the input, so that no input can force the regex to rescan.
_BOILERPLATE = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style|noscript|template|nav|aside|footer)\b.*?(?:</\1\s*>|\z)"
    r"|<[a-z/!?][^>]*+>?"
    r"|&#?\w{1,31};"
)
# The <html> lang attribute, falling back to a content-language or og:locale meta tag.
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale))"""
    r"""[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@\s]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|\z)"
)
# The registrable domain: two labels, or three under a country suffix such as "co.uk" or "com.au".
_DOMAIN = r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))\z"


def visible_text(html: Column) -> Column:
    """Extract the page text, replacing boilerplate, tags and entities with spaces."""
    return F.regexp_replace(html, _BOILERPLATE, " ")


def declared_language(html: Column) -> Column:
    """Extract the declared language code, lowercased and without its region, or null if absent."""
    codes = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _DECLARATIONS
    )
    return F.lower(F.coalesce(*codes))


def host_of(url: Column) -> Column:
    """Extract a URL's lowercased host. A bare name is treated as a host, and null returns ''."""
    return F.coalesce(F.regexp_extract(F.lower(url), _HOST, 1), F.lit(""))


def domain_of(host: Column) -> Column:
    return F.coalesce(F.nullif(F.regexp_extract(host, _DOMAIN, 1), F.lit("")), host)


def suffix_of(host: Column) -> Column:
    return F.regexp_extract(host, r"\.([^.]++)\z", 1)
