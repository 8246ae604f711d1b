"""URL and free-text functions: key redaction and URL extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A query parameter named key (any case) right after '?' or '&'; its value runs to the next '&'.
KEY_PARAM = r"(?i)([?&]key=)[^&]*"
REDACTED = "****"

# 'http://' or 'https://' followed by the longest run of non-white-space characters.
URL_PATTERN = r"https?://\S+"


def redact_key(url) -> Column:
    """Replace the value of every ``key=`` query parameter with ****; idempotent."""
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_replace(u, KEY_PARAM, f"$1{REDACTED}")


def redact_params(params) -> Column:
    """Drop the ``key`` entry (any case) from a parameter map."""
    p = F.col(params) if isinstance(params, str) else params
    return F.map_filter(p, lambda k, v: F.lower(k) != F.lit("key"))


def find_urls(text) -> Column:
    """Every URL match in order, as an array of strings."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(t, F.lit(URL_PATTERN), 0)
