"""URL parsing and classification. Values are compared as logged, with no decoding or case folding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName

# Extensions of the static assets (images, stylesheets, scripts) that a browser loads with a page.
STATIC_EXTENSIONS = ("jpg", "css", "js", "png")

_ORIGIN_PATTERN = r"\A[A-Za-z]+://[^/]*"
_CAMPAIGN_PATTERN = r"(?s)\A[^?]*\?(?:.*?&)??campaign=([^&]*)"


def strip_query_string(address: ColumnOrName) -> Column:
    """Return the part of a URL before the first ``?``."""
    return F.substring_index(address, "?", 1)


def request_url(request: ColumnOrName) -> Column:
    """Extract the URL from ``METHOD URL PROTOCOL``, without its query string; null if missing."""
    return strip_query_string(F.get(F.split(request, " ", 3), 1))


def url_path(url: ColumnOrName) -> Column:
    """Strip the leading ``scheme://host:port`` from a URL, if present."""
    return F.regexp_replace(url, _ORIGIN_PATTERN, "")


def file_extension(url: ColumnOrName) -> Column:
    """Return the text after the last dot. With no dot, the result matches no real extension."""
    return F.substring_index(F.concat(F.lit("/"), url), ".", -1)


def is_static(url: ColumnOrName) -> Column:
    """Check whether the URL points to an image, stylesheet or script; null for a null URL."""
    return file_extension(url).isin(*STATIC_EXTENSIONS)


def is_page(url: ColumnOrName) -> Column:
    """Check whether the URL is non-null and not a static asset."""
    return is_static(url).eqNullSafe(False)


def campaign_of(address: ColumnOrName) -> Column:
    """Extract the first ``campaign`` query parameter from a URL; null if missing or empty."""
    return F.nullif(F.regexp_extract(address, _CAMPAIGN_PATTERN, 1), F.lit(""))
