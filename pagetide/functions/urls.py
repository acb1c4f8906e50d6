"""URL helpers for the pageviews API."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.functions.dates import format_interval_key

DEFAULT_SERVICE_URL = "https://metrics.example.org/api/rest_v1"
# Daily pageviews endpoint. Placeholders: service URL, project, channel, article, start date, end date.
PAGEVIEWS_URL = "%s/metrics/pageviews/per-article/%s/%s/all-agents/%s/daily/%s/%s"


def path_segment(name: Column | str) -> Column:
    """Encode a URL path segment: replace spaces with underscores, then percent-encode all but unreserved bytes."""
    form_encoded = F.url_encode(F.translate(name, " ", "_"))
    # Form encoding differs from RFC 3986 in these two characters.
    return F.replace(
        F.replace(form_encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~")
    )


def pageviews_url(service_url: str = DEFAULT_SERVICE_URL) -> Column:
    """Build the request URL from each row's project, article, channel and interval."""
    return F.format_string(
        PAGEVIEWS_URL,
        F.lit(service_url.rstrip("/")),
        path_segment("project"),
        "channel",
        path_segment("article"),
        format_interval_key("interval_start"),
        format_interval_key("interval_end"),
    )


def url_path(url: Column | str) -> Column:
    """Extract the path after ``per-article/`` (the last seven segments) from a pageviews URL."""
    return F.substring_index(url, "/", -7)
