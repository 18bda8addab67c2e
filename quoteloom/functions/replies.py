"""Endpoint names, HTTP status codes and failure classification for API responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKETS_ENDPOINT = "markets"
DETAIL_ENDPOINT = "detail"
HTTP_OK = 200
HTTP_THROTTLED = 429


def request_failure_reason() -> Column:
    """Return `timed_out` or `bad_status` for a failed request, and null otherwise. The response body is ignored."""
    return F.when(F.isnull("status"), "timed_out").when(
        F.col("status") != HTTP_OK, "bad_status"
    )
