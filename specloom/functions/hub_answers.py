"""Parsers for the hub's HTTP response bodies."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, struct, transform, when

from specloom.functions.strict_json import parse_strict
from specloom.schema import SEARCH_HITS_TYPE

HTTP_OK = 200
HTTP_RATE_LIMITED = 429
STATUS_OK = "ok"

_HIT_FIELDS = ("id", "likes", "downloads", "downloadsAllTime")


def parse_candidates(body: Column) -> Column:
    """Parse a search response into ordered hits, or return null if the body is not a valid JSON array."""
    return fill_null_hits(parse_strict(body, SEARCH_HITS_TYPE))


def fill_null_hits(hits: Column) -> Column:
    """Replace null hits (elements that were not JSON objects) with structs of four null fields."""
    return transform(
        hits, lambda hit: struct(*[hit[field].alias(field) for field in _HIT_FIELDS])
    )


def parse_status(status_code: Column) -> Column:
    """Map an HTTP status code to ``ok``, or to ``http_<code>`` on failure."""
    return when(status_code == HTTP_OK, STATUS_OK).otherwise(
        concat(lit("http_"), status_code.cast("string"))
    )


def parse_counts(status_code: Column, body: Column) -> Column:
    """Parse a repository's popularity counts. Returns null unless the response is HTTP 200 with a valid JSON object."""
    counts = parse_strict(
        body, "struct<likes:bigint,downloads:bigint,downloadsAllTime:bigint>"
    )
    return when(status_code == HTTP_OK, counts)
