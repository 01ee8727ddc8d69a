"""Build request URLs for the statistics service."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    replace,
    transform,
    url_encode,
    when,
)

from blockflow.functions.times import ColumnOrName, format_day_end, format_day_start

# Corrections for where `url_encode` deviates from the RFC 3986 unreserved character set.
_ENCODING_FIXES = {"*": "%2A", "%7E": "~"}


def build_range_url(
    base_url: ColumnOrName,
    endpoint: ColumnOrName,
    start: ColumnOrName,
    end: ColumnOrName,
    block_hours: Column,
) -> Column:
    """Build `{base}/{endpoint}/{from}/{to}/{hours}`, expanding the range to whole days.

    Returns null if any component is null.
    """
    slash = lit("/")
    date_range = concat(format_day_start(start), slash, format_day_end(end))
    return concat(
        base_url, slash, endpoint, slash, date_range, slash, block_hours.cast("string")
    )


def build_stats_url(
    start_date: ColumnOrName, end_date: ColumnOrName, block_hours: int = 24
) -> Column:
    """Build the `stats` endpoint URL for a date range, using the row's `base_url`."""
    return build_range_url(
        "base_url", lit("stats"), start_date, end_date, lit(block_hours)
    )


def form_encode(text: Column) -> Column:
    """URL-encode query string text: spaces become `+` and only `A-Za-z0-9-_.~` stay unescaped."""
    encoded = url_encode(text)
    for search, replacement in _ENCODING_FIXES.items():
        encoded = replace(encoded, lit(search), lit(replacement))
    return encoded


def build_query_string(params: ColumnOrName) -> Column:
    """Build `?name=value&...` from an array of parameters.

    Entries with a null name or value are skipped. Returns an empty string if none remain.
    """
    pairs = transform(
        params,
        lambda param: concat(
            form_encode(param["name"]), lit("="), form_encode(param["value"])
        ),
    )
    query = array_join(pairs, "&")
    return when(query != "", concat(lit("?"), query)).otherwise("")
