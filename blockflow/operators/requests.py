"""Parse and validate time range requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, split_part, substring_index, when

from blockflow.functions.evaluation import evaluate_once
from blockflow.functions.times import (
    parse_minute_timestamp,
    parse_offset_timestamp,
    elapsed_whole_seconds,
)
from blockflow.functions.urls import build_range_url
from blockflow.operators.readings import LONGEST_BLOCK, SHORTEST_BLOCK

# Maximum time range accepted by the statistics service.
MAX_REQUEST_RANGE = timedelta(days=30)

_URL_SUFFIX_PATTERN = r"/[^/]+/[^/]+/\d{1,2}\z"


def with_utc_bounds(requests: DataFrame) -> DataFrame:
    """Add `start_utc` and `end_utc`; each is null if its timestamp is invalid or has no offset."""
    bounds = evaluate_once(
        start_utc=parse_offset_timestamp("start_text"),
        end_utc=parse_offset_timestamp("end_text"),
    )
    return requests.select("*", bounds)


def with_range_url(requests: DataFrame) -> DataFrame:
    """Add the `url` covering each request's full UTC days, without query parameters."""
    url = build_range_url(
        "base_url", "endpoint", "start_utc", "end_utc", col("block_hours")
    )
    return requests.withColumn("url", url)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add `span_seconds` and `verdict`: the first service constraint violated, or `ok`."""
    span = col("span_seconds")
    is_valid_block = (
        col("block_hours").between(SHORTEST_BLOCK, LONGEST_BLOCK).eqNullSafe(True)
    )
    validation_result = (
        when(span.isNull(), "bad_time")
        .when(~is_valid_block, "bad_block")
        .when(span < 0, "reversed")
        .when(span > MAX_REQUEST_RANGE.total_seconds(), "too_long")
        .otherwise("ok")
    )
    with_span = requests.withColumn(
        "span_seconds", elapsed_whole_seconds("start_utc", "end_utc")
    )
    return with_span.withColumn("verdict", validation_result)


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that satisfy the service's constraints, with their UTC bounds."""
    return validate_requests(with_utc_bounds(requests)).filter(col("verdict") == "ok")


def with_requested_range(responses: DataFrame) -> DataFrame:
    """Parse `first_minute`, `last_minute` and `block_hours` from `url`; null if unparseable."""
    start, end, hours = (
        split_part("url", lit("/"), lit(index)) for index in (-3, -2, -1)
    )
    has_range_suffix = substring_index("url", "/", -4).rlike(_URL_SUFFIX_PATTERN)
    range_columns = evaluate_once(
        first_minute=when(col("names_range"), parse_minute_timestamp(start)),
        last_minute=when(col("names_range"), parse_minute_timestamp(end)),
        block_hours=when(col("names_range"), hours.try_cast("int")),
    )
    return responses.withColumn("names_range", has_range_suffix).select(
        *responses.columns, range_columns
    )
