"""Prepare requests: parse UTC bounds, build URLs, validate, and generate time ranges."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, make_dt_interval

from blockflow.defaults import AS_OF, LOOKBACK_DAYS
from blockflow.functions.times import (
    MINUTE,
    format_day_end,
    format_day_start,
    utc_timestamp_literal,
    format_minute_timestamp,
)
from blockflow.functions.urls import build_query_string
from blockflow.operators.intervals import split_period
from blockflow.operators.requests import (
    MAX_REQUEST_RANGE,
    with_requested_range,
    with_range_url,
    with_utc_bounds,
    validate_requests,
)
from blockflow.runtime import resolve_output_dir, run_concurrently
from blockflow.sinks.tables import publish
from blockflow.sources.inputs import read_input


def offset_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each request's start and end timestamps from any offset to UTC."""
    return _read_bounded_requests(spark, data_dir).select(
        "range_id", "start_utc", "end_utc"
    )


def day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each request to full UTC days, from 00:00 on the first day to 23:59 on the last."""
    return _read_bounded_requests(spark, data_dir).select(
        "range_id",
        format_day_start("start_utc").alias("from_text"),
        format_day_end("end_utc").alias("to_text"),
    )


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's UTC bounds and full URL, including query parameters."""
    return with_range_url(_read_bounded_requests(spark, data_dir)).select(
        "range_id",
        "start_utc",
        "end_utc",
        concat("url", build_query_string("params")).alias("url"),
    )


def request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate requests against the service's constraints before fetching.

    Writes `accepted_requests` and `refused_requests`, and returns each request's validation result.
    """
    folder = resolve_output_dir(spark, output_dir)
    validated = validate_requests(_read_bounded_requests(spark, data_dir))
    is_valid = col("verdict") == "ok"
    accepted, rejected = run_concurrently(
        spark,
        lambda: publish(validated.filter(is_valid), f"{folder}/accepted_requests"),
        lambda: publish(validated.filter(~is_valid), f"{folder}/refused_requests"),
    )
    return accepted.unionByName(rejected).select("range_id", "span_seconds", "verdict")


def backfill_ranges(
    spark: SparkSession, data_dir: str, *, span_days: int = MAX_REQUEST_RANGE.days
) -> DataFrame:
    """Split each requested period into contiguous ranges for backfilling."""
    periods = _read_bounded_requests(spark, data_dir).select(
        "range_id", "start_utc", "end_utc"
    )
    return split_period(periods, col("start_utc"), col("end_utc"), span_days).select(
        "range_id",
        "chunk_no",
        format_day_start("first_day").alias("from_text"),
        format_day_end("last_day").alias("to_text"),
    )


def lookback_range(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    lookbacks: Sequence[int] = (1, MAX_REQUEST_RANGE.days, LOOKBACK_DAYS),
) -> DataFrame:
    """Return each series' lookback windows: by default one day, one month and six months."""
    end = utc_timestamp_literal(as_of)
    start = end - make_dt_interval(days=col("lookback_days"))
    return (
        read_input(spark, data_dir, "grid_series")
        .withColumn("lookback_days", explode(lit(list(lookbacks))))
        .select(
            "series_id", "lookback_days", start.alias("start_utc"), end.alias("end_utc")
        )
    )


def minute_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetched URL's first and last minute, and format the next minute as `next_from`."""
    next_minute = col("last_minute") + lit(MINUTE)
    return with_requested_range(read_input(spark, data_dir, "stats_responses")).select(
        "request_id",
        "first_minute",
        "last_minute",
        format_minute_timestamp(next_minute).alias("next_from"),
    )


def _read_bounded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_utc_bounds(read_input(spark, data_dir, "range_requests"))
