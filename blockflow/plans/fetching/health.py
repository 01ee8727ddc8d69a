"""Fetch health metrics: failures, retries and coverage gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, when

from blockflow.functions.times import (
    MINUTE,
    to_utc_date,
    elapsed_seconds,
    elapsed_whole_seconds,
)
from blockflow.operators.intervals import with_max_previous_end
from blockflow.operators.requests import with_requested_range
from blockflow.schemas import FETCH_ORDER
from blockflow.sources.inputs import read_input, read_responses
from blockflow.sources.services import is_http_ok


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-attempt successes, successes after retry and failed requests per job and day."""
    attempt = struct(*FETCH_ORDER)
    requests = (
        read_input(spark, data_dir, "stats_responses")
        .groupBy("series_id", "job", "run_start", "url")
        .agg(
            count("*").alias("tries"),
            F.min(attempt).alias("first_try"),
            F.min(when(is_http_ok(), attempt)).alias("first_success"),
        )
    )
    first_attempt = col("first_try")
    first_success = col("first_success")
    is_recovered = first_success > first_attempt
    recovery_seconds = elapsed_seconds(
        first_attempt["fetched_at"], first_success["fetched_at"]
    ).cast("double")
    return requests.groupBy(
        "job", to_utc_date(first_attempt["fetched_at"]).alias("fetch_day")
    ).agg(
        count("*").alias("requests"),
        F.sum("tries").alias("tries"),
        count_if(first_success == first_attempt).alias("first_try_ok"),
        count_if(is_recovered).alias("recovered"),
        count_if(first_success.isNull()).alias("lost"),
        avg(when(is_recovered, recovery_seconds)).alias("mean_recovery_seconds"),
    )


def fetch_coverage_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between the time ranges covered by each series' successful requests.

    Requests with the same start are aggregated first, which limits a series to one row per minute
    regardless of how often it is refreshed.
    """
    keys = ["series_id", "block_hours"]
    covered_ranges = (
        with_requested_range(read_responses(spark, data_dir).filter(is_http_ok()))
        .groupBy(*keys, col("first_minute").alias("start"))
        .agg((F.max("last_minute") + lit(MINUTE)).alias("end"))
        .filter(col("start") < col("end"))
    )
    return (
        with_max_previous_end(covered_ranges, keys, "start", "end")
        .filter(col("start") > col("reach"))
        .select(
            *keys,
            col("reach").alias("hole_start"),
            col("start").alias("hole_end"),
            (elapsed_whole_seconds("reach", "start") / 60)
            .cast("bigint")
            .alias("hole_minutes"),
        )
    )
