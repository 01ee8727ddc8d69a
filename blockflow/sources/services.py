"""Services that fetch a DataFrame of URLs. Jobs accept either a live HTTP or a replay service."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from blockflow.functions.times import utc_timestamp_literal
from blockflow.operators.joins import prevent_broadcast
from blockflow.schemas import FETCH_ORDER

HTTP_OK = 200

LAST_ATTEMPT_SCHEMA = {
    "url": "string",
    "tries": "int",
    "status": "int",
    "body": "string",
    "error": "string",
}
FETCH_RESULTS_SCHEMA = {
    **LAST_ATTEMPT_SCHEMA,
    "answered_at": "timestamp_ntz",
    "answer_id": "bigint",
}

_RECORDED_COLUMN_RENAMES = {"fetched_at": "answered_at", "request_id": "answer_id"}


def is_http_ok() -> Column:
    """Check whether `status` is 200. A null status means no response and counts as a failure."""
    return col("status").eqNullSafe(HTTP_OK)


class Service(Protocol):
    """Interface for fetching URLs."""

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return at most one `FETCH_RESULTS_SCHEMA` row per `url`.

        Failures are returned as rows, never raised.
        """


def with_fetch_results(requests_df: DataFrame, service: Service) -> DataFrame:
    """Left-join requests to their fetch results, fetching each distinct URL once."""
    error = when(col("tries").isNull(), "no answer").otherwise(col("error"))
    results_df = prevent_broadcast(service.fetch(requests_df))
    return requests_df.join(results_df, "url", "left").withColumn("error", error)


def fetch_responses(requests_df: DataFrame, service: Service) -> DataFrame:
    """Fetch requests with distinct URLs, setting `request_id` and `fetched_at` from each result.

    A URL with no recorded response uses its hash as the ID and the Unix epoch as the timestamp.
    """
    return with_fetch_results(requests_df.dropna(subset="url"), service).withColumns(
        {
            "request_id": coalesce("answer_id", xxhash64("url")),
            "fetched_at": coalesce(
                "answered_at", utc_timestamp_literal(date(1970, 1, 1))
            ),
        }
    )


def distinct_urls(requests_df: DataFrame) -> DataFrame:
    """Return the distinct non-null URLs to fetch."""
    return requests_df.select("url").dropna().distinct()


@dataclass(frozen=True)
class RecordedResponseService:
    """Returns each URL's latest recorded success, or else its latest failure, in one attempt."""

    responses: DataFrame

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Select one response per URL using only metadata columns, then join to get the bodies."""
        preferred_id = max_by("request_id", struct(is_http_ok(), *FETCH_ORDER))
        selected_ids_df = (
            self.responses.groupBy("url")
            .agg(preferred_id.alias("request_id"))
            .join(prevent_broadcast(distinct_urls(requests_df)), "url", "left_semi")
        )
        results_df = self.responses.join(selected_ids_df, "request_id", "left_semi")
        results_df = results_df.withColumnsRenamed(_RECORDED_COLUMN_RENAMES)
        return results_df.withColumn("tries", lit(1)).select(*FETCH_RESULTS_SCHEMA)


@dataclass(frozen=True)
class RetryReplayService:
    """Simulates retries by replaying each URL's recorded responses in order until one succeeds."""

    responses: DataFrame
    retries: int = 3

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return each URL's first success within the retry limit, or else its last attempt."""
        attempt_number = row_number().over(
            Window.partitionBy("url").orderBy(*FETCH_ORDER)
        )
        response = struct("tries", "status", "body", "error", *_RECORDED_COLUMN_RENAMES)
        first_success_or_last = coalesce(
            F.min(when(is_http_ok(), response)), F.max(response)
        )
        return (
            self.responses.withColumn("tries", attempt_number)
            .filter(col("tries") <= 1 + self.retries)
            .groupBy("url")
            .agg(first_success_or_last.alias("answer"))
            .join(prevent_broadcast(distinct_urls(requests_df)), "url", "left_semi")
            .select("url", "answer.*")
            .withColumnsRenamed(_RECORDED_COLUMN_RENAMES)
        )
