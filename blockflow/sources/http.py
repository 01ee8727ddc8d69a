"""Fetch URLs over HTTP from the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPException
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from blockflow.runtime import checkpoint_to_shared_dir
from blockflow.schemas import to_ddl, select_fields
from blockflow.sources.services import FETCH_RESULTS_SCHEMA, HTTP_OK, distinct_urls

# Takes a URL and a timeout in seconds. Returns the status, the body and, optionally, the
# Retry-After delay in seconds.
Transport = Callable[[str, float], tuple[int, str] | tuple[int, str, float]]

# Client errors that may succeed on retry: Request Timeout, Too Early, Too Many Requests.
_RETRYABLE_CLIENT_ERRORS = (408, 425, 429)


class FetchResult(NamedTuple):
    """The result and timestamp of the last attempt to fetch a URL."""

    url: str
    tries: int
    status: int | None
    body: str | None
    error: str | None
    answered_at: datetime

    def is_final(self) -> bool:
        """Return whether the result is a success or a non-retryable client error."""
        non_retryable = (
            self.status in range(400, 500)
            and self.status not in _RETRYABLE_CLIENT_ERRORS
        )
        return self.status == HTTP_OK or non_retryable


def http_get(url: str, timeout: float) -> tuple[int, str, float]:
    """Send a GET request for JSON and return the status, body and Retry-After delay.

    URLs come from table data, so schemes that could read local files are rejected.
    """
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError("only http and https URLs are fetched")
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        body = response.read().decode("utf-8", errors="replace")
        return (
            response.status,
            body,
            _parse_retry_after(response.headers.get("Retry-After", "")),
        )


def _parse_retry_after(retry_after: str) -> float:
    """Convert a Retry-After header (seconds or an HTTP date) to a delay in seconds."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    retry_at = parsedate_tz(retry_after)
    return max(mktime_tz(retry_at) - time.time(), 0.0) if retry_at else 0.0


@dataclass(frozen=True)
class HttpService:
    """Fetches URLs over HTTP, with at most `tasks * threads_per_task` concurrent requests."""

    timeout_seconds: float = 30.0
    retries: int = 3
    backoff_seconds: float = 0.5
    longest_pause_seconds: float = 120.0
    tasks: int = 8
    threads_per_task: int = 4
    transport: Transport = http_get

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Eagerly fetch each distinct URL.

        Forecasts change between calls, so the results are checkpointed to prevent a second action
        or a lost executor from triggering another fetch.
        """
        urls_df = distinct_urls(requests_df).repartition(self.tasks, "url")
        results_df = urls_df.mapInPandas(
            self._fetch_batches,
            to_ddl(select_fields(FETCH_RESULTS_SCHEMA, *FetchResult._fields)),
        )
        return checkpoint_to_shared_dir(
            results_df.withColumn("answer_id", xxhash64("url", "answered_at"))
        )

    def answer(self, urls: Sequence[str]) -> list[FetchResult]:
        """Fetch one task's URLs concurrently.

        Transient failures are retried together after an exponential backoff or the Retry-After
        delay, whichever is longer, capped at `longest_pause_seconds`.
        """
        results: dict[str, FetchResult] = {}
        pending = list(urls)
        with ThreadPoolExecutor(self.threads_per_task) as pool:
            for attempt in range(1, self.retries + 2):
                delay = self.backoff_seconds * 2 ** (attempt - 1)
                for result, retry_after in pool.map(
                    self._try_once, pending, [attempt] * len(pending)
                ):
                    results[result.url] = result
                    delay = max(delay, retry_after)
                pending = [url for url in pending if not results[url].is_final()]
                if not pending or attempt > self.retries:
                    break
                time.sleep(min(delay, self.longest_pause_seconds))
        return list(results.values())

    def _fetch_batches(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                self.answer(batch["url"]), columns=FetchResult._fields, dtype=object
            )

    def _try_once(self, url: str, attempt: int) -> tuple[FetchResult, float]:
        status = None
        body = None
        retry_after = []
        error = None
        try:
            status, body, *retry_after = self.transport(url, self.timeout_seconds)
        except (OSError, HTTPException, ValueError) as exc:
            error = f"{type(exc).__name__}: {exc}"
        return FetchResult(url, attempt, status, body, error, utc_now()), sum(
            retry_after
        )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to timestamp live fetches."""
    return datetime.now(UTC).replace(tzinfo=None)
