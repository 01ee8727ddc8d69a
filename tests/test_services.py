"""Tests for HTTP fetching, using fake transports instead of the network."""

import io
import threading
import time
import urllib.error
import urllib.request
import uuid
from collections import Counter
from types import SimpleNamespace

import pytest

from blockflow.plans.fetching.calls import (
    live_feed_fetch,
    rest_json_source,
    rest_range_source,
)
from blockflow.sources.http import HttpService, http_get, utc_now
from tests.building import (
    base_url,
    block,
    make_response_body,
    jan,
    make_response,
    stats_url,
)
from tests.comparing import assert_rows, read_table


def make_range_request(range_id, series_id, **overrides):
    return {
        "range_id": range_id,
        "series_id": series_id,
        "base_url": base_url(series_id),
        "endpoint": "stats",
        "start_text": "2023-12-31T21:30:00-03:00",
        "end_text": "2024-01-02T00:00:00Z",
        "block_hours": 24,
        **overrides,
    }


def test_retries_until_success_or_max_attempts():
    call_counts = Counter()

    def transport(url, timeout):
        call_counts[url] += 1
        if url == "silent":
            raise TimeoutError(f"after {timeout} s")
        return (200, "fine") if call_counts[url] >= int(url) else (503, "busy")

    service = HttpService(timeout_seconds=2, backoff_seconds=0, transport=transport)
    assert [response[:5] for response in service.answer(["1", "3", "9", "silent"])] == [
        ("1", 1, 200, "fine", None),
        ("3", 3, 200, "fine", None),
        ("9", 4, 503, "busy", None),
        ("silent", 4, None, None, "TimeoutError: after 2 s"),
    ]


def test_retries_skip_permanent_errors_and_respect_retry_after(monkeypatch):
    delays = []
    responses = {"gone": (404, ""), "busy": (429, "", 9)}
    monkeypatch.setattr(
        "blockflow.sources.http.time", SimpleNamespace(sleep=delays.append)
    )
    service = HttpService(
        retries=2, backoff_seconds=6, transport=lambda url, _: responses[url]
    )
    assert [response.tries for response in service.answer(list(responses))] == [1, 3]
    assert delays == [9, 12]


def test_limits_concurrent_requests_per_task():
    semaphore = threading.Semaphore(3)

    def transport(url, timeout):
        assert semaphore.acquire(blocking=False)
        time.sleep(0.01)
        semaphore.release()
        return 200, ""

    service = HttpService(threads_per_task=3, transport=transport)
    assert len(service.answer([str(i) for i in range(30)])) == 30


def test_http_get_returns_error_response_body(monkeypatch):
    def raise_http_error(request, timeout):
        assert (request.get_header("Accept"), timeout) == ("application/json", 5)
        body = io.BytesIO("más lento".encode())
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {"Retry-After": "7"}, body
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://feeds.example/1", 5) == (429, "más lento", 7)


def test_http_get_rejects_file_urls():
    with pytest.raises(ValueError, match="only http"):
        http_get(f"file://{__file__}", 5)


def test_responses_are_stable_across_actions(spark):
    service = HttpService(
        tasks=2, transport=lambda url, timeout: (200, uuid.uuid4().hex)
    )
    responses_df = service.fetch(
        spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "url string")
    )
    assert responses_df.count() == 2
    assert_rows(responses_df, responses_df.collect())


def test_live_fetch_returns_one_row_per_request(spark, inputs):
    def transport(url, timeout):
        if "/2/" in url:
            raise ConnectionError("no route")
        return 200, url[-7:]

    requests = [
        make_range_request(1, 1, params=[{"name": "q", "value": "a b"}]),
        make_range_request(2, 2),
        make_range_request(3, 1, block_hours=25),
        make_range_request(4, 1, endpoint=None),
    ]
    service = HttpService(tasks=2, retries=1, backoff_seconds=0, transport=transport)
    responses_df = live_feed_fetch(
        spark, inputs(range_requests=requests), service=service
    )
    assert_rows(
        responses_df.select("range_id", "tries", "status", "body", "error", "ok"),
        [
            (1, 1, 200, "4?q=a+b", None, True),
            (2, 2, None, None, "ConnectionError: no route", False),
            (3, 0, None, None, "not sent: bad_block", False),
            (4, 0, None, None, "not sent: no_endpoint", False),
        ],
    )


def test_live_fetch_appends_each_run_with_new_ids_and_timestamps(spark, inputs, output):
    data_dir = inputs(
        range_requests=[make_range_request(7, 1), make_range_request(9, 1)]
    )
    start_time = utc_now()
    service = HttpService(tasks=1, transport=lambda url, timeout: (200, ""))
    for _ in range(2):
        assert live_feed_fetch(spark, data_dir, output, service=service).count() == 2
    rows = read_table(spark, output, "live_responses").orderBy("request_id").collect()
    assert [(row.request_id, row.range_id) for row in rows] == [
        (1, 7),
        (2, 9),
        (3, 7),
        (4, 9),
    ]
    assert (
        start_time
        < rows[0].run_start
        < rows[1].fetched_at
        < rows[2].fetched_at
        < utc_now()
    )


def test_range_source_accepts_custom_service(spark, inputs, output):
    responses = {stats_url(jan(1), jan(2)): (200, make_response_body(block(jan(1))))}
    service = HttpService(
        retries=0, transport=lambda url, _: responses.get(url, (404, "none"))
    )
    data_dir = inputs(
        range_requests=[make_range_request(7, 1), make_range_request(8, 2)]
    )
    blocks_df = rest_range_source(spark, data_dir, output, service=service)
    assert_rows(blocks_df, [(7, 0, *block(jan(1)).values())])
    failed_df = read_table(spark, output, "ranges/failed_responses")
    assert_rows(failed_df.select("range_id", "status", "body"), [(8, 404, "none")])


def test_recorded_responses_stop_at_first_success_or_fourth_attempt(spark, inputs):
    statuses_by_url = {
        "rescued": [None, 200, 500],
        "too late": [500, 500, 500, 503, 200],
        "short": [404],
    }
    rows = [
        make_response(f"try {attempt}", jan(attempt), url=url, status=status)
        for url, statuses in statuses_by_url.items()
        for attempt, status in enumerate(statuses, 1)
    ]
    assert_rows(
        rest_json_source(spark, inputs(catalog_responses=rows)),
        [
            ("rescued", 2, 200, "try 2", None, True),
            ("too late", 4, 503, "try 4", None, False),
            ("short", 1, 404, "try 1", None, False),
        ],
    )
