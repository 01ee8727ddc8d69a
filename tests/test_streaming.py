"""Tests that streaming results are consistent across arrival orders, replays and restarts."""

import json
import os
import random

import pyarrow.parquet as pq
import pytest

from blockflow.sinks.tables import Table
from blockflow.sources.inputs import read_input, stream_table
from blockflow.streaming.loads import FactUpsert, ResponseIngest, RunAlerts
from blockflow.streaming.monitors import BreachSessions, FeedSilences, TaskResponseJoin
from blockflow.streaming.readings import (
    CurrentReadings,
    DailyBlockStats,
    FinalizedBlocks,
    stream_block_stats,
)
from tests.building import (
    block,
    make_response_body,
    jan,
    reading,
    record,
    make_response,
    make_staged_block,
    to_tuples,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_rows, get_file_mtimes

JOBS = {
    "stream_ingest": ResponseIngest,
    "stream_upsert": FactUpsert,
    "stream_alerts": RunAlerts,
    "stream_block_stats": DailyBlockStats,
    "stream_current_readings": CurrentReadings,
    "stream_sealed_blocks": FinalizedBlocks,
    "stream_breach_sessions": BreachSessions,
    "stream_feed_silences": FeedSilences,
    "stream_task_response_join": TaskResponseJoin,
}


@pytest.fixture
def feed(spark, inputs):
    """Provide a helper that runs a job on one micro-batch of rows and returns its result."""

    def run_batch(job, **tables):
        data_dir = inputs(**tables)
        job.apply_batch(
            job.prepare(*(read_input(spark, data_dir, name) for name in job.inputs)), 0
        )
        return job.result()

    return run_batch


@pytest.fixture
def backlog(tmp_path):
    """Provide a helper that writes one readings file per batch, in order, and returns the data dir."""

    def write_backlog(*batches):
        for index, rows in enumerate(batches):
            path = tmp_path / "grid_readings.parquet" / f"{index}.parquet"
            write_rows(path, "grid_readings", rows)
            os.utime(path, (jan(20, index).timestamp(),) * 2)
        return str(tmp_path)

    return write_backlog


def test_replay_is_idempotent(spark, unruly_data, output):
    stream_block_stats(spark, unruly_data, output)
    replayed_df = stream_block_stats(spark, unruly_data, output)
    assert_matches_sql(replayed_df, unruly_data, "stream_block_stats")


def test_replay_reads_files_in_place_and_resumes_from_checkpoint(
    spark, tmp_path, output
):
    for index in range(3):
        rows = [reading(jan(1, index), 10 * index)]
        write_rows(
            tmp_path / "grid_readings.parquet" / f"{index}.parquet",
            "grid_readings",
            rows,
        )
    result_df = DailyBlockStats(spark, output).replay(str(tmp_path), batch_bytes=1)
    assert_rows(result_df, [(1, jan(1), jan(2), 3, 20, 10, 0)])
    assert (
        len(get_file_mtimes(f"{output}/checkpoints/DailyBlockStats/commits", "[0-9]"))
        == 3
    )
    assert all(
        "daily_stats" in path.parts for path in get_file_mtimes(output, "*.parquet")
    )


def test_valid_records_are_cached_without_response_metadata(spark, inputs, output):
    data_dir = inputs(
        stats_responses=[make_response(make_response_body(block(jan(1))))]
    )
    job = ResponseIngest(spark, output)
    (row,) = job.prepare(read_input(spark, data_dir, "stats_responses")).collect()
    non_null_columns = {
        name for name, value in row.asDict().items() if value is not None
    }
    assert non_null_columns == set(job.records.schema)


def test_quarantined_records_retain_response_metadata(spark, output, feed):
    # The malformed response bodies are synthetic test data.
    null_block = block(jan(1), None, None, None, None, series_id=None)
    mixed_response = make_response(
        json.dumps({"data": [7, record(null_block)]}), series_id=None, request_id=1
    )
    timeout_response = make_response(None, status=None, error="timeout", request_id=2)
    empty_response = make_response(make_response_body())
    job = ResponseIngest(spark, output)
    records_df = feed(
        job,
        stats_responses=[
            mixed_response,
            mixed_response,
            timeout_response,
            empty_response,
            dict(status=200),
        ],
    )
    assert_rows(records_df, [(1, 1, jan(2), *null_block.values())] * 2)
    fetch_metadata = ("daily", jan(1), jan(2))
    assert_rows(
        job.quarantine.read(),
        [
            (
                1,
                None,
                *fetch_metadata,
                mixed_response["url"],
                200,
                None,
                None,
                0,
                "7",
                "invalid_from",
            )
        ]
        * 2
        + [
            (
                2,
                1,
                *fetch_metadata,
                timeout_response["url"],
                None,
                None,
                "timeout",
                None,
                None,
                "request_error",
            )
        ]
        + [(*[None] * 6, 200, None, None, None, None, "malformed_json")],
    )


def test_late_reading_backlog_rewrites_each_partition_once(
    spark, backlog, output, monkeypatch
):
    original_merge, merged_days = Table.merge, []

    def spy_merge(table, *args):
        merged_days.append(
            [partition_date.day for partition_date in original_merge(table, *args)]
        )

    monkeypatch.setattr(Table, "merge", spy_merge)
    original = reading(jan(1), 1)
    corrected = reading(jan(1), 2, jan(5))
    deleted = reading(jan(2), 3)
    tombstone = reading(jan(2), None, jan(6))
    null_series_row = reading(jan(3), 4, series_id=None)
    null_timestamp_row = reading(None, 5, jan(3))
    data_dir = backlog(
        [original],
        [corrected, tombstone],
        [],
        [original, deleted, null_timestamp_row],
        [corrected, null_series_row, null_series_row],
    )
    job = CurrentReadings(spark, output)
    current_df = job.replay(data_dir, batch_bytes=1)
    assert_rows(current_df.select(*original), to_tuples(corrected, null_series_row))
    assert_rows(job.quarantine.read(), to_tuples(null_timestamp_row))
    assert merged_days == [[1], [1, 3], [2]]
    assert job.waiting.is_empty()


@pytest.mark.parametrize("resume", ["replay", "follow"])
def test_pending_readings_are_merged_on_restart_after_crash(
    spark, backlog, output, monkeypatch, resume
):
    rows = [reading(jan(1), 1), reading(jan(1), 2, jan(2)), reading(jan(2), 3)]
    data_dir = backlog(rows[:1], rows[1:])
    job = CurrentReadings(spark, output)
    monkeypatch.setattr(job.waiting, "read", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        job.replay(data_dir, batch_bytes=1)
    job = CurrentReadings(spark, output)
    if resume == "replay":
        job.replay(data_dir)
    else:
        job.start(stream_table(spark, data_dir, "grid_readings", 1)).awaitTermination()
    assert_rows(job.result().select(*rows[0]), to_tuples(*rows[1:]))


def test_late_breach_does_not_rewrite_unaffected_partitions(spark, output, feed):
    job = BreachSessions(spark, output)
    feed(job, grid_readings=[reading(jan(day, 12), 300) for day in (1, 2, 3, 9)])
    mtimes_before = get_file_mtimes(f"{output}/incidents/rows", "period=*[139]/*")
    assert_rows(
        feed(job, grid_readings=[reading(jan(2, 14), 400)]),
        [(1, jan(day, 12), jan(day, 12), 1, 300) for day in (1, 3, 9)]
        + [(1, jan(2, 12), jan(2, 14), 2, 400)],
    )
    assert (
        mtimes_before
        and get_file_mtimes(f"{output}/incidents/rows", "period=*[139]/*")
        == mtimes_before
    )


def test_late_reading_removes_gap_without_rewriting_unaffected_partitions(
    spark, output, feed
):
    job = FeedSilences(spark, output)
    feed(
        job,
        grid_readings=[
            reading(event_time, 1)
            for event_time in (jan(1, 20), jan(2, 8), jan(3), jan(9))
        ],
    )
    mtimes_before = get_file_mtimes(f"{output}/silences/rows", "period=*[39]/*")
    late_readings = [reading(jan(2, 2), 1), reading(jan(-5), 1)]
    assert_rows(
        feed(job, grid_readings=late_readings),
        [(1, jan(-5), jan(1, 20)), (1, jan(2, 8), jan(3)), (1, jan(3), jan(9))],
    )
    assert (
        mtimes_before
        and get_file_mtimes(f"{output}/silences/rows", "period=*[39]/*")
        == mtimes_before
    )


def test_late_attempt_prunes_response_partitions_outside_join_window(
    spark, output, feed
):
    job = TaskResponseJoin(spark, output)
    feed(
        job,
        stats_responses=[
            make_response("", jan(day), request_id=day) for day in (8, 15, 22)
        ],
    )
    # Corrupt the later partitions so the batch fails if it reads them.
    for path in get_file_mtimes(
        f"{output}/tries_and_responses", "period=*-[12]?/*.parquet"
    ):
        path.write_bytes(b"not Parquet")
    attempt = dict(attempt_id=5, workflow="grid_daily", series_id=1, task_key="load")
    matched_df = feed(job, task_runs=[dict(attempt, started_at=jan(7, 23, 59, 30))])
    assert_rows(matched_df, [(5, 8, 1, None, 200)])


def test_newer_load_with_null_max_retracts_alert_message(spark, output, feed):
    job = RunAlerts(spark, output)
    assert (
        feed(job, staged_blocks=[make_staged_block(block(jan(1)), jan(2))]).count() == 1
    )
    assert (
        feed(
            job, staged_blocks=[make_staged_block(block(jan(1), None), jan(4))]
        ).count()
        == 0
    )
    assert (
        feed(job, staged_blocks=[make_staged_block(block(jan(1)), jan(3))]).count() == 0
    )
    assert_rows(job.undecided().select("loaded_at"), [(jan(4),)])
    assert (
        feed(job, staged_blocks=[make_staged_block(block(jan(1)), jan(5))]).count() == 1
    )
    assert job.undecided().count() == 0


def test_late_reading_is_written_to_late_table_once(spark, output, feed):
    job = FinalizedBlocks(spark, output)
    on_time = reading(jan(1), 10, jan(3, 3, 59, 59))
    late = reading(jan(1), 99, jan(3, 4))
    assert_rows(
        feed(job, grid_readings=[late]),
        [(1, jan(1), jan(1, 4), 0, 1, None, None, None)],
    )
    result_df = feed(job, grid_readings=[on_time, late])
    assert_rows(result_df, [(1, jan(1), jan(1, 4), 1, 1, 10, 10, 10)])
    assert_rows(job.late.read(), [late.values()])


def test_late_breach_merges_multi_day_incidents(spark, output, feed):
    job = BreachSessions(spark, output)
    breaches = [
        reading(jan(1, hour), 300 if hour else 999) for hour in range(0, 200, 2)
    ]
    late_breach = breaches.pop(60)
    assert feed(job, grid_readings=breaches).count() == 2
    assert_rows(
        feed(job, grid_readings=[late_breach]), [(1, jan(1), jan(1, 198), 100, 999)]
    )


def test_late_reading_splits_gap(spark, output, feed):
    job = FeedSilences(spark, output)
    first_batch = [
        reading(jan(1), 1),
        reading(jan(2), 1),
        reading(jan(1, 18), 1, series_id=2),
    ]
    assert_rows(feed(job, grid_readings=first_batch), [(1, jan(1), jan(2))])
    second_batch = [
        reading(jan(1, 6), 1),
        reading(jan(1, 13), 1),
        reading(jan(2, 0, 1), 1),
    ]
    assert_rows(
        feed(job, grid_readings=second_batch),
        [(1, jan(1, 6), jan(1, 13)), (1, jan(1, 13), jan(2)), (2, jan(1, 18), None)],
    )


def test_response_joins_attempt_in_previous_partition(spark, output, feed):
    job = TaskResponseJoin(spark, output)
    attempt = dict(attempt_id=5, workflow="grid_daily", series_id=1, task_key="load")
    unmatched_df = feed(job, task_runs=[dict(attempt, started_at=jan(7, 23, 59, 30))])
    assert_rows(unmatched_df, [(5, None, 1, None, None)])
    responses = [
        make_response("", jan(8, 0, 0, second), request_id=second)
        for second in (29, 30)
    ]
    assert_rows(feed(job, stats_responses=responses), [(5, 29, 1, None, 200)])
