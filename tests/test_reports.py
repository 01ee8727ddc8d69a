"""Tests for report edge cases and auxiliary output tables, with hand-computed expected rows."""

from datetime import date, timedelta

import pytest

from blockflow.plans.alerting.hindsight import values_at_notification
from blockflow.plans.alerting.verdicts import daily_band_alerts
from blockflow.plans.fetching.requests import request_validation
from blockflow.plans.fetching.responses import filter_ok_responses
from blockflow.plans.loading.staging import bulk_append, stage_reload
from blockflow.plans.quality.freshness import feed_freshness
from blockflow.plans.snapshots.archive import snapshot_drift
from blockflow.plans.snapshots.export import intraday_export
from blockflow.plans.statistics.blocks import range_block_stats
from blockflow.plans.statistics.summaries import zone_month_summary
from blockflow.streaming.loads import stream_ingest, stream_upsert
from blockflow.streaming.readings import stream_current_readings
from tests.building import (
    HOUR,
    block,
    make_response_body,
    jan,
    reading,
    make_response,
    series,
    make_staged_block,
    to_tuples,
)
from tests.comparing import assert_rows, read_table


def make_range_request(range_id, start, end, block_hours=24):
    return dict(
        range_id=range_id,
        series_id=1,
        start_text=start,
        end_text=end,
        block_hours=block_hours,
    )


def test_daily_band_alerts(spark, inputs):
    limits = [
        (0, 150, "low"),
        (100, 150, "moderate"),
        (150, 200, "high"),
        (200, 999, "very high"),
    ]
    bands = [dict(yr=2024, lo=lo, hi=hi, label=label) for lo, hi, label in limits]
    duplicate_reading = reading(jan(1), 149)
    readings = [
        *[duplicate_reading] * 3,
        reading(jan(1, 23, 59, 59), 150),
        reading(jan(2), 999),
        reading(jan(2), 220, jan(9)),
        reading(jan(3), 221),
        reading(jan(3, 1), 0),
        reading(jan(4), 500),
        reading(jan(4), None, jan(4)),
        reading(jan(0), 160),
        reading(None, 999, jan(1)),
    ]
    assert_rows(
        daily_band_alerts(spark, inputs(grid_readings=readings, band_limits=bands)),
        [
            (1, date(2023, 12, 31), 160, 160, 160, None, False),
            (1, date(2024, 1, 1), 150, 150, 149, "high", True),
            (1, date(2024, 1, 2), 220, 220, 220, "very high", False),
            (1, date(2024, 1, 3), 221, 111, 0, "moderate", True),
        ],
    )


def test_intraday_export(spark, inputs, output):
    def make_slot(hour, intensity_max=150, index="low"):
        return block(jan(1, hour), intensity_max, index=index, length=4 * HOUR)

    responses = [
        make_response(
            make_response_body(
                make_slot(0, index=""), make_slot(4, 1.5), make_slot(0, index=' "é", ')
            ),
            jan(3),
            job="intraday",
        ),
        make_response(make_response_body(make_slot(8, None)), jan(2), job="intraday"),
        make_response("busy", job="intraday", status=503),
        make_response(make_response_body(make_slot(12))),
    ]
    exported_df = intraday_export(spark, inputs(stats_responses=responses), output)
    assert_rows(
        exported_df.select(
            "row_index", "from_text", "intensity_max", "intensity_index"
        ),
        [
            (0, "2024-01-01T08:00Z", None, "low"),
            (1, "2024-01-01T00:00Z", 150, None),
            (2, "2024-01-01T00:00Z", 150, ' "é", '),
        ],
    )
    assert_rows(
        read_table(spark, output, "intraday/failed_responses").select("body"),
        [("busy",)],
    )
    assert_rows(read_table(spark, output, "intraday/quarantine").select("pos"), [(1,)])


def test_range_block_stats(spark, inputs):
    requests = [
        make_range_request(
            1, "2024-01-01T22:00:00-03:00", "2024-01-02T05:00:00Z", block_hours=10
        ),
        make_range_request(2, "2023-12-02T00:00:00Z", "2024-01-01T00:00:00Z"),
        make_range_request(3, "2023-12-02T00:00:00Z", "2024-01-01T00:00:01Z"),
        make_range_request(
            4, "2024-01-02T00:00:00Z", "2024-01-02T00:00:00Z", block_hours=25
        ),
    ]
    intensity_by_ts = {
        jan(1, 23): 5,
        jan(2): 10,
        jan(2, 9, 59): 11,
        jan(2, 10): None,
        jan(2, 20): 30,
        jan(3): 9,
    }
    readings = [reading(*item) for item in intensity_by_ts.items()]
    assert_rows(
        range_block_stats(
            spark, inputs(range_requests=requests, grid_readings=readings)
        ),
        [
            (1, jan(2), jan(2, 10), 2, 11, 11, 10),
            (1, jan(2, 20), jan(3), 1, 30, 30, 30),
            (2, jan(1), jan(2), 1, 5, 5, 5),
        ],
    )


def test_values_at_notification(spark, inputs):
    notify_task = dict(
        workflow="grid_daily", task_key="notify", series_id=1, run_date=date(2024, 1, 1)
    )
    attempts = [
        dict(notify_task, attempt_id=day, started_at=jan(day), status="success")
        for day in range(1, 5)
    ]
    attempts.append(
        dict(notify_task, attempt_id=9, started_at=jan(2), status="Success")
    )
    staged_rows = [
        make_staged_block(block(jan(1), intensity_max), jan(day))
        for day, intensity_max in {2: 221, 3: None, 4: 220}.items()
    ]
    staged_rows.append(make_staged_block(block(jan(1), 999, length=4 * HOUR), jan(5)))
    result_df = values_at_notification(
        spark, inputs(task_runs=attempts, staged_blocks=staged_rows)
    )
    assert_rows(
        result_df.drop("series_id", "run_date"),
        [
            (1, None, 220, None, False, False),
            (2, 221, 220, True, False, True),
            (3, None, 220, None, False, False),
            (4, 220, 220, False, False, False),
        ],
    )


def test_zone_month_summary(spark, inputs):
    stored_rows = [
        block(jan(31), 150, 10, index="high"),
        block(jan(31), 140, 20),
        block(jan(32), 220, 41),
        block(jan(1), 221, 50, series_id=9),
        block(jan(2), None),
        block(jan(3), 999, length=4 * HOUR),
    ]
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert_rows(
        zone_month_summary(
            spark, inputs(stored_blocks=stored_rows, grid_series=[series(1, zone_id=7)])
        ),
        [
            ("zone_month", 7, january, 1, 1, 1, 20.0, 20.0, 150),
            ("zone_month", 7, february, 1, 1, 0, 41.0, 41.0, 220),
            ("zone_month", None, january, 1, 1, 1, 50.0, 50.0, 221),
            ("zone", 7, None, 1, 2, 1, 30.5, 30.5, 220),
            ("zone", None, None, 1, 1, 1, 50.0, 50.0, 221),
            ("month", None, january, 2, 2, 2, 35.0, 35.0, 221),
            ("month", None, february, 1, 1, 0, 41.0, 41.0, 220),
            ("total", None, None, 2, 3, 2, 37.0, 41.0, 221),
        ],
    )


def test_feed_freshness(spark, inputs):
    reading_at_lag_threshold = reading(jan(1), None, jan(2))
    readings = [
        *[reading_at_lag_threshold] * 2,
        reading(jan(2), 1, jan(3, 0, 0, 1)),
        reading(jan(14), 1, jan(14) - timedelta(milliseconds=1)),
        reading(jan(13, 23, 59), 1, series_id=2),
        reading(jan(14, 23), 1, jan(15), series_id=3),
        reading(jan(14), 1, series_id=4),
    ]
    assert_rows(
        feed_freshness(
            spark, inputs(grid_readings=readings, grid_series=map(series, (1, 2, 3)))
        ),
        [
            (1, 3, jan(14), 86_400, 86_401, 1, False),
            (2, 1, jan(13, 23, 59), 0, 0, 0, True),
            (3, 0, None, None, None, 0, True),
        ],
    )


def test_snapshot_drift(spark, inputs):
    def make_snapshot_line(file_id, day, average):
        text = f"0,2024-01-0{day}T00:00Z,2024-01-0{day + 1}T00:00Z,junk,{average},,low"
        return dict(
            file_id=file_id, line_no=day, series_id=1, written_at=jan(9), line=text
        )

    lines = [
        make_snapshot_line(1, 1, 5),
        make_snapshot_line(2, 1, "100.0"),
        make_snapshot_line(2, 2, '"-7"'),
        make_snapshot_line(2, 3, " 100"),
        make_snapshot_line(2, 4, 8),
    ]
    stored_rows = [
        *(block(jan(day)) for day in (1, 2, 3)),
        block(jan(4), mean=None),
        block(jan(1), series_id=2),
    ]
    assert_rows(
        snapshot_drift(spark, inputs(snapshot_lines=lines, stored_blocks=stored_rows)),
        [
            (1, jan(2), jan(3), -7, 100, "changed"),
            (1, jan(3), jan(4), None, 100, "only_stored"),
            (1, jan(4), jan(5), 8, None, "only_snapshot"),
        ],
    )


def test_validation_writes_accepted_and_rejected_requests_separately(
    spark, inputs, output
):
    start = "2024-01-01T00:00:00Z"
    ends = [
        "2024-01-31T01:00:00+0100",
        "2024-01-31T00:00:01Z",
        "2024-01-01T00:00:00+00:01",
        "soon",
    ]
    requests = [
        make_range_request(range_id, start, end) for range_id, end in enumerate(ends)
    ]
    result_df = request_validation(
        spark,
        inputs(range_requests=[*requests, make_range_request(4, start, start, 0)]),
        output,
    )
    rejected_rows = [
        (1, 2_592_001, "too_long"),
        (2, -60, "reversed"),
        (3, None, "bad_time"),
        (4, 0, "bad_block"),
    ]
    assert_rows(result_df, [(0, 2_592_000, "ok"), *rejected_rows])
    assert_rows(
        read_table(spark, output, "accepted_requests").select("range_id"), [(0,)]
    )
    assert_rows(
        read_table(spark, output, "refused_requests").select(result_df.columns),
        rejected_rows,
    )


def test_non_200_responses_are_reported(spark, inputs, output):
    responses = [
        make_response(str(status), status=status) for status in (200, 201, None)
    ]
    ok_df = filter_ok_responses(spark, inputs(stats_responses=responses), output)
    assert_rows(ok_df.select("body"), [("200",)])
    errors_df = read_table(spark, output, "request_errors")
    assert_rows(errors_df.select("status", "body"), [(201, "201"), (None, "None")])


@pytest.mark.parametrize(
    ("job", "quarantine", "copies"),
    [
        (bulk_append, "unbounded_blocks", 2),
        (stage_reload, "unbounded_blocks", 2),
        (stream_upsert, "upsert_quarantine", 1),
    ],
)
def test_blocks_with_null_bounds_are_quarantined(
    spark, inputs, output, job, quarantine, copies
):
    blocks = [block(jan(1)), block(jan(1)), dict(block(jan(2)), to_date=None)]
    staged_rows = [
        make_staged_block(row, jan(3), load_id=1, pos=pos)
        for pos, row in enumerate(blocks)
    ]
    assert_rows(
        job(spark, inputs(staged_blocks=staged_rows), output),
        to_tuples(*blocks[:copies]),
    )
    quarantine_df = read_table(spark, output, quarantine).select(
        "pos", "from_date", "reason"
    )
    assert_rows(quarantine_df, [(2, jan(2), "null_bound")])


def test_stream_ingest_quarantines_invalid_records_and_responses(spark, inputs, output):
    responses = [
        make_response('{"data": ["junk"]}'),
        make_response("<html>"),
        make_response(make_response_body(block(jan(1)))),
    ]
    assert stream_ingest(spark, inputs(stats_responses=responses), output).count() == 1
    assert_rows(
        read_table(spark, output, "ingest_quarantine").select(
            "body", "record", "reason"
        ),
        [(None, '"junk"', "invalid_from"), ("<html>", None, "malformed_json")],
    )


def test_readings_stream_quarantines_null_timestamps(spark, inputs, output):
    null_ts_reading = reading(None, 5, jan(2))
    readings = [
        null_ts_reading,
        reading(jan(1), 7),
        reading(jan(2), None, jan(3)),
        reading(jan(2), 8),
    ]
    current_df = stream_current_readings(spark, inputs(grid_readings=readings), output)
    assert_rows(current_df.select("ts", "intensity"), [(jan(1), 7)])
    assert_rows(
        read_table(spark, output, "untimed_readings"), to_tuples(null_ts_reading)
    )
