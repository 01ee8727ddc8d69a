"""Tests for statistics not covered by the equivalent SQL, using reference calculations."""

import statistics
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from blockflow.plans.quality.consistency import intraday_rollup_check
from blockflow.plans.revisions.reloads import approx_distinct_blocks
from blockflow.plans.statistics.blocks import block_stats, late_reading_recompute
from blockflow.plans.statistics.correlation import zone_series_correlation
from blockflow.plans.statistics.limits import (
    QUANTILES,
    approx_intensity_quantiles,
    clip_outliers,
    clipped_alert_limits,
)
from blockflow.registry import load_equivalent_sql
from tests.building import DAY, HOUR, block, jan, reading, series
from tests.comparing import assert_matches_sql, assert_rows, read_table, run_sql


def query_groups(data_dir, query):
    groups = defaultdict(list)
    for key, value in run_sql(data_dir, query)[1]:
        groups[key].append(value)
    return groups


def test_blocks_that_do_not_divide_a_day_align_to_unix_epoch(spark, inputs):
    readings = [
        reading(jan(1, 0, 10), -2),
        reading(jan(1, 2, 59), -1),
        reading(jan(1, 3), 7),
    ]
    pre_epoch_reading = reading(datetime(1969, 12, 31, 23), 5)
    assert_rows(
        block_stats(
            spark, inputs(grid_readings=[*readings, pre_epoch_reading]), block_hours=[5]
        ),
        [
            (1, 5, datetime(1969, 12, 31, 19), datetime(1970, 1, 1), 1, 5, 5, 5),
            (1, 5, jan(0, 22), jan(1, 3), 2, -1, -1, -2),
            (1, 5, jan(1, 3), jan(1, 8), 1, 7, 7, 7),
        ],
    )


@pytest.mark.parametrize("hours", [[], [0], [4, 25]])
def test_block_stats_rejects_invalid_block_hours(spark, small_data, hours):
    with pytest.raises(ValueError, match="1 to 24 hours"):
        block_stats(spark, small_data, block_hours=hours)


def test_incremental_recompute_matches_full_rebuild(spark, inputs, output):
    data_dir = inputs(
        grid_readings=[
            *(reading(jan(day), 100) for day in (-20, 1, 2, 3)),
            reading(jan(-20), None, jan(9)),
            reading(jan(2), 101, jan(9)),
            reading(jan(3), 100, jan(9)),
            reading(jan(9), 5),
        ]
    )
    changes_df = late_reading_recompute(spark, data_dir, output).select(
        "block_day", "action"
    )
    expected_changes = [(-20, "removed"), (2, "revised"), (9, "added")]
    assert_rows(
        changes_df, [(jan(day).date(), action) for day, action in expected_changes]
    )
    expected_blocks = [
        (1, jan(day).date(), 1, *[value] * 3)
        for day, value in {1: 100, 2: 101, 3: 100, 9: 5}.items()
    ]
    assert_rows(read_table(spark, output, "daily_blocks"), expected_blocks)
    assert late_reading_recompute(spark, data_dir, output).count() == 0
    assert_rows(read_table(spark, output, "daily_blocks"), expected_blocks)


def test_rollup_check_compares_min_and_max_only_for_complete_days(spark, inputs):
    def make_blocks(day, count):
        return [
            block(jan(day, 4 * n), 100 + n, 10 * n, n, length=4 * HOUR)
            for n in range(count)
        ]

    duplicates = [
        block(jan(1), None, mean, None, length=4 * HOUR) for mean in (None, 6)
    ]
    daily_blocks = [
        block(jan(1), 105, low=0),
        block(jan(2), 105, low=1),
        block(jan(3), 104, low=0),
    ]
    stored_blocks = [
        *make_blocks(1, 6),
        *duplicates,
        *make_blocks(2, 6),
        *make_blocks(3, 5),
        *make_blocks(4, 6),
        *daily_blocks,
    ]
    result_df = intraday_rollup_check(spark, inputs(stored_blocks=stored_blocks))
    assert_rows(
        result_df.select("blocks", "rolled_average", "extremes_match"),
        [(6, 26.0, True), (6, 25.0, False), (5, 20.0, None), (6, 25.0, None)],
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, any_data):
    query = "SELECT series_id, intensity FROM grid_readings WHERE intensity IS NOT NULL"
    groups = query_groups(any_data, query)
    groups[None] = [value for values in groups.values() for value in values]
    rows = approx_intensity_quantiles(spark, any_data).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = np.array(groups[row.series_id])
        assert (row.grain == "all", row.readings) == (
            row.series_id is None,
            len(values),
        )
        for name, probability in QUANTILES.items():
            assert row[name] in values
            assert np.mean(values < row[name]) <= probability + 0.002
            assert np.mean(values <= row[name]) >= probability - 0.002


def test_approx_distinct_counts_are_within_tolerance(spark, any_data):
    keys_by_day = query_groups(
        any_data,
        """SELECT loaded_at::DATE, (series_id, from_date, to_date) FROM staged_blocks
        WHERE from_date IS NOT NULL AND to_date IS NOT NULL""",
    )
    rows = approx_distinct_blocks(spark, any_data).collect()
    assert sorted(row.load_day for row in rows) == sorted(keys_by_day)
    for day, staged_count, daily_estimate, weekly_estimate in rows:
        weekly_keys = {
            key
            for days_ago in range(7)
            for key in keys_by_day.get(day - days_ago * DAY, [])
        }
        assert staged_count == len(keys_by_day[day])
        assert daily_estimate == pytest.approx(
            len(set(keys_by_day[day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_keys), rel=0.05, abs=2)


def test_sigma_clipping_matches_reference_implementation(spark, any_data):
    query = (
        f"SELECT series_id, intensity FROM ({load_equivalent_sql('current_readings')})"
    )
    expected = []
    for series_id, values in query_groups(any_data, query).items():
        retained, iterations = values, 0
        while True:
            mean, stddev = statistics.fmean(retained), statistics.pstdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        counts = (iterations, len(retained), len(values) - len(retained))
        expected.append((series_id, *counts, mean, stddev, mean + 3 * stddev))
    assert_rows(clipped_alert_limits(spark, any_data), expected)


def test_clip_outliers_keeps_value_at_exactly_three_sigma():
    assert clip_outliers([0, 1], [9, 1], 3).removed == 0
    assert clip_outliers([0, 1], [10, 1], 3) == (1, 10, 1, 0, 0)


def test_correlations_are_independent_of_shard_size(spark, medium_data):
    correlations_df = zone_series_correlation(spark, medium_data, series_per_shard=4)
    assert_matches_sql(correlations_df, medium_data, "zone_series_correlation")


def test_correlation_is_null_for_constant_series(spark, inputs):
    stored_blocks = [
        block(jan(day), mean=mean, series_id=series_id)
        for day in range(30)
        for series_id, mean in enumerate([day, 100 - 2 * day, 32767, day or None], 1)
    ]
    data_dir = inputs(
        stored_blocks=stored_blocks, grid_series=[series(n) for n in range(1, 5)]
    )
    expected = [(1, 1, 2, 30, -1.0), (1, 1, 3, 30, None), (1, 2, 3, 30, None)]
    assert_rows(zone_series_correlation(spark, data_dir), expected)
