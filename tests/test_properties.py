"""Tests for invariants that hold across operators."""

from datetime import date
from itertools import groupby, pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blockflow.functions.times import utc_timestamp_literal
from blockflow.operators.intervals import split_period
from blockflow.operators.merge import get_latest_rows, upsert
from blockflow.plans.schedule.gaps import gap_refetch_plan, run_intervals
from blockflow.plans.statistics.blocks import block_stats
from blockflow.schemas import BLOCK_KEY, LOAD_ORDER
from blockflow.sinks.facts import has_bounds
from blockflow.sources.inputs import read_input
from tests.building import DAY, block, jan, series
from tests.comparing import assert_rows


def test_incremental_upserts_match_single_upsert_of_latest_rows(spark, unruly_data):
    stored_df = read_input(spark, unruly_data, "stored_blocks")
    staged_df = read_input(spark, unruly_data, "staged_blocks").filter(has_bounds())

    def merge(target_df, batch_df):
        return upsert(
            target_df, get_latest_rows(batch_df, BLOCK_KEY, LOAD_ORDER), BLOCK_KEY
        )

    single_batch_df = merge(stored_df, staged_df)
    is_early = col("loaded_at") < utc_timestamp_literal(jan(4))
    incremental_df = merge(
        merge(stored_df, staged_df.filter(is_early)), staged_df.filter(~is_early)
    )
    assert_rows(incremental_df, single_batch_df.collect())
    assert_rows(merge(single_batch_df, staged_df), single_batch_df.collect())


def test_intraday_blocks_roll_up_to_daily_blocks(spark, unruly_data):
    blocks_df = block_stats(spark, unruly_data, block_hours=[3, 24])
    rollup_df = blocks_df.groupBy(
        "block_hours", "series_id", col("from_date").cast("date")
    ).agg(F.sum("readings"), F.max("intensity_max"), F.min("intensity_min"))
    intraday_df, daily_df = (
        rollup_df.filter(col("block_hours") == n).drop("block_hours") for n in (3, 24)
    )
    assert_rows(intraday_df, daily_df.collect())


def test_180_days_split_into_six_ranges_without_gaps_or_overlaps(spark):
    end = date(2024, 2, 24)
    ranges = split_period(
        spark.range(1),
        utc_timestamp_literal(end - 180 * DAY),
        utc_timestamp_literal(end),
    ).collect()
    assert len(ranges) == 6
    assert (ranges[0].first_day, ranges[-1].last_day) == (
        date(2023, 8, 28),
        date(2024, 2, 29),
    )
    assert all(prev.last_day + DAY == curr.first_day for prev, curr in pairwise(ranges))


def test_run_intervals_are_contiguous_and_request_ranges_overlap(spark, small_data):
    runs = run_intervals(spark, small_data).orderBy("series_id", "run_start").collect()
    for _, series_runs in groupby(runs, lambda run: run.series_id):
        for run, next_run in pairwise(series_runs):
            assert run.run_end == next_run.run_start
            assert run.request_to[:10] == next_run.request_from[:10]


def test_refetch_plan_covers_exactly_the_missing_days(spark, inputs):
    present_days = [jan(0), jan(31), jan(32)]
    stored_rows = [*map(block, present_days), block(jan(5), mean=None)]
    plan = gap_refetch_plan(
        spark, inputs(grid_series=[series(1)], stored_blocks=stored_rows)
    ).collect()
    planned_days = [
        chunk.first_day + n * DAY for chunk in plan for n in range(chunk.missing_days)
    ]
    expected = [
        jan(day).date() for day in range(55 - 180, 55) if jan(day) not in present_days
    ]
    assert sorted(planned_days) == expected
    assert max(chunk.missing_days for chunk in plan) == 30
