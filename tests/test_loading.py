"""Tests for the loading jobs: output table contents and recovery after interruption."""

from datetime import date
from itertools import groupby, pairwise

import pytest

from blockflow.plans.loading.backfill import history_backfill
from blockflow.plans.loading.maintenance import fact_table_dedup, sorted_layout
from blockflow.plans.loading.refresh import recent_refresh
from blockflow.plans.loading.repair import gap_repair
from blockflow.plans.loading.staging import merge_upsert
from blockflow.plans.schedule.runs import run_reports
from blockflow.sinks.facts import FactStore
from blockflow.sinks.tables import Table
from blockflow.sources.inputs import read_input
from tests.building import (
    block,
    make_response_body,
    jan,
    make_response,
    series,
    make_staged_block,
    stats_url,
    to_tuples,
)
from tests.comparing import assert_rows, read_csv_texts, get_file_mtimes, read_table

ALERT = "ALERT! Carbon intensity above normal values! (2024-01-01T00:00Z)"
ALL_CLEAR = "Carbon intensity between normal values (2024-01-02T00:00Z)"


def fail_stage_writes(monkeypatch):
    original_replace = Table.replace

    def replace_unless_stage(table, df):
        if table.rows_path.endswith("/stage/rows"):
            raise OSError("the stage is unavailable")
        original_replace(table, df)

    monkeypatch.setattr(Table, "replace", replace_unless_stage)


def test_backfill_rejects_output_used_by_different_backfill(spark, inputs, output):
    history_backfill(spark, inputs(), output, as_of=date(2024, 2, 10))
    with pytest.raises(ValueError, match="already holds the backfill 2024-02-10"):
        history_backfill(spark, inputs(), output, as_of=date(2024, 2, 11))


def test_load_collects_affected_partitions_during_stage_write(
    spark, inputs, output, monkeypatch
):
    def make_blocks_df(*rows):
        return read_input(spark, inputs(stored_blocks=rows), "stored_blocks")

    store = FactStore(spark, output)
    store.seed(make_blocks_df(block(jan(1)), block(jan(8)), block(jan(8))))
    mtimes_before = get_file_mtimes(f"{output}/facts/rows", "period=*-01/*")
    monkeypatch.setattr(Table, "partitions_of", lambda *_: pytest.fail("an extra pass"))
    updated_row = block(jan(8), None)
    new_row = block(jan(20), series_id=None)
    for batch_df in (
        make_blocks_df(updated_row, new_row),
        make_blocks_df(),
        make_blocks_df(new_row).limit(0),
    ):
        store.load(batch_df)
    with pytest.raises(ValueError, match="null key"):
        store.load(make_blocks_df(block(jan(1), 1), block(None)))
    assert_rows(
        store.read(), to_tuples(block(jan(1)), updated_row, updated_row, new_row)
    )
    assert (
        mtimes_before
        and get_file_mtimes(f"{output}/facts/rows", "period=*-01/*") == mtimes_before
    )


def test_restarted_backfill_loads_only_previously_failed_ranges(spark, inputs, output):
    def run_backfill(*responses):
        data_dir = inputs(grid_series=[series(1)], stats_responses=responses)
        return history_backfill(
            spark, data_dir, output, as_of=date(2024, 2, 10), lookback_days=40
        )

    january_url = stats_url(jan(1), jan(31))
    february_url = stats_url(jan(32), jan(62))
    report_table = "backfills/2024-02-10_40d_24h/skipped_ranges"
    duplicate_row = block(jan(5))
    february_row = block(jan(33))
    error_response = make_response("no", url=february_url, status=404)
    facts_df = run_backfill(
        make_response(
            make_response_body(duplicate_row, duplicate_row), url=january_url
        ),
        error_response,
    )
    assert_rows(facts_df, to_tuples(duplicate_row, duplicate_row))
    skipped_df = read_table(spark, output, report_table)
    assert_rows(skipped_df.select("url", "status", "body"), [(february_url, 404, "no")])

    revised_body = make_response_body(block(jan(5), 999))
    facts_df = run_backfill(
        make_response(revised_body, url=january_url),
        make_response(make_response_body(february_row), url=february_url),
    )
    assert_rows(facts_df, to_tuples(duplicate_row, duplicate_row, february_row))
    assert read_table(spark, output, report_table).count() == 0
    (snapshot,) = read_csv_texts(output, "snapshots")
    assert snapshot.endswith("\n2,2024-02-02T00:00Z,2024-02-03T00:00Z,150,100,50,low\n")


def test_refresh_reports_series_without_response(spark, inputs, output):
    stored_row = block(jan(9), 1, series_id=2)
    refreshed_row = block(jan(9), 2)
    body = make_response_body(block(jan(9), 3), refreshed_row, block(jan(9), 1.5))
    data_dir = inputs(
        grid_series=[series(1), series(2)],
        stored_blocks=[stored_row],
        stats_responses=[make_response(body, run=jan(9))],
    )
    facts_df = recent_refresh(spark, data_dir, output, as_of=date(2024, 1, 10))
    assert_rows(facts_df, to_tuples(stored_row, refreshed_row))
    assert_rows(
        read_table(spark, output, "refresh/failed_responses").select("series_id"),
        [(2,)],
    )
    quarantine_df = read_table(spark, output, "refresh/quarantine")
    assert_rows(quarantine_df.select("pos", "reason"), [(2, "invalid_max")])


def test_repair_fills_only_missing_days_and_does_not_refetch_recovered_days(
    spark, inputs, output
):
    stored_rows = [block(jan(1)), block(jan(4))]
    recovered_row = block(jan(2), 300)
    response = make_response(
        make_response_body(recovered_row, block(jan(3), mean=None), block(jan(4), 999)),
        run=jan(2),
    )
    data_dir = inputs(
        grid_series=[series(1)], stored_blocks=stored_rows, stats_responses=[response]
    )

    def run_repair():
        report_df = gap_repair(
            spark, data_dir, output, as_of=date(2024, 1, 5), lookback_days=4
        )
        return report_df.select(
            "first_day", "missing_days", "outcome", "recovered_days"
        )

    assert_rows(run_repair(), [(date(2024, 1, 2), 2, "ok", 1)])
    assert_rows(run_repair(), [(date(2024, 1, 3), 1, "request_error", 0)])
    assert_rows(
        read_table(spark, output, "facts"), to_tuples(*stored_rows, recovered_row)
    )


def test_merge_upsert_is_idempotent(spark, inputs, output):
    null_metrics_row = block(jan(1), None, None, None, None)
    new_row = block(jan(20))
    data_dir = inputs(
        stored_blocks=[block(jan(1)), null_metrics_row],
        staged_blocks=[
            make_staged_block(row, jan(21))
            for row in (null_metrics_row, new_row, block(None))
        ],
    )
    actions = [
        sorted(
            merge_upsert(spark, data_dir, output)
            .select("stored_rows", "action")
            .collect()
        )
        for _ in range(2)
    ]
    assert actions == [
        [(0, "inserted"), (2, "updated")],
        [(1, "unchanged"), (2, "unchanged")],
    ]
    assert_rows(
        FactStore(spark, output).facts.read(),
        to_tuples(null_metrics_row, null_metrics_row, new_row),
    )
    assert_rows(
        read_table(spark, output, "unbounded_blocks").select("reason"),
        [("null_bound",)],
    )


def test_dedup_keeps_most_frequent_version_and_records_conflicts(spark, inputs, output):
    majority_row = block(jan(1), 1)
    minority_row = block(jan(1), 2)
    duplicate_row = block(jan(2))
    data_dir = inputs(
        stored_blocks=[
            majority_row,
            minority_row,
            majority_row,
            duplicate_row,
            duplicate_row,
        ]
    )
    deduplicated_df = fact_table_dedup(spark, data_dir, output)
    assert_rows(
        deduplicated_df,
        [(*majority_row.values(), 3, 2), (*duplicate_row.values(), 2, 1)],
    )
    conflicts_df = read_table(spark, output, "conflicting_versions")
    assert_rows(
        conflicts_df, [(*majority_row.values(), 2), (*minority_row.values(), 1)]
    )


@pytest.mark.usefixtures("many_slices")
def test_sorted_layout_orders_rows_within_and_across_files(spark, unruly_data, output):
    sorted_layout(spark, unruly_data, output)
    result_df = sorted_layout(spark, unruly_data, output)
    stored_df = read_input(spark, unruly_data, "stored_blocks")
    assert_rows(result_df.drop("file_name", "row_no"), stored_df.collect())
    file_ranges = []
    rows = result_df.orderBy("file_name", "row_no").collect()
    for _, group in groupby(rows, lambda row: row.file_name):
        row_numbers, end_dates = zip(*((row.row_no, row.to_date) for row in group))
        assert list(row_numbers) == list(range(len(row_numbers))) and list(
            end_dates
        ) == sorted(end_dates)
        file_ranges.append((end_dates[0], end_dates[-1]))
    assert len(file_ranges) > 1
    assert all(
        earlier[1] <= later[0] for earlier, later in pairwise(sorted(file_ranges))
    )


def test_rerun_does_not_duplicate_notifications(spark, unruly_data, output):
    first_run_rows = run_reports(spark, unruly_data, output).collect()
    assert first_run_rows
    assert_rows(run_reports(spark, unruly_data, output), first_run_rows)
