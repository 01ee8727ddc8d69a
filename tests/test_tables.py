"""Tests for Parquet tables: schema enforcement, minimal rewrites and write failure recovery."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from blockflow.operators.merge import upsert
from blockflow.sinks.tables import (
    PERIOD_SETTING,
    BatchLog,
    DoubleBufferedTable,
    Table,
    partition_by_day,
    partition_by_period,
)
from tests.comparing import assert_rows

SCHEMA = {"day": "date", "amount": "smallint"}
MONDAY = date(2024, 1, 8)
TUESDAY = date(2024, 1, 9)
FRIDAY = date(2024, 1, 12)

upsert_days = partial(upsert, keys=["day"])


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "day date, amount int")


@pytest.fixture
def table(spark, output, frame):
    table = Table(spark, output, SCHEMA, partition_by_day("day"))
    table.append(frame((MONDAY, 1), (TUESDAY, 2)))
    return table


def list_partition_files(table, day):
    return sorted(Path(table.rows_path, f"period={day}").glob("*.parquet"))


def test_new_table_is_empty_with_declared_schema(spark, output):
    table = Table(spark, output, SCHEMA, partition_by_day("day"))
    assert table.is_empty()
    assert table.read().dtypes == list(SCHEMA.items())
    assert table.read().count() == 0


def test_reopening_table_preserves_existing_rows(spark, output, table, frame):
    reopened = Table(spark, output, SCHEMA, partition_by_day("day"))
    reopened.seed(frame((FRIDAY, 9)))
    assert_rows(reopened.read(), [(MONDAY, 1), (TUESDAY, 2)])


def test_reopening_table_with_different_definition_raises(spark, output):
    Table(spark, output, SCHEMA)
    with pytest.raises(ValueError, match="was created as"):
        Table(spark, output, SCHEMA, partition_by_day("day"))


def test_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(ValueError, match="not written by this library"):
        Table(spark, str(tmp_path), SCHEMA)
    assert (tmp_path / "notes.txt").exists()


def test_append_resolves_columns_by_name_and_preserves_existing_files(table, frame):
    files_before = list_partition_files(table, MONDAY)
    table.append(frame((MONDAY, 1)).select(lit("x").alias("extra"), "amount", "day"))
    assert set(files_before) < set(list_partition_files(table, MONDAY))
    assert_rows(table.read(), [(MONDAY, 1), (MONDAY, 1), (TUESDAY, 2)])


def test_append_ignores_uncommitted_files_from_killed_job(table, frame):
    pending_dir = Path(
        table.rows_path, f"_temporary/0/task_1_0000_m_000000/period={MONDAY}"
    )
    pending_dir.mkdir(parents=True)
    (pending_dir / "part-left-behind.parquet").write_bytes(
        list_partition_files(table, MONDAY)[0].read_bytes()
    )
    table.append(frame((FRIDAY, 5)))
    assert_rows(table.read(), [(MONDAY, 1), (TUESDAY, 2), (FRIDAY, 5)])


def test_append_new_deduplicates_by_key(table, frame):
    table.append_new(frame((MONDAY, 9), (FRIDAY, 5), (FRIDAY, 5)), ["day"])
    assert_rows(table.read(), [(MONDAY, 1), (TUESDAY, 2), (FRIDAY, 5)])


def test_merge_does_not_read_or_rewrite_unaffected_partitions(table, frame):
    (unaffected_file,) = list_partition_files(table, MONDAY)
    # Corrupt the file so the merge fails if it reads this partition.
    unaffected_file.write_bytes(b"not Parquet")
    assert table.merge(frame((TUESDAY, None), (FRIDAY, 5)), upsert_days) == [
        TUESDAY,
        FRIDAY,
    ]
    assert list_partition_files(table, MONDAY) == [unaffected_file]
    assert_rows(table.read_from(TUESDAY), [(TUESDAY, None), (FRIDAY, 5)])


def test_failed_merge_leaves_table_unchanged(table, frame):
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        table.merge(frame((MONDAY, 7), (TUESDAY, 32768)), upsert_days)
    assert_rows(table.read(), [(MONDAY, 1), (TUESDAY, 2)])


def test_interrupted_partition_swap_completes_on_reopen(
    spark, output, table, frame, monkeypatch
):
    def fail_during_swap():
        # Simulate a crash after a partition's old file is deleted but before it is replaced.
        list_partition_files(table, MONDAY)[0].write_bytes(b"")
        raise OSError("made-up crash")

    monkeypatch.setattr(table, "_finish_swap", fail_during_swap)
    with pytest.raises(OSError):
        table.merge(frame((MONDAY, 7), (FRIDAY, 5)), upsert_days)
    reopened = Table(spark, output, SCHEMA, partition_by_day("day"))
    assert_rows(reopened.read(), [(MONDAY, 7), (TUESDAY, 2), (FRIDAY, 5)])
    reopened.append(frame((MONDAY, 8)))
    assert Table(spark, output, SCHEMA, partition_by_day("day")).read().count() == 4


def test_interrupted_seed_blocks_other_writes_and_can_be_retried(
    spark, output, frame, monkeypatch
):
    def fail_after_partial_write(table, df):
        table.replace_partitions(df.limit(1))
        raise OSError("made-up crash")

    table = Table(spark, output, SCHEMA, partition_by_day("day"))
    rows = [(MONDAY, 1), (TUESDAY, 2)]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", fail_after_partial_write)
        table.seed(frame(*rows))
    with pytest.raises(ValueError, match="half seeded"):
        table.append(frame((FRIDAY, 5)))
    table.seed(frame(*rows))
    assert_rows(table.read(), rows)


def test_revise_can_empty_a_partition_and_skips_unchanged_partitions(table, frame):
    files_before = list_partition_files(table, MONDAY)
    table.revise(table.read(), frame((MONDAY, 1), (FRIDAY, 5)))
    assert_rows(table.read(), [(MONDAY, 1), (FRIDAY, 5)])
    assert list_partition_files(table, MONDAY) == files_before


def test_double_buffered_table_commits_only_when_marker_is_written(
    spark, output, frame, monkeypatch
):
    table = DoubleBufferedTable(spark, output, SCHEMA)
    table.seed(frame((MONDAY, 1)))
    table.replace(table.read().union(frame((TUESDAY, 2))))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("blockflow.folders.Location.write_text", lambda *_: 1 / 0)
        table.replace(frame((FRIDAY, 5)))
    reopened = DoubleBufferedTable(spark, output, SCHEMA)
    reopened.seed(frame((FRIDAY, 5)))
    assert_rows(reopened.read(), [(MONDAY, 1), (TUESDAY, 2)])


def test_merge_rejects_null_key(table, frame):
    with pytest.raises(ValueError, match="null key"):
        table.merge(frame((None, 1)), upsert_days)


def test_replace_partitions_preserves_other_partitions(table, frame):
    table.replace_partitions(frame((TUESDAY, 4), (FRIDAY, 5)))
    assert_rows(table.read(), [(MONDAY, 1), (TUESDAY, 4), (FRIDAY, 5)])


def test_partition_period_is_configurable(spark, frame, settings):
    for period, expected in {
        "day": FRIDAY,
        "week": MONDAY,
        "month": date(2024, 1, 1),
    }.items():
        settings(PERIOD_SETTING, period)
        assert_rows(
            frame((FRIDAY, 1)).select(partition_by_period(spark, "day").value()),
            [(expected,)],
        )
    settings(PERIOD_SETTING, "year")
    with pytest.raises(ValueError, match="day, week or month"):
        partition_by_period(spark, "day")


def test_batch_log_put_is_idempotent_per_batch(spark, output, frame):
    batch_log = BatchLog(spark, output, SCHEMA)
    batch_log.put(0, frame((MONDAY, 1)))
    batch_log.put(1, frame((TUESDAY, 2)))
    batch_log.put(1, frame((TUESDAY, 2)))
    assert_rows(batch_log.read(), [(MONDAY, 1), (TUESDAY, 2)])
    with pytest.raises(ValueError, match="batch label"):
        batch_log.put("../elsewhere", frame())
