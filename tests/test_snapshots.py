"""Tests for CSV snapshots. The corrupt lines are synthetic test data."""

import csv
import io
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from blockflow.folders import Location
from blockflow.operators.ordering import number_rows
from blockflow.plans.snapshots.archive import csv_snapshot_scan
from blockflow.plans.snapshots.export import csv_snapshot_sink
from blockflow.schemas import LISTING_ORDER
from blockflow.sinks.snapshots import SnapshotFolder
from blockflow.sources.inputs import read_input
from blockflow.sources.snapshots import parse_lines, read_lines
from tests.building import block, jan, to_tuples
from tests.comparing import assert_rows, read_csv_texts, read_table

HEADER = ",from,to,intensity.max,intensity.average,intensity.min,intensity.index"
BOUNDS_CSV = "2024-01-01T00:00Z,2024-01-02T00:00Z"


def test_exported_text_round_trips_through_stdlib_csv_reader(spark, inputs, output):
    labels = [" padded ", 'say "high"', "a,b", "one\r\ntwo", "back\\slash", "hígh", ""]
    stored_blocks = [
        block(jan(day), index=label) for day, label in enumerate(labels, 1)
    ]
    csv_snapshot_sink(spark, inputs(stored_blocks=stored_blocks), output)
    (text,) = read_csv_texts(output, "snapshots")
    header, *records = csv.reader(io.StringIO(text, newline=""))
    assert header == HEADER.split(",")
    assert [(int(fields[0]), fields[6]) for fields in records] == list(
        enumerate(labels)
    )


def test_export_overwrites_previous_snapshot(spark, inputs, output):
    csv_snapshot_sink(spark, inputs(stored_blocks=[block(jan(5), series_id=2)]), output)
    csv_snapshot_sink(
        spark, inputs(stored_blocks=[block(jan(1), None, index=None)]), output
    )
    assert read_csv_texts(output, "snapshots") == [
        f"{HEADER}\n0,{BOUNDS_CSV},,100,50,\n"
    ]


def test_empty_tables_produce_empty_snapshots(spark, inputs):
    assert csv_snapshot_sink(spark, inputs()).count() == 0
    assert csv_snapshot_scan(spark, inputs()).count() == 0


def test_large_export_splits_into_multiple_files_and_round_trips(spark, inputs, output):
    stored_blocks = [block(jan(day)) for day in range(25)]
    blocks_df = read_input(spark, inputs(stored_blocks=stored_blocks), "stored_blocks")
    folder = SnapshotFolder(spark, f"{output}/snapshots", {"series_id": "bigint"})
    folder.replace(
        number_rows(blocks_df, ["series_id"], LISTING_ORDER), rows_per_file=10
    )
    lines_by_file = [text.splitlines() for text in read_csv_texts(output, "snapshots")]
    assert {lines[0] for lines in lines_by_file} == {HEADER}
    row_indices = sorted(
        [int(line.partition(",")[0]) for line in lines[1:]] for lines in lines_by_file
    )
    assert row_indices == [list(range(10)), list(range(10, 20)), list(range(20, 25))]
    parsed_df = parse_lines(read_lines(spark, folder.rows_path, folder.export_key))
    assert_rows(
        parsed_df.filter("fault IS NULL").select(*blocks_df.columns),
        to_tuples(*stored_blocks),
    )


def test_invalid_lines_are_quarantined_with_rejection_reason(spark, inputs, output):
    valid_lines = [f'"0",{BOUNDS_CSV},151.0,"",-1,"a, ""b"""', f"1,{BOUNDS_CSV},,,, "]
    invalid_lines = {
        f"2,{BOUNDS_CSV},1,1,1": "shape",
        f'3,{BOUNDS_CSV},1,1,1,lo"w': "shape",
        f",{BOUNDS_CSV},1,1,1,low": "row_index",
        "4,2024-01-01,2024-01-02T00:00Z,1,1,1,low": "from_date",
        f"5,{BOUNDS_CSV},1,32768,1.5,low": "intensity_average",
    }
    lines = [
        dict(file_id=1, line_no=line_no, series_id=1, written_at=jan(3), line=line)
        for line_no, line in enumerate(
            [HEADER, *valid_lines, "", HEADER, *invalid_lines], 1
        )
    ]
    assert_rows(
        csv_snapshot_scan(spark, inputs(snapshot_lines=lines), output),
        [
            (1, 0, 1, jan(1), jan(2), 151, None, -1, 'a, "b"'),
            (1, 1, 1, jan(1), jan(2), None, None, None, " "),
        ],
    )
    assert_rows(
        read_table(spark, output, "invalid_lines").select("line", "fault"),
        invalid_lines.items(),
    )


def test_mounted_export_writes_single_file_identical_to_remote_export(
    spark, inputs, output, monkeypatch
):
    labels = [
        " padded ",
        'say "high"',
        "a,b",
        "one\r\ntwo",
        "cr\r",
        "\\",
        "#é😀",
        " ",
        "",
        None,
    ]
    stored_blocks = [
        block(jan(day), None, index=label) for day, label in enumerate(labels, 1)
    ]
    blocks_df = read_input(spark, inputs(stored_blocks=stored_blocks), "stored_blocks")
    key_columns = {
        "run_start": lit("2024-01-01 10:30").cast("timestamp_ntz"),
        "zone": lit("../é=%"),
    }
    numbered_df = number_rows(blocks_df, ["series_id"], LISTING_ORDER).withColumns(
        key_columns
    )

    def export_snapshot(name):
        key_schema = {
            "series_id": "bigint",
            "run_start": "timestamp_ntz",
            "zone": "string",
        }
        folder = SnapshotFolder(spark, f"{output}/{name}", key_schema)
        folder.replace(numbered_df)
        (csv_path,) = Path(folder.rows_path).rglob("*.csv")
        return csv_path, (
            csv_path.parent.relative_to(folder.rows_path),
            csv_path.read_bytes(),
        )

    csv_path, mounted_export = export_snapshot("mounted")
    assert list(csv_path.parent.iterdir()) == [csv_path]
    monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    assert export_snapshot("remote")[1] == mounted_export


def test_small_snapshot_files_are_read_into_few_partitions(spark, inputs):
    stored_blocks = [block(jan(1), series_id=series_id) for series_id in range(600)]
    lines_df = csv_snapshot_sink(spark, inputs(stored_blocks=stored_blocks))
    assert lines_df.rdd.getNumPartitions() <= 8
    assert_rows(
        lines_df.select("series_id", "row_index"),
        [(series_id, 0) for series_id in range(600)],
    )


def test_failed_export_preserves_previous_snapshot(spark, inputs, output):
    data_dir = inputs(stored_blocks=[block(jan(1))])
    csv_snapshot_sink(spark, data_dir, output)
    previous_snapshot = read_csv_texts(output, "snapshots")
    failing_df = read_input(spark, data_dir, "stored_blocks").withColumn(
        "row_index", raise_error("broken").cast("bigint")
    )
    with pytest.raises(PySparkException, match="broken"):
        SnapshotFolder(spark, f"{output}/snapshots", {"series_id": "bigint"}).replace(
            failing_df
        )
    assert read_csv_texts(output, "snapshots") == previous_snapshot
