"""Export blocks as CSV snapshots with a row index."""

from pyspark.sql import DataFrame, SparkSession

from blockflow.operators.ordering import number_rows
from blockflow.operators.records import validate_responses, get_valid_records
from blockflow.runtime import cached, resolve_output_dir
from blockflow.schemas import (
    BLOCKS_SCHEMA,
    LISTING_ORDER,
    RECORD_ORDER,
    STATS_RESPONSES_SCHEMA,
    select_fields,
)
from blockflow.sinks.rejections import report_rejections
from blockflow.sinks.snapshots import SnapshotFolder
from blockflow.sources.feeds import STATS_FEED
from blockflow.sources.inputs import read_input, read_responses

EXPORT_KEY_SCHEMA = select_fields(STATS_RESPONSES_SCHEMA, "series_id", "run_start")


def csv_snapshot_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each series' stored blocks as a CSV snapshot and return the written lines."""
    base_dir = resolve_output_dir(spark, output_dir)
    snapshots = SnapshotFolder(
        spark, f"{base_dir}/snapshots", select_fields(BLOCKS_SCHEMA, "series_id")
    )
    stored = read_input(spark, data_dir, "stored_blocks")
    snapshots.replace(number_rows(stored, ["series_id"], LISTING_ORDER))
    return snapshots.read_text()


def intraday_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each intraday run's 4-hour blocks in fetch order and read back the exported rows.

    Failed requests and invalid records are reported as rejections and leave no row index gaps.
    """
    base_dir = f"{resolve_output_dir(spark, output_dir)}/intraday"
    snapshots = SnapshotFolder(spark, f"{base_dir}/snapshots", EXPORT_KEY_SCHEMA)
    with cached(
        validate_responses(read_responses(spark, data_dir, "intraday"), STATS_FEED)
    ) as validated:
        report_rejections(
            validated, base_dir, {**EXPORT_KEY_SCHEMA, "request_id": "bigint"}
        )
        snapshots.replace(
            number_rows(
                _select_export_records(validated), list(EXPORT_KEY_SCHEMA), RECORD_ORDER
            )
        )
    return snapshots.read()


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a zero-based snapshot row index to each run's valid records across its responses."""
    with cached(
        _select_export_records(
            validate_responses(read_responses(spark, data_dir), STATS_FEED)
        )
    ) as records:
        indexed = number_rows(records, list(EXPORT_KEY_SCHEMA), RECORD_ORDER)
    return indexed.select(*EXPORT_KEY_SCHEMA, "row_index", *STATS_FEED.columns)


def _select_export_records(validated: DataFrame) -> DataFrame:
    return get_valid_records(validated).select(
        *EXPORT_KEY_SCHEMA, *RECORD_ORDER, *STATS_FEED.columns
    )
