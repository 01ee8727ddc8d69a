"""Backfill the fact table and its CSV snapshots with each series' history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from blockflow.defaults import AS_OF_DAY, LOOKBACK_DAYS
from blockflow.folders import Location
from blockflow.functions.times import utc_timestamp_literal
from blockflow.functions.urls import build_stats_url
from blockflow.operators.intervals import split_period
from blockflow.operators.records import validate_responses, get_valid_records
from blockflow.runtime import cached, resolve_output_dir, run_concurrently
from blockflow.schemas import BLOCKS_SCHEMA, select_fields
from blockflow.sinks.rejections import (
    FAILED_RESPONSE,
    INVALID_RECORD,
    failed_responses,
    invalid_records,
)
from blockflow.sinks.snapshots import SnapshotFolder
from blockflow.sinks.stores import open_store
from blockflow.sinks.tables import Table, partition_by_day
from blockflow.sources.feeds import STATS_FEED
from blockflow.sources.inputs import read_input
from blockflow.sources.services import (
    RecordedResponseService,
    Service,
    with_fetch_results,
)

RANGE_KEY_SCHEMA = {"series_id": "bigint", "first_day": "date"}
HISTORY_ORDER = ("first_day", "pos")


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF_DAY,
    lookback_days: int = LOOKBACK_DAYS,
    block_hours: int = 24,
    service: Service | None = None,
) -> DataFrame:
    """Fetch each series' blocks for the lookback period, append them and export them as CSV.

    Failed date ranges are reported and skipped. A rerun fetches only ranges with no landed blocks
    and appends only rows missing from the table. Each output directory allows one backfill, since
    a second would store revised values alongside the originals. Returns the fact table.
    """
    output_path = resolve_output_dir(spark, output_dir)
    service = service or RecordedResponseService(
        read_input(spark, data_dir, "stats_responses")
    )
    series = read_input(spark, data_dir, "grid_series")
    ranges = split_period(
        series,
        utc_timestamp_literal(as_of - timedelta(days=lookback_days)),
        utc_timestamp_literal(as_of),
    )
    requests = ranges.select(
        *RANGE_KEY_SCHEMA,
        build_stats_url("first_day", "last_day", block_hours).alias("url"),
    )
    backfill_name = f"{as_of:%Y-%m-%d}_{lookback_days}d_{block_hours}h"
    if other_backfills := set(
        Location(spark, f"{output_path}/backfills").data_names()
    ) - {backfill_name}:
        raise ValueError(
            f"{output_path} already holds the backfill {min(other_backfills)}; use gap_repair"
        )
    records = _fetch_missing_ranges(
        requests, service, f"{output_path}/backfills/{backfill_name}"
    )
    store = open_store(spark, output_path)
    snapshots = SnapshotFolder(
        spark, f"{output_path}/snapshots", select_fields(BLOCKS_SCHEMA, "series_id")
    )
    # A series has one response per lookback month, so each window partition fits in a single task.
    row_index = (
        row_number().over(Window.partitionBy("series_id").orderBy(*HISTORY_ORDER)) - 1
    )
    run_concurrently(
        spark,
        lambda: snapshots.replace(records.withColumn("row_index", row_index)),
        lambda: store.backfill(records, HISTORY_ORDER),
    )
    return store.read()


def _fetch_missing_ranges(
    ranges: DataFrame, service: Service, backfill_path: str
) -> DataFrame:
    """Fetch and land the ranges that have no records yet, then return all landed records."""
    spark = ranges.sparkSession
    landing_table = Table(
        spark,
        f"{backfill_path}/landed_ranges",
        {**RANGE_KEY_SCHEMA, "pos": "int", **BLOCKS_SCHEMA},
    )
    skipped_table = Table(
        spark,
        f"{backfill_path}/skipped_ranges",
        {**RANGE_KEY_SCHEMA, **FAILED_RESPONSE},
    )
    quarantine_table = Table(
        spark,
        f"{backfill_path}/range_quarantine",
        {**RANGE_KEY_SCHEMA, **INVALID_RECORD},
        partition_by_day("first_day"),
    )
    pending = ranges
    if not landing_table.is_empty():
        pending = ranges.join(
            landing_table.read().select(*RANGE_KEY_SCHEMA).distinct(),
            list(RANGE_KEY_SCHEMA),
            "left_anti",
        )
    with cached(
        validate_responses(with_fetch_results(pending, service), STATS_FEED)
    ) as validated:
        run_concurrently(
            spark,
            lambda: skipped_table.replace(failed_responses(validated)),
            lambda: quarantine_table.append_new(
                invalid_records(validated), [*RANGE_KEY_SCHEMA, "pos"]
            ),
        )
        landing_table.append(get_valid_records(validated))
    return landing_table.read()
