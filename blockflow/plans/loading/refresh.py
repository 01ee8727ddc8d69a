"""Refresh the most recent days of every series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blockflow.defaults import AS_OF_DAY
from blockflow.functions.times import DAY, utc_timestamp_literal
from blockflow.functions.urls import build_stats_url
from blockflow.operators.merge import get_latest_rows
from blockflow.operators.records import validate_responses, get_valid_records
from blockflow.runtime import cached, resolve_output_dir, run_concurrently
from blockflow.schemas import BLOCK_KEY, BLOCKS_SCHEMA, select_fields
from blockflow.sinks.rejections import report_rejections
from blockflow.sinks.stores import open_store
from blockflow.sources.feeds import STATS_FEED
from blockflow.sources.inputs import read_input, read_seed_blocks
from blockflow.sources.services import (
    RecordedResponseService,
    Service,
    with_fetch_results,
)


def recent_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF_DAY,
    service: Service | None = None,
) -> DataFrame:
    """Fetch and upsert yesterday's and today's blocks for every series, without sending messages.

    Series without a valid response are reported and left unchanged. Returns the fact table.
    """
    output_path = resolve_output_dir(spark, output_dir)
    service = service or RecordedResponseService(
        read_input(spark, data_dir, "stats_responses")
    )
    url = build_stats_url(
        utc_timestamp_literal(as_of - DAY), utc_timestamp_literal(as_of)
    )
    requests = read_input(spark, data_dir, "grid_series").select(
        "series_id", url.alias("url")
    )
    store = open_store(spark, output_path)
    with cached(
        validate_responses(with_fetch_results(requests, service), STATS_FEED)
    ) as validated:
        run_concurrently(
            spark,
            lambda: store.seed(read_seed_blocks(spark, data_dir)),
            lambda: report_rejections(
                validated,
                f"{output_path}/refresh",
                select_fields(BLOCKS_SCHEMA, "series_id"),
            ),
        )
        store.load(
            get_latest_rows(
                get_valid_records(validated).select(*BLOCKS_SCHEMA, "pos"),
                BLOCK_KEY,
                ["pos"],
            )
        )
    return store.read()
