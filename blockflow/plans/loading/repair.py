"""Fill gaps in the fact table by refetching the missing days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, when

from blockflow.defaults import AS_OF_DAY, LOOKBACK_DAYS
from blockflow.functions.times import to_utc_date, is_whole_day
from blockflow.operators.merge import get_latest_rows
from blockflow.operators.records import is_valid_record, validate_responses
from blockflow.plans.schedule.gaps import plan_refetch
from blockflow.runtime import cached, resolve_output_dir
from blockflow.schemas import BLOCK_KEY, BLOCKS_SCHEMA, select_fields
from blockflow.sinks.rejections import report_rejections
from blockflow.sinks.stores import open_store
from blockflow.sinks.tables import publish
from blockflow.sources.feeds import STATS_FEED
from blockflow.sources.inputs import read_input, read_seed_blocks
from blockflow.sources.services import (
    RecordedResponseService,
    Service,
    with_fetch_results,
)


def gap_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF_DAY,
    lookback_days: int = LOOKBACK_DAYS,
    service: Service | None = None,
) -> DataFrame:
    """Fetch and merge days missing from the fact table, and report the days recovered per request.

    Days that are already stored are left unchanged, even if a response includes them.
    """
    output_path = resolve_output_dir(spark, output_dir)
    service = service or RecordedResponseService(
        read_input(spark, data_dir, "stats_responses")
    )
    store = open_store(spark, output_path)
    store.seed(read_seed_blocks(spark, data_dir))
    series = read_input(spark, data_dir, "grid_series")
    requests = plan_refetch(series, store.read(), as_of, lookback_days)
    plan = publish(requests, f"{output_path}/repair/plan")
    fills_gap = (
        is_valid_record()
        & is_whole_day()
        & col("intensity_average").isNotNull()
        & to_utc_date("from_date").between(col("first_day"), col("last_day"))
    )
    recovered_days = count_distinct(when(fills_gap, col("from_date")))
    with cached(
        validate_responses(with_fetch_results(plan, service), STATS_FEED)
    ) as validated:
        report_rejections(
            validated,
            f"{output_path}/repair",
            select_fields(BLOCKS_SCHEMA, "series_id"),
        )
        records = validated.filter(fills_gap).select(*BLOCKS_SCHEMA, "pos")
        store.load(get_latest_rows(records, BLOCK_KEY, ["pos"]))
        grouped_by_request = validated.groupBy(
            "series_id", "first_day", "last_day", "missing_days", "outcome"
        )
        report = grouped_by_request.agg(recovered_days.alias("recovered_days"))
        return publish(report, f"{output_path}/repair/report")
