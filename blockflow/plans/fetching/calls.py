"""Fetch URLs from a service in bulk and persist the responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from blockflow.functions.times import utc_timestamp_literal
from blockflow.functions.urls import build_query_string
from blockflow.operators.ordering import number_rows
from blockflow.operators.records import validate_responses, get_valid_records
from blockflow.operators.requests import (
    with_range_url,
    with_utc_bounds,
    validate_requests,
)
from blockflow.runtime import cached, resolve_output_dir, run_concurrently
from blockflow.schemas import (
    BLOCKS_SCHEMA,
    RANGE_REQUESTS_SCHEMA,
    STATS_RESPONSES_SCHEMA,
    select_fields,
)
from blockflow.sinks.rejections import report_rejections
from blockflow.sinks.tables import Table, partition_by_day, publish
from blockflow.sources.feeds import STATS_FEED
from blockflow.sources.http import HttpService, utc_now
from blockflow.sources.inputs import read_input
from blockflow.sources.services import (
    LAST_ATTEMPT_SCHEMA,
    RecordedResponseService,
    RetryReplayService,
    Service,
    is_http_ok,
    with_fetch_results,
)

REQUEST_SCHEMA = select_fields(RANGE_REQUESTS_SCHEMA, "range_id", "series_id")
LIVE_RESPONSES = {
    **STATS_RESPONSES_SCHEMA,
    "range_id": "bigint",
    "tries": "int",
    "ok": "boolean",
}


def rest_range_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    service: Service | None = None,
) -> DataFrame:
    """Fetch the blocks for all requested ranges into one table.

    Recorded responses are used unless another `service` is given. Requests without a usable
    response are written to `failed_responses`.
    """
    folder = f"{resolve_output_dir(spark, output_dir)}/ranges"
    service = service or RecordedResponseService(
        read_input(spark, data_dir, "stats_responses")
    )
    requests = with_range_url(
        with_utc_bounds(read_input(spark, data_dir, "range_requests"))
    )
    responses = with_fetch_results(requests.select(*REQUEST_SCHEMA, "url"), service)
    with cached(validate_responses(responses, STATS_FEED)) as validated:
        records = get_valid_records(validated).select("range_id", "pos", *BLOCKS_SCHEMA)
        blocks, _ = run_concurrently(
            spark,
            lambda: publish(records, f"{folder}/blocks"),
            lambda: report_rejections(validated, folder, REQUEST_SCHEMA),
        )
    return blocks


def rest_json_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    service: Service | None = None,
) -> DataFrame:
    """Fetch every catalog URL with retries, and write the final response for each.

    Recorded attempts are replayed unless another `service` is given.
    """
    recorded = read_input(spark, data_dir, "catalog_responses")
    responses = (service or RetryReplayService(recorded)).fetch(recorded)
    last_attempts = responses.select(*LAST_ATTEMPT_SCHEMA, is_http_ok().alias("ok"))
    return publish(
        last_attempts, f"{resolve_output_dir(spark, output_dir)}/catalog_answers"
    )


def live_feed_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    service: Service | None = None,
) -> DataFrame:
    """Fetch all requested ranges from the live service over HTTP, and land the responses.

    Responses are appended to `live_responses` with the columns of `stats_responses`, so other jobs
    can read them. Each has its last attempt's timestamp and a `request_id` greater than all earlier
    ones. Invalid requests are not sent: `tries` is 0 and `error` gives the reason. Returns only the
    responses from this run.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/live_responses"
    landing = Table(spark, path, LIVE_RESPONSES, partition_by_day("fetched_at"))
    requests = read_input(spark, data_dir, "range_requests")
    validated = with_range_url(validate_requests(with_utc_bounds(requests))).select(
        *REQUEST_SCHEMA,
        lit("live").alias("job"),
        utc_timestamp_literal(utc_now()).alias("run_start"),
        concat("url", build_query_string("params")).alias("url"),
        when(col("verdict") != "ok", col("verdict"))
        .when(col("url").isNull(), "no_endpoint")
        .alias("refusal"),
    )
    is_rejected = col("refusal").isNotNull()
    sent = with_fetch_results(validated.filter(~is_rejected), service or HttpService())
    unsent = validated.filter(is_rejected).withColumns(
        {"tries": lit(0), "error": concat(lit("not sent: "), "refusal")}
    )
    responses = sent.unionByName(unsent, allowMissingColumns=True).withColumns(
        {"fetched_at": coalesce("answered_at", "run_start"), "ok": is_http_ok()}
    )
    first_id = (landing.read().agg(F.max("request_id")).first()[0] or 0) + 1
    numbered = number_rows(responses, ["job"], ["range_id"])
    landing.append(numbered.withColumn("request_id", first_id + col("row_index")))
    return landing.read().filter(col("request_id") >= first_id)
