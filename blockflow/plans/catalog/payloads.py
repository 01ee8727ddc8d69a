"""Profile and ingest JSON endpoints that have no declared schema."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    map_keys,
    size,
    when,
)

from blockflow.folders import claim_output_dir
from blockflow.operators.leaves import (
    LOADED,
    infer_field_types,
    flatten_responses,
    explode_leaves,
    pivot_fields,
)
from blockflow.operators.merge import get_latest_rows
from blockflow.operators.records import with_parsed_body
from blockflow.runtime import cached, resolve_output_dir, run_concurrently
from blockflow.schemas import CATALOG_RESPONSES_SCHEMA, FETCH_ORDER
from blockflow.sinks.tables import Partitioning, Table, partition_by_period, publish
from blockflow.sources.inputs import read_input
from blockflow.sources.services import (
    RetryReplayService,
    Service,
    fetch_responses,
    is_http_ok,
)

_BY_ENDPOINT = Partitioning(
    "endpoint_hash", "bigint", "xxhash64(endpoint)", gathered=False
)


def endpoint_fetch_and_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    urls_path: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Fetch JSON endpoints, land the responses, and load them into one wide table per endpoint.

    `urls_path` is a Parquet table of `endpoint, url`; by default, recorded URLs and attempts are
    replayed. The landing table retains every fetch, and the wide tables hold the latest response
    for each URL. Returns the outcome and the record, value and field counts per URL.
    """
    folder = f"{resolve_output_dir(spark, output_dir)}/fetched_endpoints"
    urls = (
        spark.read.parquet(urls_path)
        if urls_path
        else _read_catalog_responses(spark, data_dir)
    )
    requests = urls.groupBy("url").agg(F.min("endpoint").alias("endpoint"))
    landing = Table(
        spark,
        f"{folder}/landing",
        CATALOG_RESPONSES_SCHEMA,
        partition_by_period(spark, "fetched_at"),
    )
    fetched = fetch_responses(
        requests,
        service or RetryReplayService(_read_catalog_responses(spark, data_dir)),
    )
    if not (urls_path or service):
        # A recorded URL can belong to several endpoints, so use the replayed attempt's endpoint.
        endpoints = urls.select("request_id", "endpoint")
        fetched = fetched.drop("endpoint").join(endpoints, "request_id")
    with cached(fetched):
        landing.append_new(fetched, ["request_id"])
    latest_fetches = get_latest_rows(
        landing.read().select("url", *FETCH_ORDER), ["url"], FETCH_ORDER
    )
    responses = landing.read().join(
        latest_fetches.select("request_id"), "request_id", "left_semi"
    )
    summaries = _summarize_responses(ingest_endpoints(responses, folder))
    metadata = responses.select("url", "request_id", "endpoint", "fetched_at")
    return metadata.join(summaries, "request_id").select(
        *metadata.columns, *summaries.columns[1:]
    )


def ingest_endpoints(responses: DataFrame, folder: str) -> DataFrame:
    """Overwrite the wide tables and `failed_responses` in `folder`; return the flattened records.

    Each body is parsed once, and each wide table reads only its own endpoint's records.
    """
    spark = responses.sparkSession
    flattened = flatten_responses(responses, "request_id", "endpoint")
    records = Table(spark, f"{folder}/records", dict(flattened.dtypes), _BY_ENDPOINT)
    records.replace(flattened)
    reasons = records.read().select("request_id", col("outcome").alias("reason"))
    failures = responses.join(reasons.filter(col("reason") != LOADED), "request_id")
    endpoints = (
        records.read().select("endpoint", _BY_ENDPOINT.value()).distinct().collect()
    )
    run_concurrently(
        spark,
        partial(publish, failures, f"{folder}/failed_responses"),
        *(
            partial(_write_wide_table, records, folder, *endpoint)
            for endpoint in endpoints
        ),
    )
    return records.read()


def generic_json_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each endpoint's records into a separate wide table with one column per field.

    Failed responses are written to `failed_responses`. Returns non-null leaf values in long format.
    """
    responses = read_input(
        spark, data_dir, "catalog_responses", spread_by=["request_id"]
    )
    records = ingest_endpoints(
        responses, f"{resolve_output_dir(spark, output_dir)}/endpoints"
    )
    json_type, text = col("kind"), col("text")
    number_value = when(json_type == "number", text.cast("double")).otherwise(
        col("length")
    )
    leaves = explode_leaves(records).filter(json_type != "null")
    return leaves.select(
        "request_id",
        "pos",
        "field",
        "endpoint",
        "kind",
        when(json_type.isin("string", "boolean"), text).alias("text_value"),
        number_value.alias("number_value"),
    )


def payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top-level keys in raw JSON responses, with first and last seen timestamps."""
    stats, catalog = (
        read_input(spark, data_dir, name, spread_by=["request_id"]).select(
            lit(name).alias("source"), "fetched_at", "body"
        )
        for name in ("stats_responses", "catalog_responses")
    )
    keys = map_keys(col("document").try_cast("map<string, variant>"))
    return (
        with_parsed_body(stats.unionByName(catalog))
        .select("source", "fetched_at", explode(keys).alias("key_name"))
        .groupBy("source", "key_name")
        .agg(count("*").alias("responses"), *_first_and_last_seen())
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each endpoint's fields by JSON type, with first and last seen timestamps."""
    responses = read_input(
        spark, data_dir, "catalog_responses", spread_by=["request_id"]
    )
    return (
        explode_leaves(
            flatten_responses(responses.filter(is_http_ok()), "endpoint", "fetched_at")
        )
        .groupBy("endpoint", "field", "kind")
        .agg(count("*").alias("records"), *_first_and_last_seen())
    )


def _first_and_last_seen() -> list[Column]:
    return [
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    ]


def _read_catalog_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "catalog_responses")


def _summarize_responses(records: DataFrame) -> DataFrame:
    """Return each response's outcome and record, value and field counts.

    Collecting the field names into one row is safe because each response came from a single row.
    """
    non_null_fields = F.filter("leaves", lambda leaf: leaf.kind != "null").field
    return (
        records.groupBy("request_id", "outcome")
        .agg(
            count("pos").alias("record_count"),
            flatten(collect_list(non_null_fields)).alias("names"),
        )
        .withColumn("value_count", size("names").cast("bigint"))
        .withColumn("field_count", size(array_distinct("names")).cast("bigint"))
        .drop("names")
    )


def _write_wide_table(
    records: Table, folder: str, endpoint: str, partition: int
) -> None:
    """Write one endpoint's wide table. Only its schema is collected to the driver."""
    endpoint_records = (
        records.read([partition])
        .filter(col("endpoint") == endpoint)
        .dropna(subset="pos")
    )
    field_types = dict(
        sorted(infer_field_types(explode_leaves(endpoint_records)).collect())
    )
    path = f"{folder}/endpoint={quote(endpoint, safe='')}"
    data_path = claim_output_dir(records.spark, path, "PARQUET with discovered columns")
    pivot_fields(endpoint_records, ["request_id", "pos"], field_types).write.mode(
        "overwrite"
    ).parquet(data_path)
