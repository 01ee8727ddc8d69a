"""Parse raw responses into typed records. Each step can also be run on its own for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, map_filter, to_json, when

from blockflow.functions.json_values import flatten_json
from blockflow.operators.records import (
    classify_responses,
    is_usable,
    validate_responses,
    explode_records,
    get_valid_records,
)
from blockflow.runtime import cached, resolve_output_dir, run_concurrently
from blockflow.schemas import BLOCKS_SCHEMA, HTTP_EXCHANGE_SCHEMA
from blockflow.sinks.tables import Partitioning, publish
from blockflow.sources.feeds import STATS_FEED
from blockflow.sources.inputs import read_input, read_responses
from blockflow.sources.services import is_http_ok

RECORD_KEY = ("request_id", "pos")


def filter_ok_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the responses with status 200, and write the rest to `request_errors`."""
    responses = read_input(spark, data_dir, "stats_responses")
    publish(
        responses.filter(~is_http_ok()),
        f"{resolve_output_dir(spark, output_dir)}/request_errors",
    )
    return responses.filter(is_http_ok()).drop("status", "error")


def classify_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each response as usable or by its failure reason.

    Unusable responses are quarantined in `unusable_responses` with their full body.
    """
    folder = resolve_output_dir(spark, output_dir)
    classified = classify_responses(
        read_responses(spark, data_dir), STATS_FEED.path
    ).withColumns(
        {"body": when(~is_usable(), col("body")), "record_count": array_size("records")}
    )
    quarantine_columns = ["request_id", "series_id", "outcome", *HTTP_EXCHANGE_SCHEMA]
    summary_columns = ["request_id", "series_id", "status", "outcome", "record_count"]
    with cached(classified.select(*quarantine_columns, "record_count")) as responses:
        unusable = responses.filter(~is_usable()).select(*quarantine_columns)
        outcomes, _ = run_concurrently(
            spark,
            lambda: publish(responses.select(*summary_columns), f"{folder}/outcomes"),
            lambda: publish(unusable, f"{folder}/unusable_responses"),
        )
    return outcomes


def conform_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast each raw record to the fact table schema, and report its first invalid field.

    Writes both partitions of `conformed_records` in one pass: `verdict=fitting`, and
    `verdict=rejected`, which includes the raw record text. Returns the rows from both.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/conformed_records"
    records = validate_responses(read_responses(spark, data_dir), STATS_FEED).filter(
        col("pos").isNotNull()
    )
    partition_expr = "if(fault IS NULL, 'fitting', 'rejected')"
    partitioning = Partitioning("verdict", "string", partition_expr, gathered=False)
    written = publish(
        records.select(*RECORD_KEY, *BLOCKS_SCHEMA, "fault", "record"),
        path,
        partitioning,
    )
    return written.drop("record")


def unwrap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record from the usable responses as a JSON string with sorted keys."""
    return _read_records(spark, data_dir).select(
        *RECORD_KEY, "series_id", to_json("record").alias("record")
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record into string fields named by their dotted source paths.

    Each field declared by the feed gets a column; the rest go in the `other_fields` map.
    """
    return _read_flattened_records(spark, data_dir).drop("series_id")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename flattened fields to the fact table's column names; `other_fields` is unchanged."""
    return _read_flattened_records(spark, data_dir).withColumnsRenamed(
        STATS_FEED.renames
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that conform to the fact table schema, without writing any output."""
    validated = validate_responses(read_responses(spark, data_dir), STATS_FEED)
    return get_valid_records(validated).select(*RECORD_KEY, *BLOCKS_SCHEMA)


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = classify_responses(read_responses(spark, data_dir), STATS_FEED.path)
    return explode_records(classified).filter(col("pos").isNotNull())


def _read_flattened_records(spark: SparkSession, data_dir: str) -> DataFrame:
    known_fields = list(STATS_FEED.renames)
    records = _read_records(spark, data_dir).withColumn(
        "leaves", flatten_json(col("record"))
    )
    return records.select(
        *RECORD_KEY,
        "series_id",
        *(col("leaves")[name].alias(name) for name in known_fields),
        map_filter("leaves", lambda name, _: ~name.isin(known_fields)).alias(
            "other_fields"
        ),
    )
