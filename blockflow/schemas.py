"""Input table schemas and column groups shared across jobs.

A schema maps column names to SQL types, in column order. All timestamps are in UTC.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

# A block is a half-open interval of one series, with four measures.
BLOCK_KEY = ("series_id", "from_date", "to_date")
MEASURES = ("intensity_max", "intensity_average", "intensity_min", "intensity_index")
SERIES_DAY = ("series_id", "block_day")
SERIES_RUN = ("series_id", "run_date")

# Sort order for a series' blocks in previews and snapshots.
LISTING_ORDER = ("from_date", "to_date", *MEASURES)

# Ordering columns for deduplication: the version with the greatest values is kept.
LOAD_ORDER = ("loaded_at", "load_id", "pos")
FETCH_ORDER = ("fetched_at", "request_id")
RECORD_ORDER = (*FETCH_ORDER, "pos")
RECEIPT_ORDER = ("received_at", "reading_id")

BLOCKS_SCHEMA = {
    "series_id": "bigint",
    "from_date": "timestamp_ntz",
    "to_date": "timestamp_ntz",
    "intensity_max": "smallint",
    "intensity_average": "smallint",
    "intensity_min": "smallint",
    "intensity_index": "string",
}

STAGED_BLOCKS_SCHEMA = {
    "load_id": "bigint",
    "pos": "int",
    "run_date": "date",
    "loaded_at": "timestamp_ntz",
    **BLOCKS_SCHEMA,
}

SERIES_SCHEMA = {
    "series_id": "bigint",
    "series_name": "string",
    "zone_id": "bigint",
    "base_url": "string",
    "start_date": "date",
}

BAND_LIMITS_SCHEMA = {"yr": "int", "lo": "int", "hi": "int", "label": "string"}

READINGS_SCHEMA = {
    "reading_id": "bigint",
    "series_id": "bigint",
    "ts": "timestamp_ntz",
    "intensity": "smallint",
    "forecast": "smallint",
    "received_at": "timestamp_ntz",
}

RANGE_REQUESTS_SCHEMA = {
    "range_id": "bigint",
    "series_id": "bigint",
    "base_url": "string",
    "endpoint": "string",
    "start_text": "string",
    "end_text": "string",
    "block_hours": "int",
    "params": "array<struct<name: string, value: string>>",
}

HTTP_EXCHANGE_SCHEMA = {
    "url": "string",
    "status": "int",
    "body": "string",
    "error": "string",
}

STATS_RESPONSES_SCHEMA = {
    "request_id": "bigint",
    "series_id": "bigint",
    "job": "string",
    "run_start": "timestamp_ntz",
    "fetched_at": "timestamp_ntz",
    **HTTP_EXCHANGE_SCHEMA,
}

CATALOG_RESPONSES_SCHEMA = {
    "request_id": "bigint",
    "endpoint": "string",
    "fetched_at": "timestamp_ntz",
    **HTTP_EXCHANGE_SCHEMA,
}

SNAPSHOT_LINES_SCHEMA = {
    "file_id": "bigint",
    "line_no": "int",
    "series_id": "bigint",
    "written_at": "timestamp_ntz",
    "line": "string",
}

TASK_RUNS_SCHEMA = {
    "attempt_id": "bigint",
    "workflow": "string",
    "series_id": "bigint",
    "run_date": "date",
    "task_key": "string",
    "try_number": "int",
    "status": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
}

MODEL_SCORES_SCHEMA = {"run_id": "bigint", "candidate": "string", "score": "double"}

PRODUCT_ATTRIBUTES = ("uid", "brand", "name", "style", "hop", "malts", "alcohol", "blg")

PRODUCTS_SCHEMA = {
    "id": "bigint",
    **dict.fromkeys(PRODUCT_ATTRIBUTES, "string"),
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "band_limits": BAND_LIMITS_SCHEMA,
    "beer_dim": PRODUCTS_SCHEMA,
    "catalog_responses": CATALOG_RESPONSES_SCHEMA,
    "grid_readings": READINGS_SCHEMA,
    "grid_series": SERIES_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "range_requests": RANGE_REQUESTS_SCHEMA,
    "snapshot_lines": SNAPSHOT_LINES_SCHEMA,
    "staged_blocks": STAGED_BLOCKS_SCHEMA,
    "stats_responses": STATS_RESPONSES_SCHEMA,
    "stored_blocks": BLOCKS_SCHEMA,
    "task_runs": TASK_RUNS_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a Spark DDL string."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], to_ddl(schema)).limit(0)


def select_fields(schema: Schema, *names: str) -> dict[str, str]:
    """Return a schema with only the named columns, in the order given."""
    return {name: schema[name] for name in names}


def quoted(name: str) -> str:
    """Quote a column name with backticks so dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"
