"""Read archived snapshots, which may have malformed lines, and compare them with the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from blockflow.operators.joins import enable_skew_join
from blockflow.operators.merge import get_latest_rows
from blockflow.runtime import cached, resolve_output_dir, run_concurrently
from blockflow.schemas import (
    BLOCK_KEY,
    BLOCKS_SCHEMA,
    SNAPSHOT_LINES_SCHEMA,
    select_fields,
)
from blockflow.sinks.snapshots import restore_files
from blockflow.sinks.tables import publish
from blockflow.sources.inputs import read_input
from blockflow.sources.snapshots import is_header_or_blank, parse_lines, read_lines

FILE_KEY_SCHEMA = select_fields(SNAPSHOT_LINES_SCHEMA, "series_id", "file_id")


def csv_snapshot_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived snapshots as CSV files and parse their valid lines into typed blocks.

    Other lines, except headers and blanks, go to `invalid_lines` with their first invalid field.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    archive = read_input(spark, data_dir, "snapshot_lines")
    # Parse lines with embedded newlines directly, since a file round trip would split them.
    has_newline = col("line").rlike("[\r\n]")
    files = restore_files(
        archive.filter(~has_newline), f"{base_dir}/restored_snapshots", FILE_KEY_SCHEMA
    )
    raw_lines = read_lines(spark, files, FILE_KEY_SCHEMA).union(
        archive.filter(has_newline).select("line", *FILE_KEY_SCHEMA)
    )
    is_valid = col("fault").isNull()
    with cached(parse_lines(raw_lines)) as parsed:
        valid = parsed.filter(is_valid).select("file_id", "row_index", *BLOCKS_SCHEMA)
        invalid = parsed.filter(~is_valid & ~is_header_or_blank()).select(
            *FILE_KEY_SCHEMA, "line", "fault"
        )
        blocks, _ = run_concurrently(
            spark,
            lambda: publish(valid, f"{base_dir}/snapshot_blocks"),
            lambda: publish(invalid, f"{base_dir}/invalid_lines"),
        )
    return blocks


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List blocks whose average differs between a series' latest snapshot and the fact table."""
    archive = read_input(spark, data_dir, "snapshot_lines")
    version_key = ["series_id", "written_at", "file_id"]
    latest = get_latest_rows(
        archive.select(*version_key), ["series_id"], ["written_at", "file_id"]
    )
    snapshot = parse_lines(archive.join(latest, version_key, "left_semi"))
    exported_series = enable_skew_join(archive.select("series_id").distinct())
    stored = read_input(spark, data_dir, "stored_blocks").join(
        exported_series, "series_id", "left_semi"
    )
    average = col("intensity_average")
    combined = snapshot.select(
        *BLOCK_KEY, average.alias("snapshot_average")
    ).unionByName(
        stored.select(*BLOCK_KEY, average.alias("stored_average")),
        allowMissingColumns=True,
    )
    snapshot_avg = col("snapshot_average")
    stored_avg = col("stored_average")
    drift = (
        when(stored_avg.isNull(), "only_snapshot")
        .when(snapshot_avg.isNull(), "only_stored")
        .otherwise("changed")
    )
    return (
        combined.dropna(subset=BLOCK_KEY)
        .groupBy(*BLOCK_KEY)
        .agg(
            F.max(snapshot_avg).alias("snapshot_average"),
            F.max(stored_avg).alias("stored_average"),
        )
        .filter(~snapshot_avg.eqNullSafe(stored_avg))
        .withColumn("drift", drift)
    )
