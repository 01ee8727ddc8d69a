"""Analyse block revisions across forecast, provisional and final loads, and any later reloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    date_diff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sequence,
    struct,
    when,
    xxhash64,
)

from blockflow.functions.times import to_utc_date
from blockflow.operators.days import daily_blocks
from blockflow.operators.merge import get_latest_rows
from blockflow.operators.ordering import versions
from blockflow.runtime import resolve_output_dir
from blockflow.schemas import BLOCK_KEY, BLOCKS_SCHEMA, LOAD_ORDER, MEASURES, SERIES_DAY
from blockflow.sinks.facts import has_bounds
from blockflow.sinks.tables import partition_by_period, publish
from blockflow.sources.inputs import read_input

# HyperLogLog sketches with 2 ** 14 buckets have a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping loads, returning each block's latest version and version count."""
    staged = _read_staged_blocks(spark, data_dir).distinct()
    latest = get_latest_rows(staged, BLOCK_KEY, LOAD_ORDER, versions=count("*"))
    return latest.select(*BLOCKS_SCHEMA, "load_id", "loaded_at", "versions")


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every block version with its validity period (SCD Type 2), as merges overwrite them."""
    staged = _read_staged_blocks(spark, data_dir)
    history = versions(staged, BLOCK_KEY, LOAD_ORDER, MEASURES, "loaded_at")
    base_dir = resolve_output_dir(spark, output_dir)
    return publish(
        history, f"{base_dir}/block_history", partition_by_period(spark, "from_date")
    )


def provisional_revision_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of values loaded before day end against the final value, by lead time."""
    value_columns = ["intensity_average", "intensity_index"]
    daily = daily_blocks(
        read_input(spark, data_dir, "staged_blocks"), "intensity_average"
    )
    is_provisional = col("loaded_at") < col("to_date")
    final_loads = daily.filter(~is_provisional).select(
        *SERIES_DAY, *LOAD_ORDER, *value_columns
    )
    final_values = get_latest_rows(final_loads, SERIES_DAY, LOAD_ORDER).select(
        *SERIES_DAY, struct(*value_columns).alias("final")
    )
    lead_days = date_diff("block_day", to_utc_date("loaded_at")).alias("lead_days")
    provisional_values = (
        daily.filter(is_provisional)
        .groupBy(*SERIES_DAY, lead_days, *value_columns)
        .agg(count_distinct("load_id", "pos").alias("loads"))
    )
    load_count = col("loads")
    error = col("intensity_average").cast("int") - col("final.intensity_average")
    index_changed = ~col("intensity_index").eqNullSafe(col("final.intensity_index"))
    return (
        provisional_values.join(final_values, list(SERIES_DAY))
        .groupBy("series_id", "lead_days")
        .agg(
            F.sum(load_count).alias("pairs"),
            (F.sum(load_count * error) / F.sum(load_count)).alias("bias"),
            (F.sum(load_count * F.abs(error)) / F.sum(load_count)).alias("mae"),
            F.sum(load_count * index_changed.cast("int")).alias("index_changes"),
        )
    )


def approx_distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct blocks loaded per day and per trailing 7-day window.

    A single scan builds one HyperLogLog sketch per day. Weekly estimates union the daily sketches.
    """
    daily_sketches = (
        _read_staged_blocks(spark, data_dir)
        .groupBy(to_utc_date("loaded_at").alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64(*BLOCK_KEY), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    is_load_day = col("day") == col("load_day")
    return (
        daily_sketches.withColumn(
            "load_day", explode(sequence("day", date_add("day", 6)))
        )
        .groupBy("load_day")
        .agg(
            F.max(when(is_load_day, col("rows"))).alias("staged_rows"),
            F.max(when(is_load_day, hll_sketch_estimate("sketch"))).alias("blocks_1d"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("blocks_7d"),
        )
        .filter(col("staged_rows").isNotNull())
    )


def _read_staged_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = read_input(spark, data_dir, "staged_blocks")
    return staged.filter(has_bounds()).select(*BLOCKS_SCHEMA, *LOAD_ORDER)
