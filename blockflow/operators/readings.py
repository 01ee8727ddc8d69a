"""Aggregate raw readings into block statistics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
)

from blockflow.functions.times import (
    DAY,
    to_utc_date,
    epoch_hour,
    hour_start,
    utc_timestamp_literal,
)
from blockflow.operators.joins import prevent_broadcast
from blockflow.operators.merge import get_latest_rows
from blockflow.schemas import RECEIPT_ORDER

# The range of block lengths, in hours, supported by the statistics service.
SHORTEST_BLOCK, LONGEST_BLOCK = 1, 24

# Upper bound for any grid, in g/kWh. Higher values are errors and must be excluded from training.
MAX_PLAUSIBLE_INTENSITY = 1000

READING_KEY = ("series_id", "ts")

STATISTICS_SCHEMA = {
    "readings": "bigint",
    "intensity_max": "smallint",
    "intensity_average": "smallint",
    "intensity_min": "smallint",
}


def drop_incomplete_readings(readings: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp or intensity."""
    return readings.filter(col("ts").isNotNull() & col("intensity").isNotNull())


def filter_by_date_range(
    readings: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter to an inclusive date range (empty if a bound is None). Literals enable file skipping."""
    if not (first_day and last_day):
        return readings.limit(0)
    ts = col("ts")
    return readings.filter(
        (ts >= utc_timestamp_literal(first_day))
        & (ts < utc_timestamp_literal(last_day) + lit(DAY))
    )


def get_latest_versions(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the last version received per series and timestamp. A null intensity is a tombstone."""
    timestamped = readings.filter(col("ts").isNotNull())
    projected = timestamped.select(
        *READING_KEY, *RECEIPT_ORDER, "intensity", *extra_cols
    )
    return get_latest_rows(projected, READING_KEY, RECEIPT_ORDER)


def current_readings(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the current readings after deduplicating and applying corrections and tombstones."""
    return drop_incomplete_readings(get_latest_versions(readings, *extra_cols))


def round_half_up(mean: Column) -> Column:
    """Round a mean half up to the `smallint` stored in the fact table."""
    return floor(mean + 0.5).cast("smallint")


def statistics_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute `STATISTICS_SCHEMA` columns from readings."""
    return [
        count("intensity").alias("readings"),
        F.max("intensity").alias("intensity_max"),
        round_half_up(avg("intensity")).alias("intensity_average"),
        F.min("intensity").alias("intensity_min"),
    ]


def compute_daily_statistics(readings: DataFrame) -> DataFrame:
    """Compute the `STATISTICS_SCHEMA` columns per series and `block_day`."""
    return readings.groupBy("series_id", to_utc_date("ts").alias("block_day")).agg(
        *statistics_aggregates()
    )


def compute_hourly_totals(readings: DataFrame) -> DataFrame:
    """Compute the count, sum, max and min of intensity per series and epoch `hour`.

    Blocks consist of whole hours, so they can be rolled up from these without rescanning readings.
    """
    return readings.groupBy("series_id", epoch_hour("ts").alias("hour")).agg(
        count("intensity").alias("readings"),
        F.sum("intensity").alias("total"),
        F.max("intensity").alias("intensity_max"),
        F.min("intensity").alias("intensity_min"),
    )


def compute_block_statistics(
    readings: DataFrame, block_hours: Sequence[int]
) -> DataFrame:
    """Compute the `STATISTICS_SCHEMA` columns per series and block, for several lengths in one pass.

    Blocks are half-open intervals aligned to the Unix epoch. Blocks with no readings are omitted.
    """
    if not block_hours or not all(
        SHORTEST_BLOCK <= n <= LONGEST_BLOCK for n in block_hours
    ):
        raise ValueError(
            f"blocks last {SHORTEST_BLOCK} to {LONGEST_BLOCK} hours: {block_hours}"
        )
    first_hour = col("hour") - pmod("hour", "block_hours")
    return (
        drop_incomplete_readings(readings)
        .withColumn("hour", epoch_hour("ts"))
        .withColumn("block_hours", explode(lit(sorted(set(block_hours)))))
        .groupBy("series_id", "block_hours", first_hour.alias("first_hour"))
        .agg(*statistics_aggregates())
        .select(
            "series_id",
            "block_hours",
            hour_start("first_hour").alias("from_date"),
            hour_start(col("first_hour") + col("block_hours")).alias("to_date"),
            *STATISTICS_SCHEMA,
        )
    )


def compute_range_statistics(ranges: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute block statistics per date range (`series_id`, `first_day`, `last_day`, `block_hours`).

    Blocks are aligned to the range's start, and the last is truncated at its end. Ranges are
    deduplicated and joined to hourly totals on series and day, which avoids pairing every request
    with every reading of a high-volume series.
    """
    range_keys = ["series_id", "first_day", "last_day", "block_hours"]
    range_start = unix_date("first_day").cast("bigint") * 24
    range_end = (unix_date("last_day").cast("bigint") + 1) * 24
    days = sequence(unix_date("first_day"), unix_date("last_day"))
    readings_in_range = filter_by_date_range(
        readings, *ranges.agg(F.min("first_day"), F.max("last_day")).first()
    )
    hourly_totals = compute_hourly_totals(
        drop_incomplete_readings(readings_in_range)
    ).withColumn("day", floor(col("hour") / 24))
    first_hour = col("hour") - (col("hour") - range_start) % col("block_hours")
    end_hour = least(col("first_hour") + col("block_hours"), range_end)
    blocks = (
        prevent_broadcast(
            ranges.select(*range_keys).distinct().withColumn("day", explode(days))
        )
        .join(hourly_totals, ["series_id", "day"])
        .groupBy(*range_keys, first_hour.alias("first_hour"))
        .agg(*_rollup_aggregates())
        .withColumns(
            {"from_date": hour_start("first_hour"), "to_date": hour_start(end_hour)}
        )
    )
    return ranges.join(blocks, range_keys).drop("first_hour")


def _rollup_aggregates() -> list[Column]:
    """Return the expressions that roll up `compute_hourly_totals` into `STATISTICS_SCHEMA` columns."""
    return [
        F.sum("readings").alias("readings"),
        F.max("intensity_max").alias("intensity_max"),
        round_half_up(F.sum("total") / F.sum("readings")).alias("intensity_average"),
        F.min("intensity_min").alias("intensity_min"),
    ]
