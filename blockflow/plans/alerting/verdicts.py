"""Apply the alert rule to stored blocks and current readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blockflow.functions.alerts import DEFAULT_ALERT_RULE, AlertRule
from blockflow.operators.bands import with_band_label
from blockflow.operators.readings import current_readings, compute_daily_statistics
from blockflow.schemas import BLOCK_KEY, MEASURES, SERIES_DAY
from blockflow.sources.inputs import read_input


def daily_band_alerts(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Compute each series' daily statistics, index level and alert flag from corrected readings."""
    daily_stats = compute_daily_statistics(
        current_readings(read_input(spark, data_dir, "grid_readings"))
    )
    bands = read_input(spark, data_dir, "band_limits")
    labelled = with_band_label(daily_stats, bands, "block_day", "intensity_index")
    return labelled.select(*SERIES_DAY, *MEASURES, rule.alerts().alias("is_alert"))


def threshold_alert(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Apply the alert rule to every stored block and report which condition triggered it."""
    return read_input(spark, data_dir, "stored_blocks").select(
        *BLOCK_KEY, "intensity_max", "intensity_index", rule.verdict().alias("verdict")
    )


def alert_messages(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Build the alert or all-clear message for every stored block with a non-null maximum."""
    blocks = read_input(spark, data_dir, "stored_blocks")
    return blocks.filter(col("intensity_max").isNotNull()).select(
        *BLOCK_KEY, *rule.message()
    )
