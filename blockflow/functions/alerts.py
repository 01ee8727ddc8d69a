"""The alert rule and the templates for messages that jobs write to an outbox."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from blockflow.functions.times import format_minute_timestamp

# Recipients and their email filters depend on the exact wording of these templates.
ALERT_SUBJECT = "ALERT! Carbon intensity above normal values! (%s)"
ALL_CLEAR_SUBJECT = "Carbon intensity between normal values (%s)"
MESSAGE_BODY = "Maximum intensity: %s\nIndex: %s"
MISSING_INDEX = "None"
NOTICE_SUBJECT = "Airflow reporte %s %s"
NOTICE_BODY = "Tarea %s ejecutada exitosamente"

MESSAGE = {"is_alert": "boolean", "subject": "string", "body": "string"}


@dataclass(frozen=True)
class AlertRule:
    """Alerts when a block's maximum exceeds `limit` or its index exactly matches a level."""

    limit: int = 220
    levels: Sequence[str] = ("high",)

    def by_max(self) -> Column:
        """Return whether `intensity_max` exceeds the limit, or null if it is null."""
        return col("intensity_max") > self.limit

    def by_index(self) -> Column:
        """Return whether `intensity_index` is one of the alert levels. Never null."""
        return coalesce(col("intensity_index").isin(list(self.levels)), lit(False))

    def alerts(self) -> Column:
        """Return whether the block triggers an alert. A null maximum yields null, not false."""
        return when(col("intensity_max").isNotNull(), self.by_max() | self.by_index())

    def verdict(self) -> Column:
        """Classify the block as `max_and_index`, `max`, `index`, `normal` or `undecided`."""
        return (
            when(col("intensity_max").isNull(), "undecided")
            .when(self.by_max() & self.by_index(), "max_and_index")
            .when(self.by_max(), "max")
            .when(self.by_index(), "index")
            .otherwise("normal")
        )

    def message(self) -> list[Column]:
        """Build the `is_alert`, `subject` and `body` columns, all null if the maximum is null."""
        is_alert = self.alerts()
        start = format_minute_timestamp("from_date")
        subject = when(is_alert, format_string(ALERT_SUBJECT, start)).when(
            ~is_alert, format_string(ALL_CLEAR_SUBJECT, start)
        )
        index = coalesce("intensity_index", lit(MISSING_INDEX))
        body = when(
            is_alert.isNotNull(), format_string(MESSAGE_BODY, "intensity_max", index)
        )
        return [
            is_alert.alias("is_alert"),
            subject.alias("subject"),
            body.alias("body"),
        ]


DEFAULT_ALERT_RULE = AlertRule()


def build_completion_notice() -> list[Column]:
    """Build the `subject` and `body` columns of a task completion notification."""
    run_date = col("run_date").cast("string")
    return [
        format_string(NOTICE_SUBJECT, "workflow", run_date).alias("subject"),
        format_string(NOTICE_BODY, "task_key").alias("body"),
    ]
