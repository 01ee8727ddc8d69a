"""Typed Parquet tables that support append, overwrite and merge.

A merge reads and rewrites only the partitions affected by its batch. They are first written to a
staging directory and retained there, so reopening the table completes an interrupted swap.
Concurrent writers to the same table are not supported.
"""

import json
import logging
import secrets
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    Row,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, struct
from pyspark.sql.types import StructType

from blockflow.folders import Location, claim_output_dir
from blockflow.runtime import cached, default_settings
from blockflow.schemas import Schema, to_ddl, create_empty_df, quoted

log = logging.getLogger(__name__)

PERIOD_SETTING = "spark.blockflow.partitionPeriod"

# A task writing fewer partitions than this keeps one file open per partition and avoids a sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from immutable columns by a SQL expression.

    If `gathered` is true, rows are rebalanced by partition before writing. Tables with a few large
    partitions can disable it to write rows directly, without a shuffle or sort.
    """

    name: str
    sql_type: str
    expression: str
    gathered: bool = True

    def value(self) -> Column:
        """Return the column expression for a row's partition value."""
        return expr(self.expression).cast(self.sql_type).alias(self.name)


def partition_by_day(column: str) -> Partitioning:
    """Return a daily partitioning on a date or timestamp column."""
    return Partitioning("period", "date", f"cast({column} AS date)")


def partition_by_period(spark: SparkSession, column: str) -> Partitioning:
    """Return a partitioning by `day`, `week` (default) or `month`, based on `PERIOD_SETTING`."""
    period = spark.conf.get(PERIOD_SETTING, "week")
    if period == "day":
        return partition_by_day(column)
    if period not in ("week", "month"):
        raise ValueError(f"{PERIOD_SETTING} must be day, week or month, not {period!r}")
    return Partitioning("period", "date", f"trunc(cast({column} AS date), '{period}')")


class Table:
    """A Parquet table with an explicit schema, created on open if it does not exist.

    Writes match columns by name and drop any that are not in the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partitioning: Partitioning | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partitioning = partitioning
        self.sort_by = sort_by
        partition_clause = (
            f" PARTITIONED BY {partitioning.expression}" if partitioning else ""
        )
        self.rows_path = claim_output_dir(
            spark, path, f"PARQUET ({to_ddl(schema)}){partition_clause}"
        )
        self._staged_path = f"{path}/staged"
        self._seeding = Location(spark, f"{path}/_seeding")
        self._swapping = Location(spark, f"{path}/_swapping")
        self._finish_swap()

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the full table, or only `partitions` without listing files in the others."""
        if partitions is None:
            return self._scan() if self.is_empty() else self._scan(self.rows_path)
        partition_values = set(map(str, partitions))
        return self._scan_partitions(lambda value: value in partition_values)

    def read_from(self, start_period: date) -> DataFrame:
        """Read all time partitions on or after `start_period`."""
        return self._scan_partitions(
            lambda value: date.fromisoformat(value) >= start_period
        )

    def read_with_next(self, periods: Sequence[date]) -> DataFrame:
        """Read the given time partitions and the next existing partition after each."""
        existing_periods = sorted(
            map(date.fromisoformat, self._partitions_in(self.rows_path))
        )
        next_indices = {
            bisect_right(existing_periods, period) for period in periods
        } - {len(existing_periods)}
        return self.read(
            [*periods, *(existing_periods[index] for index in next_indices)]
        )

    def periods_between(self, start_date: date, end_date: date) -> list[date]:
        """Return the existing time partitions that may overlap the inclusive date range.

        Only the top-level directory is listed.
        """
        periods = sorted(map(date.fromisoformat, self._partitions_in(self.rows_path)))
        return periods[
            max(bisect_right(periods, start_date) - 1, 0) : bisect_right(
                periods, end_date
            )
        ]

    def is_empty(self) -> bool:
        """Return True if no data has been written. Only the top-level directory is listed."""
        return not Location(self.spark, self.rows_path).has_data()

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values of `rows`: at most one per calendar period."""
        return self._in_order(
            rows.select(self.partitioning.value()).distinct().collect()
        )

    def partitions_during(
        self, write_fn: Callable[[DataFrame], None], rows: DataFrame
    ) -> list[str]:
        """Call `write_fn(rows)` and return the observed partition values, without an extra scan."""
        observation = Observation()
        # collect_set drops nulls, so wrap each value in a struct to preserve them.
        partition_values = collect_set(struct(self.partitioning.value().cast("string")))
        write_fn(rows.observe(observation, partition_values.alias("values")))
        return self._in_order(observation.get["values"])

    def seed(self, rows: DataFrame) -> None:
        """Initialize a new table with `rows`, or retry an interrupted initial load.

        Otherwise, a table that has already been written to is left unchanged.
        """
        if self.is_empty() or self._seeding.read_text():
            self._seeding.write_text("unfinished")
            self.replace(rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files without modifying existing data."""
        self._require_settled()
        # A killed job leaves uncommitted output from its completed tasks. Use a separate attempt
        # ID so this write does not commit those files along with its own.
        attempt_id = secrets.randbelow(2**31)
        with self._writer(rows) as writer:
            writer.option("mapreduce.job.application.attempt.id", attempt_id)
            writer.mode("append").parquet(self.rows_path)
        log.info("appended to %s", self.rows_path)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> list:
        """Append one row per key not already in the table; return the partitions of all `rows`."""
        affected_partitions = self.partitions_of(rows)
        if affected_partitions:
            # Semi-join on the batch's keys first, so a small batch avoids shuffling existing rows.
            keys = list(keys)
            existing_df = self.read(affected_partitions).join(
                rows.select(*keys).distinct(), keys, "left_semi"
            )
            self.append(rows.dropDuplicates(keys).join(existing_df, keys, "left_anti"))
        return affected_partitions

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`, which must not be derived from this table."""
        self._overwrite(rows, self.rows_path, "static")
        if self._seeding.exists():
            self._seeding.write_text("")
        log.info("replaced %s", self.rows_path)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions in `rows`, which must not be derived from this table."""
        if not self.partitioning:
            raise ValueError(f"{self.rows_path} has no partitions")
        self._overwrite(rows, self.rows_path, "dynamic")

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        affected_partitions: Sequence | None = None,
    ) -> Sequence:
        """Rewrite affected partitions as `merge_fn(existing_df, batch_df)`; return their values.

        Pass `affected_partitions`, if already known, to avoid an extra scan of the batch.
        """
        if affected_partitions is None:
            affected_partitions = self.partitions_of(batch_df)
        if affected_partitions:
            self._require_settled()
            self._rewrite(
                merge_fn(self.read(affected_partitions), batch_df),
                list(map(str, affected_partitions)),
            )
            log.info(
                "merged into %d partitions of %s",
                len(affected_partitions),
                self.rows_path,
            )
        return affected_partitions

    def revise(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the existing rows in `old_df` with `new_df`, rewriting only changed partitions.

        Both DataFrames must contain distinct rows with no nulls.
        """
        columns = list(self.schema)
        signed_df = old_df.select(*columns, lit(-1).alias("change")).union(
            new_df.select(*columns, lit(1))
        )

        def apply_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            inserts_df = changes_df.filter("change > 0").drop("change")
            return existing_df.join(changes_df, columns, "left_anti").unionByName(
                inserts_df
            )

        net_changes_df = signed_df.groupBy(*columns).agg(
            F.sum("change").alias("change")
        )
        with cached(net_changes_df.filter("change != 0")) as changes_df:
            self.merge(changes_df, apply_changes)

    def _in_order(self, partitions: Sequence[Row]) -> list:
        if any(value is None for (value,) in partitions):
            raise ValueError(f"rows for {self.rows_path} must not have a null key")
        return sorted(value for (value,) in partitions)

    def _rewrite(self, rows: DataFrame, partitions: Sequence[str]) -> None:
        existing_partitions = self._partitions_in(self.rows_path).intersection(
            partitions
        )
        if not existing_partitions:
            self.replace_partitions(rows)
            return
        self._overwrite(rows, self._staged_path, "static")
        self._swapping.write_text(json.dumps(sorted(existing_partitions)))
        self._finish_swap()

    def _finish_swap(self) -> None:
        if not (pending_json := self._swapping.read_text()):
            return
        partition_col = self.partitioning.name
        reader = self.spark.read.schema(
            to_ddl({**self.schema, partition_col: self.partitioning.sql_type})
        )
        staged_df = reader.parquet(self._staged_path).sortWithinPartitions(
            partition_col, *self.sort_by
        )
        writer = staged_df.write.partitionBy(partition_col).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.rows_path)
        for stale_partition in set(json.loads(pending_json)) - self._partitions_in(
            self._staged_path
        ):
            empty_df = create_empty_df(self.spark, self.schema)
            empty_df.write.mode("overwrite").parquet(
                f"{self.rows_path}/{partition_col}={stale_partition}"
            )
        self._swapping.write_text("")

    def _require_settled(self) -> None:
        if self._seeding.read_text():
            raise ValueError(
                f"{self.rows_path} is half seeded; rerun the job that created it"
            )
        if self._swapping.read_text():
            raise ValueError(
                f"{self.rows_path} is half merged; open it again to finish that"
            )

    def _partitions_in(self, path: str) -> set[str]:
        return {
            name.partition("=")[2] for name in Location(self.spark, path).data_names()
        }

    def _scan(self, *paths: str) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self._declared_columns(
            self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)
        )

    def _scan_partitions(self, predicate: Callable[[str], bool]) -> DataFrame:
        partition_dirs = Location(self.spark, self.rows_path).data_names()
        matching_dirs = [
            name for name in partition_dirs if predicate(name.partition("=")[2])
        ]
        return self._scan(*(f"{self.rows_path}/{name}" for name in matching_dirs))

    def _declared_columns(self, rows: DataFrame) -> DataFrame:
        return rows.select(*map(quoted, self.schema))

    def _overwrite(self, rows: DataFrame, path: str, overwrite_mode: str) -> None:
        with self._writer(rows) as writer:
            writer.option("partitionOverwriteMode", overwrite_mode).mode(
                "overwrite"
            ).parquet(path)

    @contextmanager
    def _writer(self, rows: DataFrame) -> Iterator[DataFrameWriter]:
        typed_df = self._declared_columns(rows).to(
            StructType.fromDDL(to_ddl(self.schema))
        )
        if not self.partitioning:
            yield typed_df.write
            return
        partition_col = self.partitioning.name
        output_df = typed_df.withColumn(partition_col, self.partitioning.value())
        if self.partitioning.gathered:
            # Rebalancing splits large partitions across tasks and coalesces small ones.
            output_df = output_df.hint("rebalance", partition_col)
        if self.partitioning.gathered or self.sort_by:
            yield output_df.sortWithinPartitions(
                partition_col, *self.sort_by
            ).write.partitionBy(partition_col)
        else:
            with default_settings(self.spark, _CONCURRENT_WRITER_SETTINGS):
                yield output_df.write.partitionBy(partition_col)


class DoubleBufferedTable:
    """A table that supports atomic full overwrites.

    It keeps two copies, `even` and `odd`. Each write overwrites the older copy and commits by
    writing the new version number to that copy's `_version` marker.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        copy_dirs = [f"{path}/even", f"{path}/odd"]
        self._copies = [Table(spark, copy_dir, schema) for copy_dir in copy_dirs]
        self._markers = [
            Location(spark, f"{copy_dir}/_version") for copy_dir in copy_dirs
        ]

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(int(marker.read_text() or 0) for marker in self._markers)

    def read(self) -> DataFrame:
        """Read the current version, which stays readable during the next overwrite."""
        return self._copies[self.version() % 2].read()

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with `rows`, unless a version has already been committed."""
        if not self.version():
            self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the current version."""
        next_version = self.version() + 1
        self._copies[next_version % 2].replace(rows)
        self._markers[next_version % 2].write_text(str(next_version))


class BatchLog:
    """A table partitioned by batch label. Writing an existing label overwrites that batch.

    Used for quarantine tables and reports so that replaying a batch does not add duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.schema = schema
        self.rows_path = claim_output_dir(
            spark, path, f"PARQUET ({to_ddl(schema)}) PARTITIONED BY batch"
        )

    def put(self, label: int | str, rows: DataFrame) -> None:
        """Write a batch, overwriting any existing batch with the same label."""
        if not str(label).replace("-", "").isalnum():
            raise ValueError(
                f"a batch label holds only letters, digits and hyphens: {label!r}"
            )
        typed_df = rows.select(*self.schema).to(StructType.fromDDL(to_ddl(self.schema)))
        typed_df.write.mode("overwrite").parquet(f"{self.rows_path}/batch={label}")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        schema = to_ddl({**self.schema, "batch": "string"})
        return self.spark.read.schema(schema).parquet(self.rows_path).drop("batch")


def publish(
    rows: DataFrame, path: str, partitioning: Partitioning | None = None
) -> DataFrame:
    """Overwrite the table at `path` with a job's result, then read it back."""
    table = Table(rows.sparkSession, path, dict(rows.dtypes), partitioning)
    table.replace(rows)
    return table.read()
