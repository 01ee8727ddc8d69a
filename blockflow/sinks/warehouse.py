"""Store fact and dimension tables in a SQL warehouse over JDBC.

Executors write to a staging table in parallel, then the target is loaded in one transaction.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Self

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blockflow.operators.merge import get_latest_rows
from blockflow.runtime import cached, checkpoint_to_shared_dir
from blockflow.schemas import BLOCK_KEY, BLOCKS_SCHEMA, MEASURES, Schema
from blockflow.sources.feeds import MAX_INDEX_LENGTH

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.blockflow.warehouse."

_DATABASE_TYPES = {
    "bigint": "BIGINT",
    "smallint": "SMALLINT",
    "timestamp_ntz": "TIMESTAMP",
}

_MAX_STAGE_ATTEMPTS = 3

# Derby reports a dropped database as an error with this SQL state.
_SQLSTATE_DATABASE_DROPPED = "08006"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, its key, and the columns that a merge updates on a match.

    Parallel reads are range-partitioned on the key column `split_by`. String columns are
    unbounded unless listed in `text_lengths`.
    """

    schema: Schema
    key: Sequence[str]
    updated: Sequence[str]
    split_by: str
    text_lengths: Mapping[str, int] = field(default_factory=dict)


BLOCK_LAYOUT = TableLayout(
    BLOCKS_SCHEMA,
    BLOCK_KEY,
    MEASURES,
    "from_date",
    {"intensity_index": MAX_INDEX_LENGTH},
)


@dataclass(frozen=True)
class WarehouseConfig:
    """Connection and table settings. `properties` holds JDBC properties, such as credentials.

    A new target table gets a primary key if `enforce_key` is set, otherwise a non-unique index.
    """

    url: str
    schema: str = "grid"
    table: str = "blocks"
    stage: str = "blocks_stage"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_insert: int = 1000
    enforce_key: bool = True

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self | None:
        """Build a config from the session settings, or return None if no URL is set.

        Reads `url`, `schema`, `table`, `stage` and `enforceKey` under `SETTINGS_PREFIX`. Any other
        key with that prefix is passed through as a JDBC property.
        """
        if not spark.conf.get(f"{SETTINGS_PREFIX}url", None):
            return None
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        field_names = settings.keys() & {"url", "schema", "table", "stage"}
        return cls(
            **{name: settings.pop(name) for name in field_names},
            enforce_key=settings.pop("enforceKey", "true").lower() != "false",
            properties=settings,
        )


class Warehouse:
    """A target table and its staging table, both created if they do not exist.

    A failed write leaves the target table unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: WarehouseConfig,
        layout: TableLayout = BLOCK_LAYOUT,
    ):
        self.spark = spark
        self.address = config
        self.layout = layout
        self.target = (
            f"{_quote_identifier(config.schema)}.{_quote_identifier(config.table)}"
        )
        self.stage = (
            f"{_quote_identifier(config.schema)}.{_quote_identifier(config.stage)}"
        )
        self._create_tables()

    def seed(self, blocks_df: DataFrame) -> None:
        """Do nothing, since the warehouse already stores its own block history."""

    def is_empty(self) -> bool:
        """Return whether the target table has no rows."""
        return self._count(self.target) == 0

    def append(self, df: DataFrame) -> None:
        """Append rows by column name, staging them so task retries cannot add duplicates."""
        self.restage(df)
        columns = _quote_identifiers(self.layout.schema)
        self._execute(
            f"INSERT INTO {self.target} ({columns}) SELECT {columns} FROM {self.stage}"
        )

    def backfill(self, df: DataFrame, order: Sequence[str]) -> None:
        """Append records whose keys are not yet in the target table, including duplicates.

        If the key is enforced, upsert the latest record per key by `order` instead.
        """
        keys = list(self.layout.key)
        if self.address.enforce_key:
            self.load(
                get_latest_rows(df.select(*self.layout.schema, *order), keys, order)
            )
        else:
            self.append(
                df.join(self.read().select(*keys).distinct(), keys, "left_anti")
            )

    def restage(self, batch_df: DataFrame) -> None:
        """Overwrite the staging table with a batch.

        A task that fails just after committing inserts its rows again on retry, so the staged row
        count is verified.
        """
        with cached(batch_df.select(*self.layout.schema)) as df:
            expected_count = df.count()
            for _ in range(_MAX_STAGE_ATTEMPTS):
                self._execute(f"TRUNCATE TABLE {self.stage}")
                for subset_df in _split_by_null_strings(
                    df, list(self.layout.text_lengths)
                ):
                    self._insert(subset_df)
                if self._count(self.stage) == expected_count:
                    return
        raise RuntimeError(
            f"{self.stage} does not hold the {expected_count} rows that were written"
        )

    def merge_stage(self) -> None:
        """Upsert the staged rows into the target table. Staged keys must be unique."""
        keys, update_columns, columns = (
            list(map(_quote_identifier, names))
            for names in (self.layout.key, self.layout.updated, self.layout.schema)
        )
        self._execute(
            f"MERGE INTO {self.target} USING {self.stage} s "
            f"ON {' AND '.join(f'{self.target}.{name} = s.{name}' for name in keys)} "
            f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{name} = s.{name}' for name in update_columns)} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) "
            f"VALUES ({', '.join(f's.{name}' for name in columns)})"
        )
        log.info("merged %s into %s", self.stage, self.target)

    def load(self, batch_df: DataFrame) -> None:
        """Stage a batch with unique keys and upsert it into the target table."""
        self.restage(batch_df)
        self.merge_stage()

    def merge(
        self, batch_df: DataFrame, affected_partitions: Sequence | None = None
    ) -> None:
        """Upsert via `load`. Ignores `affected_partitions`, as the database uses its own index."""
        self.load(batch_df)

    def read(self) -> DataFrame:
        """Read the target table in parallel, one range partition per connection."""
        return self._read(self.target)

    def read_stage(self) -> DataFrame:
        """Read the staging table in parallel, one range partition per connection."""
        return self._read(self.stage)

    def _read(self, table: str) -> DataFrame:
        properties = {
            **self.address.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        df = self.spark.read.jdbc(
            self.address.url,
            table,
            predicates=self._ranges(table),
            properties=properties,
        )
        return df.select(
            *(col(name).cast(dtype) for name, dtype in self.layout.schema.items())
        )

    def _create_tables(self) -> None:
        config = self.address
        keys = _quote_identifiers(self.layout.key)
        column_defs = ", ".join(map(self._column_definition, self.layout.schema))
        with self._transaction() as statement:
            metadata = statement.getConnection().getMetaData()
            if config.schema not in _fetch_strings(
                metadata.getSchemas(), "TABLE_SCHEM"
            ):
                statement.execute(f"CREATE SCHEMA {_quote_identifier(config.schema)}")
            tables = _fetch_strings(
                metadata.getTables(None, config.schema, None, None), "TABLE_NAME"
            )
            if config.stage not in tables:
                statement.execute(f"CREATE TABLE {self.stage} ({column_defs})")
            if config.table in tables:
                return
            if config.enforce_key:
                statement.execute(
                    f"CREATE TABLE {self.target} ({column_defs}, PRIMARY KEY ({keys}))"
                )
            else:
                index_name = _quote_identifier(f"{config.table}_key")
                statement.execute(f"CREATE TABLE {self.target} ({column_defs})")
                statement.execute(
                    f"CREATE INDEX {index_name} ON {self.target} ({keys})"
                )

    def _column_definition(self, name: str) -> str:
        layout = self.layout
        if name in layout.text_lengths:
            # Some databases measure VARCHAR length in bytes, so allow four bytes per character.
            sql_type = f"VARCHAR({4 * layout.text_lengths[name]})"
        elif layout.schema[name] == "string":
            sql_type = _get_unbounded_text_type(self.spark, self.address.url)
        else:
            sql_type = _DATABASE_TYPES[layout.schema[name]]
        return f"{_quote_identifier(name)} {sql_type}{' NOT NULL' if name in layout.key else ''}"

    def _insert(self, df: DataFrame) -> None:
        config = self.address
        writer = df.write.options(
            numPartitions=config.connections, batchsize=config.rows_per_insert
        )
        writer.jdbc(
            config.url, self.stage, mode="append", properties=dict(config.properties)
        )

    def _ranges(self, table: str) -> list[str]:
        """Build range predicates that together cover every row exactly once."""
        column = _quote_identifier(self.layout.split_by)
        num_partitions = self.address.connections
        min_value, max_value = (
            self._single_value(f"{agg}({column}) FROM {table}")
            for agg in ("MIN", "MAX")
        )
        if min_value == max_value or num_partitions == 1:
            return ["1 = 1"]
        is_timestamp = self.layout.schema[self.layout.split_by] == "timestamp_ntz"
        start, end = map(
            datetime.fromisoformat if is_timestamp else int, (min_value, max_value)
        )
        values = [
            start + (end - start) * i // num_partitions
            for i in range(1, num_partitions)
        ]
        bounds = [
            f"CAST('{value}' AS TIMESTAMP)" if is_timestamp else value
            for value in values
        ]
        inner_ranges = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        return [f"{column} < {bounds[0]}", *inner_ranges, f"{column} >= {bounds[-1]}"]

    def _count(self, table: str) -> int:
        return int(self._single_value(f"COUNT(*) FROM {table}"))

    def _single_value(self, select_body: str) -> str | None:
        with self._transaction() as statement:
            return _fetch_strings(statement.executeQuery(f"SELECT {select_body}"), 1)[0]

    def _execute(self, sql: str) -> None:
        with self._transaction() as statement:
            statement.execute(sql)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        connection = _connect(self.spark, self.address.url, self.address.properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def run_in_warehouse(
    spark: SparkSession,
    config: WarehouseConfig | None,
    func: Callable[[WarehouseConfig], DataFrame],
) -> DataFrame:
    """Run `func` with `config`, falling back to the session config, then a temporary database."""
    if config := config or WarehouseConfig.from_session(spark):
        return func(config)
    with embedded_database(spark) as url:
        return checkpoint_to_shared_dir(func(WarehouseConfig(url)))


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of a new in-memory Derby database, and drop the database on exit.

    The database runs in the driver JVM, so it is only suitable for trial runs in local mode.
    """
    if not spark._jsc.isLocal():
        raise ValueError("executors cannot reach an embedded database; give a JDBC URL")
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:blockflow{uuid.uuid4().hex}"
    _connect(spark, url, {"create": "true"}).close()
    try:
        yield url
    finally:
        try:
            _connect(spark, url, {"drop": "true"})
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _SQLSTATE_DATABASE_DROPPED:
                raise


def _split_by_null_strings(df: DataFrame, columns: Sequence[str]) -> list[DataFrame]:
    """Split rows by which of `columns` are null, dropping the null columns from each subset.

    For some databases Spark binds a null string as a CLOB, which a VARCHAR column rejects.
    """
    subsets = [df]
    for name in columns:
        null_subsets = [
            subset.filter(col(name).isNull()).drop(name) for subset in subsets
        ]
        subsets = [
            subset.filter(col(name).isNotNull()) for subset in subsets
        ] + null_subsets
    return subsets


def _get_unbounded_text_type(spark: SparkSession, url: str) -> str:
    sql = spark._jvm.org.apache.spark.sql
    dialect_type = sql.jdbc.JdbcDialects.get(url).getJDBCType(
        sql.types.DataTypes.StringType
    )
    return (
        dialect_type.get().databaseTypeDefinition()
        if dialect_type.isDefined()
        else "TEXT"
    )


def _connect(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    java = spark._jvm.java
    java_properties = java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return java.sql.DriverManager.getConnection(url, java_properties)


def _fetch_strings(result_set: JavaObject, column: int | str) -> list[str | None]:
    values = []
    while result_set.next():
        values.append(result_set.getString(column))
    return values


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(_quote_identifier, names))


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
