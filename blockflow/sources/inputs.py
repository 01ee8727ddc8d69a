"""Read the input tables, each a Parquet file or directory, with their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blockflow.folders import Location
from blockflow.schemas import BLOCKS_SCHEMA, INPUT_SCHEMAS, to_ddl, create_empty_df

INPUT_SETTING_PREFIX = "spark.blockflow.input."


def read_input(
    spark: SparkSession, data_dir: str, name: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Read `{data_dir}/{name}.parquet`, unless the session settings override the path.

    Pass a unique key as `spread_by` before expensive transformations. A table with fewer
    partitions than cores is then hash-partitioned on that key to use all cores; larger tables are
    never shuffled.
    """
    schema = INPUT_SCHEMAS[name]
    df = (
        spark.read.schema(to_ddl(schema))
        .parquet(_path(spark, data_dir, name))
        .select(*schema)
    )
    parallelism = spark.sparkContext.defaultParallelism
    if spread_by and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, *spread_by)
    return df


def stream_input(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table `name` from `input_dir` and its subdirectories."""
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name])).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Stream an input table's files in micro-batches of about `batch_bytes`."""
    parent, _, basename = _path(spark, data_dir, name).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name]))
    reader = reader.options(recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes)
    # File streams need a directory or a glob. Braces make the path a glob, so a single file works.
    return reader.parquet(f"{parent or '.'}/{{{basename}}}")


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an optional input table exists."""
    return Location(spark, _path(spark, data_dir, name)).exists()


def read_responses(
    spark: SparkSession, data_dir: str, job: str | None = None
) -> DataFrame:
    """Read the raw statistics responses for parsing, optionally filtered by `job`."""
    responses_df = read_input(
        spark, data_dir, "stats_responses", spread_by=["request_id"]
    )
    return responses_df.filter(col("job") == job) if job else responses_df


def read_seed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the blocks that seed a new fact table. The result is empty if the input is missing."""
    if not has_input(spark, data_dir, "stored_blocks"):
        return create_empty_df(spark, BLOCKS_SCHEMA)
    return read_input(spark, data_dir, "stored_blocks")


def _path(spark: SparkSession, data_dir: str, name: str) -> str:
    return spark.conf.get(INPUT_SETTING_PREFIX + name, f"{data_dir}/{name}.parquet")
