"""Preview and deduplicate the fact table, and optimize its file layout for reads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from blockflow.operators.merge import get_latest_rows
from blockflow.runtime import cached, resolve_output_dir
from blockflow.schemas import BLOCK_KEY, BLOCKS_SCHEMA, LISTING_ORDER
from blockflow.sinks.tables import Table, partition_by_period, publish
from blockflow.sources.inputs import read_input


def head_rows(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the first `count` stored blocks of each series.

    Spark applies the limit in each task before the shuffle, so long series add no shuffle cost.
    """
    row_number = F.row_number().over(
        Window.partitionBy("series_id").orderBy(*LISTING_ORDER)
    )
    return (
        read_input(spark, data_dir, "stored_blocks")
        .withColumn("place", row_number)
        .filter(col("place") <= count)
        .select((col("place") - 1).alias("row_index"), *BLOCKS_SCHEMA)
    )


def sorted_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the fact table sorted by interval end, so time range queries scan few files.

    Returns the written rows, each with its `file_name` and its `row_no` in that file.
    """
    table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/sorted_facts", BLOCKS_SCHEMA
    )
    # `to_date` has low cardinality. The extra partition keys let one value span multiple files.
    table.replace(
        read_input(spark, data_dir, "stored_blocks")
        .withColumn("origin", spark_partition_id())
        .repartitionByRange("to_date", "series_id", "origin")
        .sortWithinPartitions("to_date", "series_id")
    )
    return table.read().select(
        *BLOCKS_SCHEMA,
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.row_index").alias("row_no"),
    )


def fact_table_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the fact table after blind appends, leaving one row per key.

    Keeps the most frequent version of each key, breaking ties by greatest value. All versions of
    keys with conflicts are written to `conflicting_versions`. Returns the deduplicated table with
    `copies` and `versions` counts.
    """
    output_path = resolve_output_dir(spark, output_dir)
    stored = read_input(spark, data_dir, "stored_blocks")
    with cached(
        stored.groupBy(*BLOCKS_SCHEMA).agg(F.count("*").alias("occurrences"))
    ) as versions:
        deduplicated = get_latest_rows(
            versions,
            BLOCK_KEY,
            ["occurrences"],
            copies=F.sum("occurrences"),
            versions=F.count("*"),
        )
        repaired = publish(
            deduplicated.drop("occurrences"),
            f"{output_path}/repaired_facts",
            partition_by_period(spark, "from_date"),
        )
        conflicts = versions.join(
            repaired.filter("versions > 1"), list(BLOCK_KEY), "left_semi"
        )
        publish(conflicts, f"{output_path}/conflicting_versions")
    return repaired
