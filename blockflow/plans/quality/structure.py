"""Validate the constraints that the fact table declares but cannot enforce."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, least, lit, when

from blockflow.functions.times import HOUR, elapsed_whole_seconds
from blockflow.operators.intervals import find_equal_length_overlaps
from blockflow.operators.readings import LONGEST_BLOCK, SHORTEST_BLOCK
from blockflow.schemas import BLOCK_KEY
from blockflow.sources.inputs import read_input

# Intensity index labels, in ascending order.
INDEX_LEVELS = ("very low", "low", "moderate", "high", "very high")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate (series, start) keys in the fact table and within each load.

    `distinct_ends` > 1 means that the merge treats rows with that key as multiple blocks.
    """
    stored, staged = (
        read_input(spark, data_dir, name).withColumn("source", lit(name))
        for name in ("stored_blocks", "staged_blocks")
    )
    key_columns = ["source", "load_id", "series_id", "from_date"]
    is_null_key = col("from_date").isNull()
    return (
        stored.unionByName(staged, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            count("*").alias("row_count"),
            count_distinct("to_date").alias("distinct_ends"),
        )
        .filter(is_null_key | (col("row_count") > 1))
        .withColumn("problem", when(is_null_key, "null_key").otherwise("repeated_key"))
        .select(*key_columns, "problem", "row_count", "distinct_ends")
    )


def block_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each fact table constraint, per series."""
    max_col = col("intensity_max")
    avg_col = col("intensity_average")
    min_col = col("intensity_min")
    index_col = col("intensity_index")
    allowed_lengths = [
        hours * HOUR for hours in range(SHORTEST_BLOCK, LONGEST_BLOCK + 1)
    ]
    violations = {
        "bad_interval": ~(col("to_date") - col("from_date")).isin(allowed_lengths),
        "null_measure": max_col.isNull() | avg_col.isNull() | min_col.isNull(),
        "out_of_order": (min_col > avg_col) | (avg_col > max_col) | (min_col > max_col),
        "negative": least(max_col, avg_col, min_col) < 0,
        "unknown_index": index_col.isNull() | ~index_col.isin(*INDEX_LEVELS),
    }
    return (
        read_input(spark, data_dir, "stored_blocks")
        .groupBy("series_id")
        .agg(
            count("*").alias("blocks"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
            count_if(~reduce(or_, violations.values())).alias("clean"),
        )
    )


def overlapping_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored blocks of equal length that overlap in time, which the merge key cannot catch."""
    blocks = read_input(spark, data_dir, "stored_blocks").select(*BLOCK_KEY)
    pairs = find_equal_length_overlaps(blocks, ["series_id"])
    return pairs.withColumn(
        "overlap_seconds", elapsed_whole_seconds("second_from", "first_to")
    )
