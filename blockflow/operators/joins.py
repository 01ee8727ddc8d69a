"""Tune join inputs where Spark's default plan would not scale."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blockflow.functions.evaluation import evaluate_once


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join shuffles `df`.

    Spark estimates the size of exploded or fetched data from its much smaller input, and might
    otherwise broadcast it.
    """
    return df.hint("merge")


def enable_skew_join(aggregated: DataFrame) -> DataFrame:
    """Allow AQE skew join optimisation when joining an aggregate to a DataFrame with hot keys.

    Spark only splits skewed partitions when it shuffles both sides of a join. An aggregate on the
    join keys is already partitioned by them, so its columns are re-projected to force a shuffle.
    """
    return aggregated.select(
        evaluate_once(**{name: col(name) for name in aggregated.columns})
    )
