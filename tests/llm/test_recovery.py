import pytest
from pyspark.sql.classic.dataframe import DataFrame

from blockflow.llm import queries

QUERIES = [
    queries.document_languages,
    queries.repeated_lines,
    queries.nearest_embeddings,
    queries.similar_embeddings,
    queries.piece_encodings,
    queries.repeated_passages,
    queries.quality_scores,
    queries.secret_findings,
    queries.packed_sequences,
    queries.near_duplicate_documents,
]


def simulate_executor_loss(spark):
    """Make Spark forget all shuffle output and cached blocks, as it does for a lost executor."""
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for number in spark.sparkContext._jsc.getPersistentRDDs():
        environment.blockManager().master().removeRdd(number, True)


def collect_normalized(result):
    return sorted(
        [round(value, 6) if isinstance(value, float) else value for value in row]
        for row in result.collect()
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_survive_lost_executors_and_other_partitioning(
    spark, small_data, settings, monkeypatch, query
):
    expected = collect_normalized(query(spark, small_data))
    checkpoint = DataFrame.checkpoint

    def checkpoint_and_lose(rows):
        stored = checkpoint(rows)
        simulate_executor_loss(spark)
        return stored

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_and_lose)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = query(spark, small_data)
    assert collect_normalized(result) == expected
    simulate_executor_loss(spark)
    assert collect_normalized(result) == expected
