import itertools

import numpy as np
import pytest
from pyspark.sql.functions import expr

from blockflow.llm.factorization import FactorizationMachine, SparseRows
from blockflow.llm.quality import score_quality, train_quality_model
from blockflow.llm.queries import quality_scores
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)) / 2)
    features = np.array([1, 4, 5, 8])
    values = rng.normal(size=4)
    logit = 0.3 + model.weights[features] @ values
    for a, b in itertools.combinations(range(4), 2):
        logit += (
            model.factors[features[a]]
            @ model.factors[features[b]]
            * values[a]
            * values[b]
        )
    actual = model.probabilities(SparseRows(features, values, np.array([0, 0, 4])))
    assert actual == pytest.approx(1 / (1 + np.exp([-0.3, -logit])))


def test_learns_word_metadata_interaction(spark):
    cases = list(itertools.product(["alpha", "omega"], ["forum", None])) * 30
    rows = [
        (n, word, site, int((word == "alpha") == bool(site)))
        for n, (word, site) in enumerate(cases)
    ]
    df = spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, site string, quality int")
    scored_df = score_quality(df, train_quality_model(df, df, metadata_cols=["site"]))
    assert scored_df.filter("predicted != quality").count() == 0
    assert "Exchange" not in get_executed_plan(scored_df)


def test_edge_case_scores_are_independent_of_row_order(spark):
    texts = [
        generate_text(40, n) if n % 2 else "BUY!! " * (n + 5) for n in range(60)
    ] + EDGE_CASE_TEXTS
    labels = [(n, n % 2) for n in range(len(texts))] + [
        (1, 1),
        (2, 1),
        (3, None),
        (None, 0),
        (5, 7),
    ]
    model = train_quality_model(
        documents(spark, texts),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_values=1_500,
    )
    rows = [
        (None, text, "old", "old")
        for text in [generate_text(50, 99), "BUY!! " * 9, *EDGE_CASE_TEXTS]
    ]
    df = spark.createDataFrame(
        rows + rows[::-1], f"{DOCUMENTS_SCHEMA}, score string, predicted string"
    )
    actual = score_quality(df, model).collect()
    scores = [row.score for row in actual]
    assert scores == pytest.approx(scores[::-1], abs=1e-6)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert [row.predicted for row in actual[:2]] == [1, 0]


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, ["text"]), model).first().score == 0.5
    assert score_quality(documents(spark, []), model).collect() == []


def test_predicts_held_out_labels(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    rows = (
        quality_scores(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    flipped = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df = spark.read.parquet(f"{small_data}/labels.parquet")
    labels_df.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    expected_df, actual_df = (
        quality_scores(spark, data_dir) for data_dir in (small_data, str(tmp_path))
    )
    assert expected_df.collect() == actual_df.collect()
