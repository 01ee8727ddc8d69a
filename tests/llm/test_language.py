import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, split

from blockflow.llm.language import identify_languages, train_language_model
from blockflow.llm.queries import document_languages
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
)

LABELLED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def model(spark):
    languages = list(SYLLABLES) * 40
    rows = [(n, generate_text(60, n, lang), lang) for n, lang in enumerate(languages)]
    invalid_rows = [
        (None, "no id", "west"),
        (900, None, "west"),
        (901, "42", "west"),
        (902, "x", None),
    ]
    return train_language_model(
        spark.createDataFrame(rows + rows[:5] + invalid_rows, LABELLED_DOCUMENTS_SCHEMA)
    )


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, model):
    cases = [(lang, count) for lang in SYLLABLES for count in (3, 30, 60_000)]
    texts = [generate_text(count, 1_000 + count, lang).upper() for lang, count in cases]
    result_df = identify_languages(documents(spark, texts), model)
    assert model.languages == ("east", "north", "south")
    assert [(row.lang_pred, row.rejected) for row in result_df.collect()] == [
        (lang, False) for lang, _ in cases
    ]
    assert "Exchange" not in get_executed_plan(result_df)


def test_prediction_uses_full_text_not_prefix(spark, model):
    text = generate_text(3_000, 1, "north") + " " + generate_text(12_000, 2, "south")
    assert (
        identify_languages(documents(spark, [text]), model).first().lang_pred == "south"
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_rejected(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "これは見たことのない文字で書かれた文章です " * 20]
    actual = collect_by_id(identify_languages(documents(spark, texts), model))
    for row in actual.values():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert actual[len(texts) - 1].rejected


def test_preserves_duplicate_rows_and_handles_column_collisions(spark, model):
    row = (None, generate_text(20, 5, "east"), "old", "kept")
    df = spark.createDataFrame(
        [row, row], f"{DOCUMENTS_SCHEMA}, score string, `a.b` string"
    )
    first, second = identify_languages(df, model).collect()
    assert first == second
    assert (first["a.b"], first.lang_pred, first.score > 0.9) == ("kept", "east", True)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = spark.createDataFrame([], LABELLED_DOCUMENTS_SCHEMA)
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).count() == 0
    assert (
        identify_languages(documents(spark, ["words"]), empty_model).first().lang_pred
        == "und"
    )


def test_mixed_language_examples_do_not_inflate_rejection_threshold(spark):
    languages = list(SYLLABLES) * 100
    rows = [
        (
            n,
            f"{generate_text(40, n, lang)} {generate_text(n % 7 * 8, -n, languages[n - 1])}",
            lang,
        )
        for n, lang in enumerate(languages)
    ]
    mixed_df = spark.createDataFrame(rows, LABELLED_DOCUMENTS_SCHEMA)
    assert train_language_model(mixed_df, steps=500).threshold < 0.55
    assert train_language_model(mixed_df, steps=500, max_rejected=1).threshold > 0.8


def test_trains_on_single_example(spark):
    df = spark.createDataFrame([(1, "only text", "north")], LABELLED_DOCUMENTS_SCHEMA)
    row = identify_languages(df, train_language_model(df, steps=10)).first()
    assert (row.lang_pred, row.rejected) == ("north", False)


def test_identifies_held_out_documents(spark, medium_data):
    labelled_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    rows = (
        document_languages(spark, medium_data)
        .join(labelled_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) / len(rows) > 0.98
    assert sum(row.rejected for row in rows) / len(rows) < 0.01


def test_single_word_scores_are_calibrated(spark, medium_data):
    corpus_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    model = train_language_model(
        corpus_df.filter("doc_id % 2 = 0"), target_precision=0.995
    )
    single_words_df = corpus_df.filter("doc_id % 2 = 1").withColumn(
        "text", explode(F.slice(split("text", " "), -8, 8))
    )
    predictions = (
        identify_languages(single_words_df, model)
        .filter("lang_pred != 'und'")
        .toPandas()
    )
    correct = predictions.lang_pred == predictions.lang
    assert abs(predictions.score.mean() - correct.mean()) < 0.06
    assert (
        correct[~predictions.rejected].mean()
        > correct[predictions.rejected].mean() + 0.2
    )
