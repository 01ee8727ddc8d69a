from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from tokenizers import Tokenizer

import corpus_pipeline
from blockflow.llm.__main__ import main
from blockflow.llm.queries import BYTE_PAIR_TOKENIZER, resolve_tokenizer_path
from tests.comparing import get_file_mtimes
from tests.llm.corpora import DOCUMENTS_SCHEMA, SYLLABLES, collect_by_id, generate_text

SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string, n_chars long, score string, rest string, kept string"
BANNER = generate_text(8, -1)


def run_pipeline_on_rows(spark, data_dir, rows):
    input_df = spark.createDataFrame(
        [(*row, len(row[1] or ""), "s", None, "k") for row in rows], SCHEMA
    )
    input_df.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stages = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage.dtypes == input_df.dtypes for stage in stages[:-1])
    return stages


@pytest.fixture(scope="module")
def clean():
    return [
        (n, generate_text(120, n, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 15)
    ]


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, tmp_path, clean
):
    rejected = [
        (100, None, "north"),
        (101, "12 34", None),
        (102, "見たことのない文字 " * 9, None),
    ]
    boilerplate = [(110, BANNER, "north")]
    boilerplate += [
        (n, f"{BANNER}\n{generate_text(60, n)}", "north") for n in (111, 112)
    ]
    duplicates = [(120, clean[0][1] + " more", "north"), (121, clean[1][1], None)]
    # This is a fake password, used only for testing.
    secret_doc = (
        130,
        f"{generate_text(900, 130)} password: correct-horse-battery",
        "north",
    )
    edge_cases = [clean[2], (None, generate_text(30, 140), "north")]
    stages = run_pipeline_on_rows(
        spark,
        tmp_path,
        [*clean, *rejected, *boilerplate, *duplicates, secret_doc, *edge_cases],
    )

    ids = [
        {row.doc_id for row in stage.collect()} - {row[0] for row in clean}
        for stage in stages
    ]
    assert ids[0] == {110, 111, 112, 120, 121, 130, None}
    assert ids[1] == {111, 112, 120, 121, 130}
    assert ids[2] == ids[3] == ids[4] == {111, 112, 130}
    final_docs = collect_by_id(stages[3])
    assert {doc_id: row.text for doc_id, row in final_docs.items()} == {
        **{doc_id: text for doc_id, text, _ in clean},
        111: generate_text(60, 111),
        112: boilerplate[2][1],
        130: f"{generate_text(900, 130)} [REDACTED]",
    }
    assert all(
        row[3:] == (len(row.text), "s", None, "k") for row in final_docs.values()
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_TOKENIZER))
    pieces = sorted(stages[4].filter("doc_id = 130").collect())
    tokens = np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist()
    assert len(pieces) > 1 and tokenizer.decode(tokens[:-1]) == final_docs[130].text


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [None, 5, 5]),
        ("line_dedup", [1, 2, 3, 4, 5]),
        ("minhash_near_dedup", [1, 2, 3, 5]),
        ("secret_scan", [None, 1, 2, 3, 4, 5, 5]),
        ("packing", [1, 2, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, name, expected):
    texts = {
        None: "no id",
        1: None,
        2: None,
        3: "",
        4: "",
        5: generate_text(150_000, 0),
    }
    rows = [
        (doc_id, texts[doc_id], "north", None, "s", "r", None) for doc_id in [*texts, 5]
    ]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, spark.createDataFrame(rows, SCHEMA), ""
    )
    actual = (result.filter("start = 0") if name == "packing" else result).collect()
    assert Counter(row.doc_id for row in actual) == Counter(expected)
    if name != "packing":
        assert all(
            (row.text, *row[4:]) == (texts[row.doc_id], "s", "r", None)
            for row in actual
        )


def test_empty_corpus_writes_empty_outputs_and_rerun_reuses_them(spark, tmp_path):
    assert [stage.count() for stage in run_pipeline_on_rows(spark, tmp_path, [])] == [
        0
    ] * 5
    mtimes_before = get_file_mtimes(tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rerun_retries_only_the_failed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def stable_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("id > 0")

    def flaky_stage(spark, docs, sf_dir):
        calls.append("second")
        should_succeed = col("id") < calls.count("second")
        return docs.filter(assert_true(should_succeed, "broken on purpose").isNull())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stable_stage), ("second", flaky_stage)]
    )
    spark.range(3).write.parquet(f"{tmp_path}/documents.parquet")
    for _ in range(2):
        with pytest.raises(PySparkException, match="broken on purpose"):
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    for _ in range(2):
        result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        assert sorted(result.collect()) == [(1,), (2,)]
    assert calls == ["first", "second", "second", "second"]


def test_cli_runs_operator(spark, small_data, output, monkeypatch):
    monkeypatch.setattr("blockflow.llm.__main__.build_session", lambda: spark)
    main(
        f"nearest_embeddings --data-dir {small_data} --set k=2 --save {output}".split()
    )
    assert {row.rank for row in spark.read.parquet(output).collect()} == {1, 2}
