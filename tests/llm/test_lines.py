import random
from collections import defaultdict

import numpy as np
import pytest

from blockflow.llm.line_index import LineIndex
from blockflow.llm.lines import hash_document_lines, remove_repeated_lines
from blockflow.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)

BANNER = "Subscribe to our newsletter"


def brute_force_deduplicate_lines(texts):
    def normalize(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    doc_lines = [(text or "").split("\n") for text in texts]
    for doc_id, lines in enumerate(doc_lines):
        for line in lines:
            if len(normalize(line)) >= 20:
                docs_by_line[normalize(line)].add(doc_id)
    for doc_id, lines in enumerate(doc_lines):
        kept_lines = [
            x
            for x in lines
            if len(docs_by_line[normalize(x)]) < 3
            or max(docs_by_line[normalize(x)]) == doc_id
        ]
        yield "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("count", [1, 2, 65, 50_000])
def test_hash_is_perfect_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 2), dtype=np.uint64
    )
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    slots = PerfectHash(perfect_hash.bits, perfect_hash.level_sizes).slots(keys)
    assert sorted(slots) == list(range(count))
    assert 8 * len(perfect_hash.bits) < 3.5 * count + 400


@pytest.mark.parametrize("limit", [1_000_000, 20])
def test_line_deduplication_matches_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr("blockflow.llm.frames.MAX_BROADCAST_VALUES", limit)
    rng = random.Random(0)
    pool = [generate_text(rng.randint(1, 6), seed) for seed in range(150)]
    pool += [
        BANNER,
        f" \t{BANNER.upper()}\r",
        f" {BANNER}",
        "é" * 19,
        "é" * 20,
        "É" * 20,
    ] * 4
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 8))) for _ in range(90)]
    texts += [
        *EDGE_CASE_TEXTS * 3,
        "\n".join([BANNER] * 500),
        "\n".join([generate_text(9, -1)] * 5),
    ]
    actual = collect_by_id(
        remove_repeated_lines(documents(spark, texts), lines_per_task=limit)
    )
    assert [tuple(actual[n][2:]) for n in range(len(texts))] == list(
        brute_force_deduplicate_lines(texts)
    )


def test_handles_edge_case_ids_column_collisions_and_empty_input(spark):
    schema = f"{DOCUMENTS_SCHEMA}, n_lines string, id string, shard string"
    rows = [(doc_id, BANNER, "a", "b", None) for doc_id in (None, -5, -5, -5, 2**62)]
    result_df = remove_repeated_lines(spark.createDataFrame(rows, schema))
    assert sorted(
        result_df.select("doc_id", "n_lines", "n_dropped", "id").collect()
    ) == [
        (-5, 1, 0, "b"),
        (2**62, 1, 0, "b"),
    ]
    assert remove_repeated_lines(spark.createDataFrame([], schema)).collect() == []


def test_index_is_compact_and_rejects_unseen_lines(spark):
    def make_hashed_lines(start, end):
        texts_df = spark.range(start, end).selectExpr(
            "id", "concat('line ', id div 2) AS text"
        )
        return hash_document_lines(texts_df, min_length=1)

    index = LineIndex.build(
        make_hashed_lines(0, 40_000).filter("id < 2000 OR id % 2 = 0"), 5_000
    )
    shards = index.shards.select("bits", "fingerprints", "counts", "keepers").collect()
    assert sum(len(array) for shard in shards for array in shard) < 5 * 20_000
    matches_df = index.probe(make_hashed_lines(1_998, 44_000), min_documents=2)
    assert sorted(matches_df.collect()) == [(1_998, 0, 1_999), (1_999, 0, 1_999)]


@pytest.mark.parametrize(("limit", "shuffles_texts"), [(100, False), (0, True)])
def test_dropped_line_positions_are_compacted_for_broadcast(
    spark, settings, monkeypatch, capsys, limit, shuffles_texts
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("blockflow.llm.frames.MAX_BROADCAST_VALUES", limit)
    texts = [
        "\n".join(
            f"{BANNER} {line}" if (line + doc_id) % 7 else str(line)
            for line in range(97)
        )
        for doc_id in range(40)
    ]
    result_df = remove_repeated_lines(documents(spark, texts))
    result_df.explain()
    plan = capsys.readouterr().out
    assert ("SortMergeJoin" in plan) == shuffles_texts
    assert "EvalPython" not in plan
    actual = collect_by_id(result_df)
    assert [tuple(actual[n][2:]) for n in range(len(texts))] == list(
        brute_force_deduplicate_lines(texts)
    )
