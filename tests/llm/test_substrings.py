import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from blockflow.llm.count_min import CountMin
from blockflow.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    words,
)


def brute_force_deduplicate_substrings(texts, window_size):
    seen = set()
    for text in texts:
        tokens = (text or "").encode().split()
        removed = set()
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        yield tokens, removed


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    blocks = rng.integers(2**64, size=(4, 5_000), dtype=np.uint64)
    blocks[3, :100], blocks[1, :300] = blocks[0, :100], 5
    sketch = CountMin.sized(8 * blocks.size, depth=2, min_shards=6)
    partials = pa.concat_tables(sketch.partial(*block) for block in enumerate(blocks))
    merged = pa.concat_tables(
        sketch.merge(partials.filter(pc.field("shard") == shard))
        for shard in pc.unique(partials["shard"])
    )
    for block_id, n_repeats in enumerate([100, 300, 0, 100]):
        candidates = sketch.estimated_repeats(
            blocks[block_id], merged.filter(pc.field("block") == block_id)
        )
        assert candidates[:n_repeats].tolist() == list(range(n_repeats))
        assert len(candidates) < n_repeats + 150


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"window_words": 3, "block_bytes": 4_000},
        {"counters_per_byte": 0, "sketch_depth": 1},
    ],
)
def test_passage_deduplication_matches_brute_force(spark, options):
    rng = random.Random(0)
    passages = [words(length, length) for length in (19, 20, 21, 60)]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            words(rng.randint(0, 30), 100 + seed)
            + rng.choice(passages)[rng.randint(0, 1) :]
            + words(rng.randint(0, 2), 300 + seed)
            + rng.choice(passages)
        )
        for seed in range(120)
    ]
    texts += EDGE_CASE_TEXTS * 2 + texts[:5]
    result_df = remove_repeated_passages(documents(spark, texts), **options)
    actual = collect_by_id(result_df)
    for doc_id, (tokens, removed) in enumerate(
        brute_force_deduplicate_substrings(texts, options.get("window_words", 20))
    ):
        row = actual[doc_id]
        assert (row.n_words, row.n_removed) == (len(tokens), len(removed))
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed
        )
        expected_tokens = [
            token for pos, token in enumerate(tokens) if pos not in removed
        ]
        assert row.kept_text.encode().split() == expected_tokens
    assert get_executed_plan(result_df).count("ReusedExchange") == 2


def test_handles_edge_case_ids_column_collisions_and_empty_input(spark):
    schema = f"{DOCUMENTS_SCHEMA}, n_words string, block string"
    rows = [
        (None, "a b"),
        (-(2**63), "a b"),
        (-(2**63), "a b"),
        (2**63 - 1, " x\n\na b  y\n"),
    ]
    df = spark.createDataFrame([(*row, "x", None) for row in rows], schema)
    result_df = remove_repeated_passages(df, window_words=2).select(
        "doc_id", "kept_text"
    )
    assert sorted(result_df.collect()) == [(-(2**63), "a b"), (2**63 - 1, " x\n\ny\n")]
    assert remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []
