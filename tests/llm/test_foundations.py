import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, expr, spark_partition_id

from blockflow.llm import frames
from blockflow.llm.arrays import split_words, iter_text_chunks, hash_words
from blockflow.llm.blocks import pack_sorted, unpack_sorted
from blockflow.llm.components import connected_components, local_components
from blockflow.llm.tiles import assign_tiles, iter_complete_tiles
from tests.llm.corpora import find_connected_components


@hypothesis_settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é \t\n\x0b ", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), hash_words(actual).tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@hypothesis_settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_sorted_round_trips(values):
    assert unpack_sorted(
        pack_sorted(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_chunking_preserves_texts_and_order():
    texts = ["a" * 900, None, "b" * 5_000, "", *["c" * 100] * 40]
    chunks = list(iter_text_chunks(pa.array(texts), 1_000))
    assert len(chunks) > 5
    assert pa.concat_arrays(chunks).to_pylist() == texts


@pytest.mark.parametrize("links_per_task", [25, 1_000])
def test_connected_components_handles_long_chains_and_stars(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("blockflow.llm.components.LINKS_PER_TASK", links_per_task)
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (7, 7),
        (90, 91),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        dict(connected_components(spark.createDataFrame(edges * 2)).collect())
        == expected
    )


def test_local_components_match_label_propagation():
    left, right = np.random.default_rng(0).integers(300, size=(2, 220))
    expected = find_connected_components(
        range(300), list(zip(left, right, strict=True))
    )
    assert local_components(left, right, 300).tolist() == list(expected.values())


def test_salted_join_distributes_skewed_key_and_preserves_rows(
    spark, monkeypatch, settings, many_slices
):
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 50)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(3_000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    counts_df = skewed_df.groupBy("key").agg(count("*").alias("n_rows"))
    joined_df = frames.join_salted(skewed_df, counts_df, "key", "id").withColumn(
        "task", spark_partition_id()
    )
    actual = joined_df.collect()
    assert sorted(row.id for row in actual) == list(range(3_000))
    assert len({row.task for row in actual if row.n_rows == 1_000}) > 4


def test_each_candidate_pair_appears_in_exactly_one_bounded_tile(spark):
    members = [(1, n, 1, n < 25) for n in range(60)] + [
        (2, 1, 1, True),
        (3, 2, 1, False),
    ]
    df = spark.createDataFrame(
        members, "group long, id long, size long, active boolean"
    )
    assignments = assign_tiles(df, spark.range(60), slice_size=6).toArrow()
    pairs = []
    for table, offsets in iter_complete_tiles(iter(assignments.to_batches(7))):
        for start, end in zip(offsets, offsets[1:]):
            tile = table[start:end].to_pylist()
            assert len(tile) < 30
            sides = [
                [row["id"] for row in tile if row[side]]
                for side in ("is_left", "is_right")
            ]
            pairs += {
                (min(a, b), max(a, b)) for a in sides[0] for b in sides[1] if a != b
            }
    assert sorted(pairs) == [(a, b) for a in range(25) for b in range(a + 1, 60)]


@pytest.mark.parametrize(
    "balanced, rare", [(True, range(20, 21)), (False, range(0, 8))]
)
def test_training_sample_respects_size_limit(spark, balanced, rare):
    labels_df = spark.range(2_000).withColumn("label", col("id") < 20)
    sample = frames.sample_training_labels(labels_df, 100, balanced).collect()
    assert len(sample) == 100
    assert sum(row.label for row in sample) in rare
