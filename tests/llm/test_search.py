import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from blockflow.llm.search import InvertedIndex, quantize_vectors, top_k_search

SPARSE_VECTORS_SCHEMA = "id long, terms array<long>, weights array<long>"
sparse_vectors = st.dictionaries(st.integers(0, 11), st.integers(-4, 9), max_size=8)


def brute_force_top_k(query, rows, k):
    scores = [
        (sum(weight * row.get(term, 0) for term, weight in query.items()), row_id)
        for row_id, row in rows.items()
    ]
    return [
        (row_id, score)
        for score, row_id in sorted(scores, key=lambda x: (-x[0], x[1]))[:k]
    ]


def make_inverted_index(rows):
    list_type = pa.list_(pa.int64())
    terms = pa.array([list(row) for row in rows], list_type)
    weights = pa.array([list(row.values()) for row in rows], list_type)
    return InvertedIndex(
        pa.table({"id": range(len(rows)), "terms": terms, "weights": weights})
    )


def search(index, query, k):
    hits = index.search(
        np.array(list(query), int), np.array(list(query.values()), int), k
    )
    return list(zip(*hits, strict=True))


@hypothesis_settings(deadline=None, max_examples=400)
@given(
    st.lists(sparse_vectors, min_size=1, max_size=25), sparse_vectors, st.integers(1, 6)
)
def test_pruned_search_matches_brute_force(rows, query, k):
    assert search(make_inverted_index(rows), query, k) == brute_force_top_k(
        query, dict(enumerate(rows)), k
    )


def test_pruning_limits_probes_for_frequent_low_weight_term(monkeypatch):
    rows = [
        {0: 1 + n % 3} | ({1: 50 + n} if n % 100 == 0 else {}) for n in range(5_000)
    ]
    index, probed = make_inverted_index(rows), []
    probe = index._probe
    monkeypatch.setattr(
        index, "_probe", lambda *args: probed.extend(args[0]) or probe(*args)
    )
    assert search(index, {0: 1, 1: 1}, 5) == brute_force_top_k(
        {0: 1, 1: 1}, dict(enumerate(rows)), 5
    )
    assert 5 < len(probed) < 50


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    dense = np.random.default_rng(0).integers(-2, 3, size=(300, 6)).tolist()
    rows = {n - 50: dict(enumerate(weights)) for n, weights in enumerate(dense)}
    df = spark.createDataFrame(
        [(n, list(r), list(r.values())) for n, r in rows.items()], SPARSE_VECTORS_SCHEMA
    )
    result_df = top_k_search(
        df.filter("id % 20 = 0"), df, 7, rows_per_shard=40, queries_per_block=4
    )
    expected = [
        (query_id, rank, *hit)
        for query_id in range(-40, 250, 20)
        for rank, hit in enumerate(
            brute_force_top_k(
                rows[query_id], {n: r for n, r in rows.items() if n != query_id}, 7
            ),
            1,
        )
    ]
    assert sorted(result_df.collect()) == expected


def test_excludes_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [1.0, 1.0], [0.0, 0.0], [], [2.0], None]
    vectors += [
        [1.0, invalid] for invalid in (None, float("nan"), float("inf"), float("-inf"))
    ]
    rows = [(n, vector, "x") for n, vector in enumerate(vectors)]
    schema = "vec_id long, embedding array<float>, score string"
    quantized_df = quantize_vectors(
        spark.createDataFrame([*rows, rows[1], (None, [9.0], "x")], schema)
    )
    assert sorted(
        top_k_search(quantized_df.filter("id IN (0, 5, 6)"), quantized_df).collect()
    ) == [
        (0, 1, 4, 512 * 2_048),
        (0, 2, 1, 511 * 1_024),
        (0, 3, 2, 0),
        (0, 4, 3, 0),
    ]
    assert top_k_search(quantized_df, quantized_df.limit(0)).collect() == []
    assert top_k_search(quantized_df.limit(0), quantized_df).collect() == []


def test_raises_on_score_overflow():
    with pytest.raises(OverflowError):
        search(make_inverted_index([{0: 2**40}]), {0: 2**40}, 1)
