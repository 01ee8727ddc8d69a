import itertools

import numpy as np
import pytest

from blockflow.llm.embedding_duplicates import group_similar_vectors
from blockflow.llm.spherical_caps import CapFilters, list_decode
from tests.llm.corpora import find_connected_components

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decode_returns_exactly_the_directions_meeting_threshold():
    scores = np.random.default_rng(0).normal(size=(3, 20, 5))
    expected = [
        (row, direction_id)
        for row in range(20)
        for direction_id, codeword in enumerate(itertools.product(range(5), repeat=3))
        if scores[[0, 1, 2], row, codeword].sum() >= 2.5
    ]
    assert list(zip(*list_decode(scores, 2.5), strict=True)) == expected


@pytest.mark.parametrize(
    "sparse, count", [(False, 50_000), (True, 50_000), (False, 200_000)]
)
def test_pairs_at_threshold_share_a_filter_and_random_pairs_rarely_collide(
    sparse, count
):
    rng = np.random.default_rng(1)
    base_vectors = (
        np.eye(64)[rng.integers(64, size=4_000)]
        if sparse
        else l2_normalize(rng.normal(size=(4_000, 64)))
    )
    filters = CapFilters.design(64, count, 0.98, 1e-7, seed=0)
    base_hits, similar_hits, random_hits = (
        set(zip(*filters.passed_by(vectors), strict=True))
        for vectors in (
            base_vectors,
            rotate_vectors(base_vectors, 0.98, rng),
            l2_normalize(rng.normal(size=base_vectors.shape)),
        )
    )
    assert len({row for row, _ in base_hits & similar_hits}) == 4_000
    assert len({row for row, _ in base_hits & random_hits}) < 10


def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(150, 48)))
    dense_cluster = rotate_vectors(np.tile(base_vectors[0], (130, 1)), 0.99, rng)
    chain = list(
        itertools.accumulate(
            range(9),
            lambda v, _: rotate_vectors(v, 0.985, rng),
            initial=base_vectors[1],
        )
    )
    near_threshold = [
        rotate_vectors(base_vectors[2:40], cosine, rng) for cosine in (0.9801, 0.9799)
    ]
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            chain,
            *near_threshold,
            [base_vectors[0]] * 60,
            3 * base_vectors[40:45],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32).astype(float)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    rows = list(zip(itertools.count(), vectors.tolist(), labels.tolist()))
    result = group_similar_vectors(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        scope_col="label",
        vectors_per_slice=16,
    )
    assert sorted(result.collect()) == [
        (n, adjacency[n].sum(), r, n == r) for n, r in roots.items()
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 1)]
    )
    rows = [(vec_id, *row, "x") for vec_id, row in enumerate(rows)]
    matching_pair = [(-1, [1e-30, 2e-30], 1, "x"), (-2, [1e30, 2e30], 1, "x")]
    df = spark.createDataFrame(
        [*rows, *matching_pair * 2, (None, [1.0, 2.0], 1, "x")],
        f"{EMBEDDINGS_SCHEMA}, n_links string",
    )
    result = group_similar_vectors(df, scope_col="label")
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(rows))]
    assert sorted(result.collect()) == [
        (-2, 1, -2, True),
        (-1, 1, -2, False),
        *singletons,
    ]


def test_empty_input_returns_empty_result(spark):
    assert (
        group_similar_vectors(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect()
        == []
    )
