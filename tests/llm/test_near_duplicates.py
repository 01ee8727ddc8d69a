import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from blockflow.llm.near_duplicates import group_near_duplicates
from blockflow.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from blockflow.llm.queries import near_duplicate_documents
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    words,
)


def count_shingles(text, width=5):
    tokens = text.lower().encode().split()
    return Counter(
        tuple(tokens[n : n + width]) for n in range(max(len(tokens) - width, 0) + 1)
    )


def similarity(x, y):
    weight_pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count
        / sum(n * max(a / x_i, b / y_i) for (a, b), n in weight_pair_counts.items())
        for (x_i, y_i), count in weight_pair_counts.items()
        if x_i and y_i
    )


def brute_force_near_duplicates(texts):
    bags = {
        doc_id: count_shingles(text)
        for doc_id, text in enumerate(texts)
        if text is not None
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(bags, 2)
        if bags[a].keys() & bags[b].keys() and similarity(bags[a], bags[b]) > 0.8 - 1e-9
    ]
    return [
        (n, root, n == root)
        for n, root in find_connected_components(range(len(texts)), edges).items()
    ]


def replace_random_tokens(tokens, count, rng):
    positions = set(rng.sample(range(len(tokens)), count))
    return [
        f"edit{rng.random()}" if pos in positions else word
        for pos, word in enumerate(tokens)
    ]


@pytest.mark.parametrize(
    "texts",
    [
        ("a b c d", "c d e f"),
        ("a a a a a a b c", "a b b b b c d"),
        ("a b", "a b a b"),
        ("a", "b"),
        (generate_text(900, 1) + " x" * 300, generate_text(700, 1) + " x" * 20),
    ],
    ids=range(5),
)
def test_signatures_approximate_probability_jaccard(texts):
    expected = similarity(*(count_shingles(text, 1) for text in texts))
    bags = build_shingle_bags(pa.array(texts), 1)
    first, second = compute_signatures(bags, 4_096)
    assert probability_jaccard(bags.of(0), bags.of(1)) == pytest.approx(expected)
    assert (first == second).mean() == pytest.approx(expected, abs=0.03)
    assert (compute_signatures(bags.between(1, 2), 4_096) == second).all()


@pytest.mark.parametrize("options", [{}, {"slice_bytes": 6_000, "rows_per_band": 2}])
def test_near_duplicate_clusters_match_brute_force(spark, options):
    rng = random.Random(0)
    base, passage = words(150, 1), words(80, 2)
    variants = [replace_random_tokens(base, rng.randint(1, 5), rng) for _ in range(60)]
    chain = itertools.accumulate(
        range(8), lambda x, _: replace_random_tokens(x, 2, rng), initial=words(150, 3)
    )
    overlapping = [passage + words(25, 10 + n // 2) + [str(n)] for n in range(5, 45)]
    overlapping += [passage + words(25, 100 + n) for n in range(20)]
    threshold_cases = [words(104, 4), words(84, 4), words(104, 5), words(83, 5)]
    texts = [
        " ".join(tokens)
        for tokens in (*variants, *chain, *overlapping, *threshold_cases)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(50, 6)] * 70,
        generate_text(50, 6).upper().replace(" ", "\n"),
    ]
    rng.shuffle(texts)
    result_df = group_near_duplicates(documents(spark, texts), **options)
    assert sorted(result_df.collect()) == brute_force_near_duplicates(texts)


def test_handles_edge_case_ids_column_collisions_and_empty_input(spark):
    schema = f"{DOCUMENTS_SCHEMA}, class_id string, size string"
    rows = [
        (None, "same"),
        (-1, "same"),
        (-1, "same"),
        (7, "other"),
        (7, "same"),
        (8, None),
    ]
    result_df = group_near_duplicates(
        spark.createDataFrame([(*row, "x", None) for row in rows], schema)
    )
    assert sorted(result_df.collect()) == [(-1, -1, True), (7, -1, False), (8, 8, True)]
    assert group_near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_sample_documents_match_brute_force(spark, small_data):
    rows = (
        spark.read.parquet(f"{small_data}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force_near_duplicates([row.text for row in rows])
    assert sorted(near_duplicate_documents(spark, small_data).collect()) == [
        (rows[i].doc_id, rows[root].doc_id, is_canonical)
        for i, root, is_canonical in expected
    ]
