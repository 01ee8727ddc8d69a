"""Tests that operations on groups spanning multiple partitions match a sequential pass."""

import math
import random
from itertools import groupby

import pytest

from blockflow.operators.ordering import fill_forward, number_rows, versions
from blockflow.operators.quantiles import exact_percentiles
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("many_slices")


def make_skewed_rows(values):
    """Build (key, step, value) rows with key 1 as the hot key."""
    return [
        (0, 0, 7),
        *((1, step, value) for step, value in enumerate(values)),
        (2, 0, None),
    ]


def make_shuffled_df(spark, rows):
    return spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), "k int, step int, v int"
    )


def test_row_numbers_are_contiguous_with_many_duplicates(spark):
    rows = [
        (0, 5, 0),
        (1, None, 0),
        *[(1, 3, 0)] * 300,
        (1, 4, 0),
        (2, 0, 0),
        (2, 1, 0),
    ]
    groups = groupby(rows, lambda row: row[0])
    expected = [
        (*row, row_number)
        for _, group in groups
        for row_number, row in enumerate(group)
    ]
    assert_rows(number_rows(make_shuffled_df(spark, rows), ["k"], ["step"]), expected)


def test_fill_forward_propagates_across_all_null_partitions(spark):
    rows = make_skewed_rows([None] * 70 + [1] + [None] * 200 + [2, 3] + [None] * 90)
    expected = make_skewed_rows([None] * 70 + [1] * 201 + [2] + [3] * 91)
    assert_rows(
        fill_forward(make_shuffled_df(spark, rows), ["k"], ["step"], "v"), expected
    )


@pytest.mark.parametrize(
    "values",
    [
        [1] * 150 + [None] * 3 + [1] * 200,
        [1, 2] * 100,
        random.Random(1).choices([1, None], k=200),
    ],
    ids=["long runs", "always changing", "random"],
)
def test_versions_continue_across_partitions(spark, values):
    rows = make_skewed_rows(values)
    expected = []
    for key, group in groupby(rows, lambda row: row[0]):
        start_rows = [next(run) for _, run in groupby(group, lambda row: row[2])]
        end_steps = [step for _, step, _ in start_rows[1:]] + [None]
        for version, ((_, step, value), end) in enumerate(
            zip(start_rows, end_steps), 1
        ):
            expected.append((key, value, version, step, end))
    assert_rows(
        versions(make_shuffled_df(spark, rows), ["k"], ["step"], ["v"], "step"),
        expected,
    )


def test_percentiles_are_exact_across_value_ranges(spark):
    values = random.Random(2).choices(range(-50_000, 90_000, 997), k=400)
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        sorted(values)[math.ceil(p * len(values) / 100) - 1]
        for p in percentiles.values()
    ]
    df = make_shuffled_df(spark, make_skewed_rows(values)).dropna()
    assert_rows(
        exact_percentiles(df, ["k"], "v", percentiles),
        [(0, 7, 7, 7, 7), (1, *expected)],
    )
