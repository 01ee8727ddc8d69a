"""Tests that check models against brute-force references or by accuracy on held-out days."""

import math
import random
from collections import defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from blockflow.plans.models.anomalies import reading_anomaly_model
from blockflow.plans.models.clusters import (
    SLOTS,
    build_daily_profiles,
    daily_shape_clusters,
)
from blockflow.plans.models.day_ahead import alert_risk_model, two_day_forecast
from blockflow.plans.models.imputation import missing_day_estimates
from blockflow.plans.models.segments import level_shift_segments, segment_series
from blockflow.registry import load_equivalent_sql
from blockflow.sources.inputs import read_input
from tests.building import block, jan, reading, series
from tests.comparing import assert_rows, read_table, run_sql

DAY_VALUES_SQL = f"({load_equivalent_sql('day_values')})"


def brute_force_segments(values, min_size):
    def cost(segment):
        return sum(value**2 for value in segment) - Fraction(
            sum(segment) ** 2, len(segment)
        )

    split_points = range(min_size, len(values) - min_size + 1)
    split_costs = [
        (cost(values[:split]) + cost(values[split:]), split) for split in split_points
    ]
    best_cost, best_split = min(split_costs, default=(math.inf, 0))
    if best_cost >= Fraction(4, 5) * cost(values):
        return [values]
    sides = (values[:best_split], values[best_split:])
    return [
        segment for side in sides for segment in brute_force_segments(side, min_size)
    ]


def test_segments_match_brute_force(spark, any_data):
    query = f"""SELECT series_id, list(block_day ORDER BY block_day),
        list(day_value ORDER BY block_day) FROM {DAY_VALUES_SQL} GROUP BY series_id"""
    expected = []
    for series_id, days, values in run_sql(any_data, query)[1]:
        for segment in brute_force_segments(values, 14):
            expected.append(
                (
                    series_id,
                    days[0],
                    days[len(segment) - 1],
                    len(segment),
                    np.mean(segment),
                )
            )
            days = days[len(segment) :]
    assert_rows(level_shift_segments(spark, any_data), expected)


@settings(max_examples=500, database=None, deadline=None, derandomize=True)
@given(
    strategies.lists(strategies.sampled_from([0, 1, 3, 32767]), min_size=1, max_size=12)
)
def test_split_point_tie_breaking_matches_exact_arithmetic(values):
    sizes = [segment["size"] for segment in segment_series(np.array(values), 2)]
    assert sizes == [len(segment) for segment in brute_force_segments(values, 2)]


def estimate_by_full_regression(data_dir):
    query = f"""SELECT zone_id, series_id, block_day, day_value
        FROM {DAY_VALUES_SQL} JOIN grid_series USING (series_id)
        WHERE day_value > 0 AND zone_id IS NOT NULL"""
    values_by_zone = defaultdict(dict)
    for zone_id, series_id, day, value in run_sql(data_dir, query)[1]:
        values_by_zone[zone_id][series_id, day] = value
    for values in values_by_zone.values():
        series_ids, days = (sorted(set(axis)) for axis in zip(*values))
        one_hot = dict(zip([*series_ids, *days], np.eye(len(series_ids) + len(days))))
        design_matrix = np.array([one_hot[sid] + one_hot[day] for sid, day in values])
        pseudoinverse = np.linalg.pinv(design_matrix, rcond=1e-10)
        coefficients = pseudoinverse @ np.log(list(values.values()))
        projection = pseudoinverse @ design_matrix
        for sid in series_ids:
            observed_days = [day for day in days if (sid, day) in values]
            for day in set(days) - set(observed_days):
                features = one_hot[sid] + one_hot[day]
                if observed_days[0] < day < observed_days[-1] and np.allclose(
                    projection @ features, features
                ):
                    peer_count = sum((peer_id, day) in values for peer_id in series_ids)
                    yield sid, day, peer_count, math.exp(features @ coefficients)


@pytest.mark.parametrize(
    "series_per_shard", [256, 2], ids=["whole zones", "sharded zones"]
)
def test_estimates_match_full_regression(spark, any_data, series_per_shard):
    estimates_df = missing_day_estimates(
        spark, any_data, series_per_shard=series_per_shard
    )
    assert_rows(estimates_df, estimate_by_full_regression(any_data))


@pytest.mark.parametrize(
    "series_per_shard", [256, 1], ids=["whole zones", "sharded zones"]
)
def test_imputes_only_days_in_same_connected_component(spark, inputs, series_per_shard):
    values = {1: {1: 10, 2: 0, 5: 10}, 2: {5: 20, 6: 40}, 3: {6: 80, 2: 120}, 4: {3: 7}}
    stored_rows = [
        block(jan(day), mean=mean, series_id=series_id)
        for series_id, days in values.items()
        for day, mean in days.items()
    ]
    data_dir = inputs(stored_blocks=stored_rows, grid_series=map(series, values))
    estimates_df = missing_day_estimates(
        spark, data_dir, series_per_shard=series_per_shard
    )
    assert_rows(
        estimates_df, [(1, date(2024, 1, 2), 1, 30.0), (3, date(2024, 1, 5), 2, 40.0)]
    )


def min_cost_over_restarts(points):
    initializations = combinations(range(min(len(points), 12)), 4)
    costs = []
    for centroids in (points[list(indices)] for indices in initializations):
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_shape_clusters_converge_to_near_optimal_cost(spark, any_data, output):
    clusters_pdf = daily_shape_clusters(spark, any_data, output).toPandas()
    points = clusters_pdf[list(SLOTS)].to_numpy()
    centroids = clusters_pdf.groupby("cluster")[list(SLOTS)].mean()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(points.mean(axis=1), 1)
    assert np.allclose(clusters_pdf["distance"], distances.min(axis=1))
    assert clusters_pdf["distance"].sum() <= 1.2 * min_cost_over_restarts(points)
    assert_rows(read_table(spark, output, "shape_centres"), centroids.itertuples())


def test_profiles_are_slot_means_normalized_to_unit_mean(spark, any_data):
    query = """SELECT series_id, list(mean ORDER BY slot) FROM (
            SELECT series_id, hour(ts) // 4 AS slot, avg(intensity) AS mean FROM grid_readings
            WHERE ts IS NOT NULL AND intensity BETWEEN 1 AND 1000 GROUP BY ALL
        ) GROUP BY series_id HAVING count(*) = 6"""
    expected = [
        (key, *(means / np.mean(means))) for key, means in run_sql(any_data, query)[1]
    ]
    assert_rows(
        build_daily_profiles(read_input(spark, any_data, "grid_readings")), expected
    )


@pytest.mark.parametrize("shapes", [0, 1, 3, 4])
def test_one_cluster_per_shape_with_at_most_k_distinct_shapes(spark, inputs, shapes):
    readings = [
        reading(
            jan(1, hour),
            level * (10 + shape * (hour == 0)),
            series_id=10 * shape + level,
        )
        for shape in range(shapes)
        for level in (1, 2)
        for hour in SLOTS.values()
    ]
    clusters_df = daily_shape_clusters(
        spark, inputs(grid_readings=readings), restarts=2
    )
    cluster_stats_df = clusters_df.groupBy("cluster").agg(
        {"*": "count", "distance": "max"}
    )
    assert_rows(
        cluster_stats_df.select("count(1)", "max(distance)"), [(2, 0.0)] * shapes
    )


def test_forecast_outperforms_persistence_baseline(spark, medium_data):
    forecast_df = two_day_forecast(spark, medium_data)
    query = f"""SELECT series_id, a.block_day, a.day_value, b.day_value
        FROM {DAY_VALUES_SQL} a JOIN {DAY_VALUES_SQL} b USING (series_id)
        WHERE a.block_day >= '2024-01-01' AND b.block_day = a.block_day - 2"""
    assert_rows(forecast_df.drop("predicted"), run_sql(medium_data, query)[1])
    mae_df = forecast_df.selectExpr(
        "avg(abs(predicted - actual))", "avg(abs(baseline - actual))"
    )
    model_mae, baseline_mae = mae_df.first()
    assert model_mae < 0.92 * baseline_mae


def test_risk_model_outperforms_alert_base_rate(spark, medium_data):
    daily_sql = f"""(SELECT series_id, block_day, bool_or(alerts) AS fires
        FROM ({load_equivalent_sql("daily_blocks")}) WHERE intensity_max IS NOT NULL GROUP BY ALL)"""
    base_rate_sql = (
        f"SELECT avg(fires::INT) FROM {daily_sql} WHERE block_day < '2024-01-01'"
    )
    holdout_sql = f"""SELECT a.* FROM {daily_sql} a JOIN {daily_sql} b USING (series_id)
        WHERE a.block_day >= '2024-01-01' AND b.block_day = a.block_day - 1"""
    ((base_rate,),) = run_sql(medium_data, base_rate_sql)[1]
    result_df = alert_risk_model(spark, medium_data)
    assert_rows(result_df.drop("risk"), run_sql(medium_data, holdout_sql)[1])
    risks_pdf = result_df.toPandas()
    assert risks_pdf["risk"].between(0, 1).all()
    labels = risks_pdf["is_alert"]
    assert ((risks_pdf["risk"] - labels) ** 2).mean() < 0.5 * (
        (base_rate - labels) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("model", "column", "days_ahead"),
    [(two_day_forecast, "predicted", 2), (alert_risk_model, "risk", 1)],
)
def test_predictions_do_not_leak_future_data(spark, inputs, model, column, days_ahead):
    rng = random.Random(4)
    history = {day: rng.randint(100, 300) for day in range(-40, 15)}

    def predict(values):
        data_dir = inputs(
            stored_blocks=[block(jan(day), n, n) for day, n in values.items()]
        )
        return [
            row[column] for row in model(spark, data_dir).orderBy("block_day").collect()
        ]

    original = predict(history)
    perturbed = predict({**history, 10: 900})
    num_unaffected = 9 + days_ahead
    assert original[:num_unaffected] == perturbed[:num_unaffected]
    assert original[num_unaffected] != perturbed[num_unaffected]


def test_models_predict_without_training_data(spark, inputs):
    data_dir = inputs(stored_blocks=[block(jan(day), -1, 32767) for day in (1, 2, 3)])
    assert_rows(two_day_forecast(spark, data_dir).select("predicted"), [(32767.0,)])
    assert_rows(alert_risk_model(spark, data_dir).select("risk"), [(0.5,), (0.5,)])


def test_detects_injected_anomalies_and_ignores_daily_seasonality(spark, inputs):
    rng = random.Random(5)
    injected = {(1, jan(9, 3)): 180, (2, jan(9, 3)): 400, (1, jan(20, 15)): -1}
    readings = []
    for series_id in (1, 2):
        for ts in (jan(1, hour) for hour in range(28 * 24)):
            baseline = (60 if ts.hour < 12 else 180) + rng.randint(-5, 5)
            readings.append(
                reading(
                    ts, injected.get((series_id, ts), baseline), series_id=series_id
                )
            )
    superseded = reading(jan(4, 4), 32767, received_at=jan(4, 3))
    data_dir = inputs(
        grid_readings=[*readings, superseded], grid_series=[series(1), series(2)]
    )
    anomalies_df = reading_anomaly_model(spark, data_dir)
    assert_rows(
        anomalies_df.select("series_id", "ts", "missed_by_limit", "unusual_in_zone"),
        [(1, jan(9, 3), True, 2), (2, jan(9, 3), False, 2), (1, jan(20, 15), True, 1)],
    )


def test_series_with_short_history_fall_back_to_broader_baselines(spark, inputs):
    hours_by_series = {1: 9 * 24, 2: 3, 3: 3}
    readings = [
        reading(
            jan(1, hour), 32767 if hour == 1 else 100 + hour % 5, series_id=series_id
        )
        for series_id, count in hours_by_series.items()
        for hour in range(count)
    ]
    readings += [
        reading(jan(day), 100 if day < 61 else 1, series_id=4) for day in range(50, 62)
    ]
    data_dir = inputs(grid_readings=readings, grid_series=[series(1), series(2)])
    assert_rows(
        reading_anomaly_model(spark, data_dir).select(
            "series_id", "intensity", "basis"
        ),
        [
            (1, 32767, "series"),
            (2, 32767, "zone"),
            (3, 32767, "all"),
            (4, 1, "series_hour"),
        ],
    )
