"""Impute a series' missing days from its typical level and its zone's values on those days.

Each zone has a two-way fixed effects model, log(value) = series effect + day effect, fitted by
least squares. Eliminating one set of effects leaves a linear system in the other, solved directly.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date

from blockflow.operators.days import day_values
from blockflow.operators.zones import (
    SERIES_PER_SHARD,
    build_day_matrix,
    build_zone_histories,
)
from blockflow.runtime import checkpoint_to_shared_dir, get_shuffle_partitions
from blockflow.sources.inputs import read_input

_ESTIMATES_SCHEMA = "series_id bigint, day int, peers int, estimate double"
_EQUATION_TERMS_SCHEMA = (
    "zone_id bigint, day int, other_day int, weight double, target double, peers bigint"
)
_DAY_EFFECTS_SCHEMA = (
    "zone_id bigint, day int, effect double, component int, peers bigint"
)


class Effects(NamedTuple):
    """Fitted effects, comparable only within the same connected `component` of observations."""

    effect: np.ndarray
    component: np.ndarray


def missing_day_estimates(
    spark: SparkSession, data_dir: str, *, series_per_shard: int = SERIES_PER_SHARD
) -> DataFrame:
    """Impute the days missing between each series' first and last value from others in its zone.

    Single-shard zones are solved in one step. For larger zones, Spark sums the per-shard normal
    equations for the day effects, whose size depends on the number of days and not on zone size.
    """
    values = day_values(read_input(spark, data_dir, "stored_blocks")).filter(
        "day_value > 0"
    )
    series = read_input(spark, data_dir, "grid_series")
    histories = checkpoint_to_shared_dir(
        build_zone_histories(values, series, series_per_shard)
    )
    is_single_shard = col("shards") == 1
    single_shard_zones = histories.filter(is_single_shard).repartition(
        get_shuffle_partitions(spark), "zone_id"
    )
    return (
        single_shard_zones.groupBy("zone_id")
        .applyInPandas(_estimate_zone, _ESTIMATES_SCHEMA)
        .unionByName(_estimate_in_shards(histories.filter(~is_single_shard)))
        .select(
            "series_id",
            date_from_unix_date("day").alias("block_day"),
            "peers",
            "estimate",
        )
    )


def _estimate_in_shards(histories: DataFrame) -> DataFrame:
    shards = histories.groupBy("zone_id", "shard")
    day_effects = (
        shards.applyInPandas(_build_day_equations, _EQUATION_TERMS_SCHEMA)
        .groupBy("zone_id", "day", "other_day")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "target", "peers")))
        .groupBy("zone_id")
        .applyInPandas(_solve_day_effects, _DAY_EFFECTS_SCHEMA)
    )
    shard_keys = histories.select("zone_id", col("shard").alias("for_shard")).distinct()
    effects_by_shard = day_effects.join(shard_keys, "zone_id").groupBy(
        "zone_id", "for_shard"
    )
    return shards.cogroup(effects_by_shard).applyInPandas(
        _estimate_shard, _ESTIMATES_SCHEMA
    )


def _estimate_zone(histories: pd.DataFrame) -> pd.DataFrame:
    days, values = build_day_matrix(histories)
    log_values_by_day = np.log(values).T
    day_effects = _compute_row_effects(
        log_values_by_day, _solve_effects(*_build_normal_equations(log_values_by_day))
    )
    return _compute_estimates(
        histories, days, day_effects, peers=np.isfinite(log_values_by_day).sum(axis=1)
    )


def _build_day_equations(histories: pd.DataFrame) -> pd.DataFrame:
    """Build one shard's normal equation terms, with `target` and `peers` stored on the diagonal."""
    days, values = build_day_matrix(histories)
    weights, targets = _build_normal_equations(np.log(values))
    return pd.DataFrame(
        {
            "zone_id": histories["zone_id"].iloc[0],
            "day": np.repeat(days, len(days)),
            "other_day": np.tile(days, len(days)),
            "weight": weights.ravel(),
            "target": np.diag(targets).ravel(),
            "peers": np.diag(np.isfinite(values).sum(axis=0)).ravel(),
        }
    )


def _solve_day_effects(terms: pd.DataFrame) -> pd.DataFrame:
    weights = terms.pivot(index="day", columns="other_day", values="weight").fillna(0)
    diagonal = terms[terms["day"] == terms["other_day"]].sort_values("day")
    effects = _solve_effects(weights.to_numpy(), diagonal["target"].to_numpy())
    return diagonal[["zone_id", "day", "peers"]].assign(**effects._asdict())


def _estimate_shard(histories: pd.DataFrame, day_effects: pd.DataFrame) -> pd.DataFrame:
    days, effect, component, peers = (
        day_effects.sort_values("day")[name].to_numpy()
        for name in ("day", "effect", "component", "peers")
    )
    return _compute_estimates(histories, days, Effects(effect, component), peers)


def _compute_estimates(
    histories: pd.DataFrame, days: np.ndarray, day_effects: Effects, peers: np.ndarray
) -> pd.DataFrame:
    log_values = np.log(build_day_matrix(histories, days)[1])
    series_effects = _compute_row_effects(log_values, day_effects)
    cumulative_counts = np.isfinite(log_values).cumsum(axis=1)
    is_gap = (
        np.isnan(log_values)
        & (cumulative_counts > 0)
        & (cumulative_counts < cumulative_counts[:, -1:])
    )
    series_index, day_index = np.nonzero(
        is_gap & (series_effects.component[:, None] == day_effects.component)
    )
    return pd.DataFrame(
        {
            "series_id": histories["series_id"].to_numpy()[series_index],
            "day": days[day_index],
            "peers": peers[day_index],
            "estimate": np.exp(
                series_effects.effect[series_index] + day_effects.effect[day_index]
            ),
        }
    )


def _build_normal_equations(log_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the normal equations for the column effects after eliminating the row effects.

    The equations are additive over rows, so they can be summed across shards.
    """
    observed = np.isfinite(log_values).astype(float)
    weights = np.diag(observed.sum(axis=0)) - observed.T @ (
        observed / observed.sum(axis=1, keepdims=True)
    )
    return weights, np.nansum(
        log_values - np.nanmean(log_values, axis=1, keepdims=True), axis=0
    )


def _solve_effects(weights: np.ndarray, targets: np.ndarray) -> Effects:
    """Solve the normal equations with a sum-to-zero constraint per connected component.

    Without the constraint, each component's effects are only identified up to a constant.
    """
    component = np.full(len(targets), -1)
    for root in range(len(targets)):
        frontier = [root] if component[root] < 0 else []
        while len(frontier):
            component[frontier] = root
            frontier = np.flatnonzero(weights[frontier].any(axis=0) & (component < 0))
    return Effects(
        np.linalg.solve(weights + (component[:, None] == component), targets), component
    )


def _compute_row_effects(log_values: np.ndarray, column_effects: Effects) -> Effects:
    first_observed_column = np.isfinite(log_values).argmax(axis=1)
    return Effects(
        np.nanmean(log_values - column_effects.effect, axis=1),
        column_effects.component[first_observed_column],
    )
