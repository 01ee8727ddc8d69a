"""Distributed and task-local connected components."""

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from blockflow.llm.frames import join_salted
from blockflow.llm.workers import Batches, map_batches
from blockflow.runtime import checkpoint_to_shared_dir

LINKS_PER_TASK = 1_000_000


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each connected `id` with its `component`, the smallest id reachable from it.

    `pairs_df` is an edge list with two id columns. In each iteration, partitions of about
    `LINKS_PER_TASK` edges are contracted to stars. A small-star or large-star step (Kiveris et al.,
    2014) then merges stars across partitions by connecting each node's smaller or larger neighbors
    to its minimum neighbor. The edge count never grows, and each iteration is checkpointed to the
    shared directory.
    """
    node = col("node")
    neighbor = col("other")
    min_id = col("lowest")
    star_filters = cycle([neighbor < node, neighbor > node])
    reverse_edge = struct(neighbor.alias("node"), node.alias("other"))
    edges_df = checkpoint_to_shared_dir(_distinct_edges(pairs_df))
    n_partitions = edges_df.count() // LINKS_PER_TASK + 1
    while True:
        stars_df = checkpoint_to_shared_dir(
            map_batches(
                edges_df.repartition(n_partitions),
                _contract_to_stars,
                "node long, other long",
            )
        )
        neighbors_df = stars_df.select(
            inline(array(struct(node, neighbor), reverse_edge))
        )
        nodes_df = neighbors_df.groupBy("node").agg(
            count("*").alias("n_rows"),
            least(F.min("other"), node).alias("lowest"),
            F.max("other").alias("highest"),
        )
        nodes_df = checkpoint_to_shared_dir(nodes_df.coalesce(n_partitions))
        if not nodes_df.filter((min_id < node) & (min_id < col("highest"))).count():
            return nodes_df.select(node.alias("id"), min_id.alias("component"))
        joined_df = join_salted(
            neighbors_df.filter(next(star_filters)), nodes_df, "node", spread_by="other"
        )
        source_node = when(neighbor == min_id, node).otherwise(neighbor)
        edges_df = _distinct_edges(joined_df.select(source_node, min_id))


def relabel_with_components(
    df: DataFrame, id_col: str, components_df: DataFrame
) -> DataFrame:
    """Replace the ids in `id_col` with their component ids. Ids without edges are unchanged."""
    lookup_df = components_df.toDF(id_col, "_component")
    joined_df = df.join(lookup_df, id_col, "left")
    return joined_df.withColumn(id_col, coalesce("_component", id_col)).select(
        *df.columns
    )


def local_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node via the edges `(left[i], right[i])`."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _contract_to_stars(batches: Batches) -> Batches:
    edges = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    ids, indices = np.unique(
        np.vstack([np.empty((0, 2), np.int64), *edges]), return_inverse=True
    )
    roots = ids[local_components(*indices.reshape(-1, 2).T, len(ids))]
    yield pa.record_batch({"node": ids[ids != roots], "other": roots[ids != roots]})


def _distinct_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.toDF("a", "b").filter(col("a") != col("b"))
    return (
        edges_df.select(greatest("a", "b"), least("a", "b"))
        .toDF("node", "other")
        .distinct()
    )
