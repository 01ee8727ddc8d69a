"""Group near-duplicate embeddings by cosine similarity, using spherical-cap filters."""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    first,
    lit,
    size,
    struct,
    xxhash64,
)

from blockflow.llm.arrays import (
    list_array,
    list_view,
    mix,
    sizes_to_offsets,
    sizes_to_segment_ids,
)
from blockflow.llm.components import (
    connected_components,
    local_components,
    relabel_with_components,
)
from blockflow.llm.frames import is_finite_vector, join_salted, deduplicate_by_id
from blockflow.llm.spherical_caps import CapFilters, code_width
from blockflow.llm.tiles import assign_tiles, iter_complete_tiles
from blockflow.llm.workers import map_batches
from blockflow.runtime import checkpoint_to_shared_dir, get_shuffle_partitions


def group_similar_vectors(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scope_col: str | None = None,
    min_cosine: float = 0.98,
    miss_rate: float = 1e-7,
    vectors_per_slice: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Group similar vectors and return the id, `n_links`, `component_id` and `kept` for each.

    Two vectors are linked if they share a filter and their double-precision cosine similarity is
    at least `min_cosine`. The false negative rate is about `miss_rate` at that threshold and much
    lower for more similar pairs. `component_id` is the smallest id in the connected component,
    and `kept` is true for that vector.

    Exact duplicates are collapsed before comparison. Large filter buckets are verified in tiles,
    which return link counts and a spanning forest rather than pairs. Counting the links among `n`
    distinct, mutually similar vectors still takes `n * n` dot products.

    Only vectors with the same dimension and `scope_col` value are compared. Vectors that are null,
    empty or zero, contain a null or non-finite element, or have a null scope are never linked.
    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    Empty input produces empty output.
    """
    if not 0 < min_cosine <= 1 or not 0 < miss_rate < 1:
        raise ValueError("min_cosine must lie in (0, 1] and miss_rate in (0, 1)")
    df = vectors.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).alias("vector"),
        (col(scope_col) if scope_col else lit(0)).alias("scope"),
    )
    vector = col("vector")
    content_hash = struct(
        *(xxhash64(lit(salt), "scope", vector).alias(salt) for salt in "ab")
    )
    df = deduplicate_by_id(df, "id", "vector", "scope").withColumn(
        "content", content_hash
    )
    is_valid = (
        is_finite_vector(vector)
        & exists(vector, lambda value: value != 0)
        & col("scope").isNotNull()
    )
    distinct_df = checkpoint_to_shared_dir(
        df.filter(is_valid)
        .groupBy("content")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("n_rows"),
            first(vector).alias("vector"),
            first(xxhash64("scope", size(vector))).alias("scope"),
        )
    )
    matches = _verify_candidates(
        _assign_filters(distinct_df, min_cosine, miss_rate, seed),
        min_cosine,
        vectors_per_slice,
    )
    link_counts = matches.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    summaries = distinct_df.join(link_counts, "id", "left").select(
        "content",
        "n_rows",
        (coalesce("n_links", lit(0)) + col("n_rows") - 1).alias("n_links"),
        col("id").alias("component_id"),
    )
    components = connected_components(matches.select("id", "root"))
    summaries = checkpoint_to_shared_dir(
        relabel_with_components(summaries, "component_id", components)
    )
    joined_df = join_salted(df.filter(is_valid), summaries, "content", spread_by="id")
    return (
        joined_df.select("id", "n_links", "component_id")
        .union(df.filter(~is_valid).select("id", lit(0), "id"))
        .withColumn("kept", col("id") == col("component_id"))
        .withColumnRenamed("id", id_col)
    )


def _assign_filters(
    vectors: DataFrame, min_cosine: float, miss_rate: float, seed: int
) -> DataFrame:
    n_vectors, lengths = vectors.select(count("*"), collect_set(size("vector"))).first()
    filters_by_width = {
        width: CapFilters.design(width, n_vectors, min_cosine, miss_rate, seed)
        for width in set(map(code_width, lengths))
    }

    @arrow_udf("array<long>")
    def compute_filters(batch: pa.Array, scopes: pa.Array) -> pa.Array:
        return _compute_passed_filters(
            batch, scopes.to_numpy().view(np.uint64), filters_by_width
        )

    repartitioned = vectors.repartition(
        get_shuffle_partitions(vectors.sparkSession), "id"
    )
    return checkpoint_to_shared_dir(
        repartitioned.select(
            "id",
            "n_rows",
            "vector",
            compute_filters("vector", "scope").alias("filters"),
        )
    )


def _compute_passed_filters(
    vectors: pa.Array, scopes: np.ndarray, filters_by_width: Mapping[int, CapFilters]
) -> pa.Array:
    values, offsets = _normalize_vectors(vectors)
    lengths = np.diff(offsets)
    row_indices, filters = [], []
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        unit_vectors = values[offsets[rows, None] + np.arange(length)]
        matched_rows, hashes = filters_by_width[code_width(length)].passed_by(
            unit_vectors
        )
        row_indices.append(rows[matched_rows])
        filters.append(mix(hashes ^ scopes[rows[matched_rows]]).view(np.int64))
    row_indices = np.concatenate(row_indices)
    filters = np.concatenate(filters)
    counts = np.bincount(row_indices, minlength=len(lengths))
    return list_array(
        filters[np.argsort(row_indices, kind="stable")], sizes_to_offsets(counts)
    )


def _verify_candidates(
    vectors: DataFrame, min_cosine: float, vectors_per_slice: int
) -> DataFrame:
    """Return the `id` and tile-local `n_links` and component `root` per tile and linked vector."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in iter_complete_tiles(batches):
            ids = table["id"].to_numpy()
            row_counts = table["n_rows"].to_numpy()
            n_links = np.zeros(len(ids), np.int64)
            roots = np.arange(len(ids))
            for tile, left, right in _iter_tile_edges(table, offsets, min_cosine):
                np.add.at(n_links[tile], left, row_counts[tile][right])
                np.add.at(n_links[tile], right, row_counts[tile][left])
                roots[tile] = tile.start + local_components(
                    left, right, tile.stop - tile.start
                )
            result = pa.record_batch(
                {"id": ids, "n_links": n_links, "root": ids[roots]}
            )
            yield result.filter(pa.array(n_links > 0))

    members = vectors.select(
        "id",
        explode("filters").alias("group"),
        lit(1).alias("size"),
        lit(True).alias("active"),
    )
    tiles = assign_tiles(members, vectors, vectors_per_slice)
    return checkpoint_to_shared_dir(
        map_batches(tiles, verify_tiles, "id long, n_links long, root long")
    )


def _iter_tile_edges(
    table: pa.Table, tile_offsets: np.ndarray, min_cosine: float
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's edges, emitting a pair only once, under its smallest shared filter."""
    values, offsets = _normalize_vectors(table["vector"])
    filters, filter_offsets = list_view(table["filters"])
    row_indices = sizes_to_segment_ids(np.diff(filter_offsets))
    is_smaller = filters < table["group"].to_numpy()[row_indices]
    filters = filters[is_smaller]
    row_indices = row_indices[is_smaller]
    is_left = table["is_left"].to_numpy()
    is_right = table["is_right"].to_numpy()
    for start, end in pairwise(tile_offsets.tolist()):
        unit_vectors = values[offsets[start] : offsets[end]].reshape(end - start, -1)
        left = np.flatnonzero(is_left[start:end])
        right = np.flatnonzero(is_right[start:end])
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        if is_left[start] and is_right[start]:
            is_similar &= left[:, None] < right
        if not is_similar.any():
            continue
        filter_slice = slice(*np.searchsorted(row_indices, [start, end]))
        filter_ids, columns = np.unique(filters[filter_slice], return_inverse=True)
        membership = np.zeros((end - start, len(filter_ids)), np.float32)
        membership[row_indices[filter_slice] - start, columns] = 1
        left_idx, right_idx = np.nonzero(
            is_similar & (membership[left] @ membership[right].T == 0)
        )
        if len(left_idx):
            yield slice(start, end), left[left_idx], right[right_idx]


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize vectors, first dividing by the maximum absolute value to avoid overflow."""
    values, offsets = list_view(vectors)
    values = values.astype(np.float64)
    lengths = np.diff(offsets)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values * values, offsets[:-1])), lengths
    )
    return values, offsets
