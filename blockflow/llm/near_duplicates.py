"""Group near-duplicate documents using ProbMinHash, LSH banding, and exact verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    make_valid_utf8,
    max_by,
    struct,
    when,
)

from blockflow.llm.arrays import (
    byte_lengths,
    chunk_bounds,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from blockflow.llm.components import connected_components, relabel_with_components
from blockflow.llm.frames import filter_by_ids, join_salted, deduplicate_by_id
from blockflow.llm.probminhash import (
    Bags,
    hash_bands,
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from blockflow.llm.tiles import assign_tiles, iter_complete_tiles
from blockflow.llm.workers import map_batches
from blockflow.runtime import checkpoint_to_shared_dir

# Prevents floating-point rounding from dropping pairs that are exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9

# Fixed per-document overhead in bytes, so that slices and chunks of very short texts stay bounded.
_BASE_SIZE = 1_024


def group_near_duplicates(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    bands: int = 32,
    rows_per_band: int = 5,
    slice_bytes: int = 2 << 20,
) -> DataFrame:
    """Cluster near-duplicates and return each document's id, `class_id` and `kept` flag.

    `class_id` is the smallest id in the document's connected component, and `kept` is true for
    the document with that id. Two documents are connected if their signatures match in a band and
    the probability Jaccard similarity of their lowercased, count-weighted shingles is at least
    `min_similarity`. With the defaults, LSH misses a pair at that threshold with probability 3e-6.

    Exact duplicates are collapsed before banding. Members of each LSH bucket are first compared
    with its pivot (the smallest id), which connects large clusters in linear time. Members still
    in different components are then compared pairwise in tiles of bounded size, so no bucket is
    truncated and no match is dropped.

    A text shorter than one shingle matches texts with the same words, so empty texts form one
    cluster. Each null text gets its own cluster, and texts are never truncated. Rows with a null
    id are dropped, duplicate ids keep the maximum text value, and other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    docs = documents.select(
        col(id_col).cast("long").alias("id"), make_valid_utf8(text_col).alias("text")
    )
    docs = deduplicate_by_id(docs, "id", "text")
    hashed_docs = checkpoint_to_shared_dir(
        _compute_lsh_buckets(docs, shingle_words, bands, rows_per_band)
    )
    unique_docs = checkpoint_to_shared_dir(
        hashed_docs.groupBy("content").agg(
            F.min("id").alias("id"),
            count("*").alias("n_rows"),
            F.max("size").alias("size"),
            first("buckets").alias("buckets"),
        )
    )
    members = _bucket_members(unique_docs)
    texts = checkpoint_to_shared_dir(
        filter_by_ids(docs, members.select("id").distinct(), "left_semi")
    )
    verifier = _CandidateVerifier(
        texts, shingle_words, min_similarity - _ROUNDING_TOLERANCE, slice_bytes
    )

    members = members.withColumn("component", col("id"))
    is_pivot = col("id") == col("pivot")
    pivot_groups = members.select(
        col("pivot").alias("group"), "id", "size", "component", is_pivot.alias("active")
    )
    pivot_components = connected_components(
        verifier.links(checkpoint_to_shared_dir(pivot_groups.distinct()))
    )
    unresolved = _group_unresolved_buckets(
        checkpoint_to_shared_dir(
            relabel_with_components(
                members.filter(~is_pivot), "component", pivot_components
            )
        )
    )
    remaining_edges = verifier.links(verifier.without_loners(unresolved))
    components = connected_components(pivot_components.union(remaining_edges))

    clusters = unique_docs.select("content", "n_rows", col("id").alias("class_id"))
    clusters = checkpoint_to_shared_dir(
        relabel_with_components(clusters, "class_id", components)
    )
    return join_salted(
        hashed_docs.select("id", "content"), clusters, "content", spread_by="id"
    ).select(
        col("id").alias(id_col),
        "class_id",
        (col("id") == col("class_id")).alias("kept"),
    )


def _compute_lsh_buckets(
    docs: DataFrame, shingle_words: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Compute each document's weighted-shingle digest, size, and LSH bucket for every band."""

    def hash_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = byte_lengths(batch["text"]).astype(np.int64) + _BASE_SIZE
            for start, end in chunk_bounds(sizes):
                bags = build_shingle_bags(batch["text"][start:end], shingle_words)
                buckets = hash_bands(
                    compute_signatures(bags, bands * rows_per_band), bands
                )
                serialized_bags = (b"".join(bags.of(row)) for row in range(end - start))
                yield pa.record_batch(
                    {
                        "id": batch["id"][start:end],
                        "has_text": batch["text"][start:end].is_valid(),
                        "content": pa.array(
                            map(xxhash.xxh3_128_digest, serialized_bags), pa.binary()
                        ),
                        "size": sizes[start:end],
                        "buckets": list_array(
                            buckets.ravel(), bands * np.arange(len(buckets) + 1)
                        ),
                    }
                )

    schema = "id long, has_text boolean, content binary, size long, buckets array<long>"
    has_text = col("has_text")
    id_bytes = col("id").cast("string").cast("binary")
    return map_batches(docs, hash_documents, schema).select(
        "id",
        "size",
        when(has_text, col("content")).otherwise(id_bytes).alias("content"),
        when(has_text, col("buckets")).alias("buckets"),
    )


def _bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's smallest id as `pivot`."""
    members = unique_docs.select("id", "size", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("n_rows"), F.min("id").alias("pivot")
    )
    shared_buckets = checkpoint_to_shared_dir(buckets.filter(col("n_rows") > 1))
    return checkpoint_to_shared_dir(
        join_salted(members, shared_buckets, "bucket", spread_by="id").drop("n_rows")
    )


def _group_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Convert buckets that span multiple components into groups for `assign_tiles`.

    Buckets with the same largest component are merged into one group, so each text is shuffled
    once rather than once per band. Members of that component are marked inactive because they
    do not need to be compared with each other again.
    """
    buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("n_components"),
            F.sum("count").alias("n_rows"),
            max_by("component", struct("count", "component")).alias("group"),
        )
    )
    unresolved_buckets = checkpoint_to_shared_dir(
        buckets.filter(col("n_components") > 1)
    )
    is_active = col("component") != col("group")
    return checkpoint_to_shared_dir(
        join_salted(members, unresolved_buckets, "bucket", spread_by="id")
        .select("group", "id", "size", "component", is_active.alias("active"))
        .distinct()
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidates by exact similarity, using the `texts` of documents sharing a bucket."""

    texts: DataFrame
    shingle_words: int
    threshold: float
    slice_bytes: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges between components that connect all similar members of each group."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, offsets in iter_complete_tiles(batches):
                member_columns = [
                    table[name].to_numpy()
                    for name in ("component", "is_left", "is_right")
                ]
                for start_tile, end_tile in chunk_bounds(
                    segment_sums(byte_lengths(table["text"]), offsets)
                ):
                    base_offset, edges = offsets[start_tile], []
                    texts = table["text"][
                        base_offset : offsets[end_tile]
                    ].combine_chunks()
                    bags = build_shingle_bags(texts, shingle_words)
                    for start, end in pairwise(offsets[start_tile : end_tile + 1]):
                        tile = bags.between(start - base_offset, end - base_offset)
                        edges += _merge_tile_components(
                            tile,
                            *(column[start:end] for column in member_columns),
                            threshold,
                        )
                    endpoints = np.array(edges, np.int64).reshape(-1, 2)
                    yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})

        return map_batches(
            assign_tiles(members, self.texts, self.slice_bytes),
            verify_tiles,
            "a long, b long",
        )

    def without_loners(self, members: DataFrame) -> DataFrame:
        """Prune documents that cannot have a match from groups that span multiple slices.

        Shared boilerplate fills buckets with otherwise dissimilar documents. Similarity is bounded
        above by the fraction of a document's shingles that also occur in other components. That
        bound takes one aggregation to compute, whereas the tile count is quadratic in group size.
        """
        active_bytes = F.sum(when(col("active"), col("size")))
        groups = members.groupBy("group").agg(
            count("*").alias("n_rows"), active_bytes.alias("load")
        )
        large_groups = checkpoint_to_shared_dir(
            groups.filter(col("load") > self.slice_bytes)
        )
        if not large_groups.count():
            return members
        large_group_members = checkpoint_to_shared_dir(
            join_salted(members, large_groups, "group", spread_by="id")
        )
        shingles = checkpoint_to_shared_dir(
            self._shingles(large_group_members.select("id", "component").distinct())
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            count("*").alias("n_rows"),
            (F.min("component") < F.max("component")).alias("common"),
        )
        candidates = (
            join_salted(
                shingles,
                checkpoint_to_shared_dir(shingle_stats.filter("common")),
                "shingle",
                spread_by="id",
            )
            .groupBy("id")
            .agg(F.sum("share").alias("share"))
            .filter(col("share") >= self.threshold)
        )
        non_candidates = large_group_members.join(candidates, "id", "left_anti")
        return checkpoint_to_shared_dir(
            members.join(non_candidates, ["group", "id"], "left_anti")
        )

    def _shingles(self, documents: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in chunk_bounds(byte_lengths(batch["text"])):
                    bags = build_shingle_bags(batch["text"][start:end], shingle_words)
                    row_indices = start + sizes_to_segment_ids(np.diff(bags.offsets))
                    yield (
                        batch.select(["id", "component"])
                        .take(row_indices)
                        .append_column(
                            "shingle", pa.array(bags.shingles.view(np.int64))
                        )
                        .append_column("share", pa.array(_normalize_weights(bags)))
                    )

        schema = "id long, component long, shingle long, share double"
        return map_batches(documents.join(self.texts, "id"), explode_shingles, schema)


def _merge_tile_components(
    bags: Bags,
    components: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Merge components connected by a similar pair in the tile, yielding one edge per merge.

    If two bags have fractions `a` and `b` of their weight on shared shingles, their similarity is
    at most `1 / (1 / a + 1 / b - 1)`. This bound is exact when no shingle repeats, and its
    computation is vectorized over the right side of the tile.
    """
    components = components.copy()
    weights = _normalize_weights(bags)
    sizes = np.diff(bags.offsets)
    shingle_ids = (
        pa.array(bags.shingles).dictionary_encode().indices.to_numpy().astype(np.intp)
    )
    doc_frequencies = np.bincount(shingle_ids)
    is_candidate = (
        segment_sums(weights * (doc_frequencies[shingle_ids] > 1), bags.offsets)
        >= threshold
    )
    right_rows = np.flatnonzero(is_right & is_candidate)
    flat_indices = concat_ranges(bags.offsets[right_rows], sizes[right_rows])
    offsets = sizes_to_offsets(sizes[right_rows])
    right_shingle_ids = shingle_ids[flat_indices]
    right_weights = weights[flat_indices]
    dense_weights = np.zeros(len(doc_frequencies))
    for left_row in np.flatnonzero(is_left & is_candidate):
        in_other_component = components[right_rows] != components[left_row]
        if not in_other_component.any():
            continue
        left_span = slice(bags.offsets[left_row], bags.offsets[left_row + 1])
        dense_weights[shingle_ids[left_span]] = weights[left_span]
        shared_weights = dense_weights[right_shingle_ids]
        dense_weights[shingle_ids[left_span]] = 0
        a = segment_sums(shared_weights, offsets)
        b = segment_sums(right_weights * (shared_weights > 0), offsets)
        for right_row in right_rows[
            in_other_component & (a * b > threshold * (a + b - a * b))
        ]:
            left_component = components[left_row]
            right_component = components[right_row]
            if (
                left_component != right_component
                and probability_jaccard(bags.of(left_row), bags.of(right_row))
                >= threshold
            ):
                components[components == right_component] = left_component
                yield left_component, right_component


def _normalize_weights(bags: Bags) -> np.ndarray:
    return bags.weights / np.repeat(
        segment_sums(bags.weights, bags.offsets), np.diff(bags.offsets)
    )
