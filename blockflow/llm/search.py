"""Exact top-k search by inner product, with MaxScore pruning over sharded inverted indexes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from blockflow.llm.arrays import list_view, sizes_to_segment_ids, run_offsets
from blockflow.llm.frames import is_finite_vector, deduplicate_by_id
from blockflow.runtime import get_shuffle_partitions

_LISTS_PER_PROBE = 4

# Posting lists covering at least this fraction of a shard's rows are also stored as dense arrays.
_DENSE_FRACTION = 0.25


def quantize_vectors(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """Convert dense vectors to `id, terms, weights`, quantizing each `x` to `floor(scale * x)`.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = col(vector_col)
    return vectors.filter(is_finite_vector(vector)).select(
        col(id_col).cast("long").alias("id"),
        transform(vector, lambda _, i: i).alias("terms"),
        transform(vector, lambda value: floor(value.cast("double") * scale)).alias(
            "weights"
        ),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    rows_per_shard: int = 16_384,
    queries_per_block: int = 8_192,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id, rank, id, score`.

    Both inputs are sparse vectors with an `id`, distinct integer `terms` and signed integer
    `weights`. Each task indexes one shard of candidates and runs one block of queries against it.
    Only the top `k` results per shard are shuffled for the final merge.

    Ties are broken by ascending id. If there are fewer than `k` candidates, all are returned. A
    candidate with no matching terms scores 0. Rows with nulls or mismatched array lengths are
    dropped, rows are deduplicated by id, and other columns are ignored. Either input may be empty.
    Raises an error if the weights are large enough for a score to overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        index = InvertedIndex(shard)
        (terms, offsets), (weights, _) = list_view(query_block["terms"]), list_view(
            query_block["weights"]
        )
        for row, query_id in enumerate(query_block["id"].to_pylist()):
            span = slice(offsets[row], offsets[row + 1])
            ids, scores = index.search(terms[span], weights[span], k + skip_own_id)
            hits = np.array([np.full(len(ids), query_id), ids, scores])
            results.append(hits[:, ids != query_id][:, :k] if skip_own_id else hits)
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "id", "score"]
        )

    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    n_blocks = queries.count() // queries_per_block + 1
    n_shards = candidates.count() // rows_per_shard + 1
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return (
        _partition_and_replicate(queries, ("block", n_blocks), ("shard", n_shards))
        .groupBy("shard", "block")
        .cogroup(
            _partition_and_replicate(
                candidates, ("shard", n_shards), ("block", n_blocks)
            ).groupBy("shard", "block")
        )
        .applyInArrow(search_shard, "query_id long, id long, score long")
        .select("query_id", row_number().over(rank_window).alias("rank"), "id", "score")
        .filter(col("rank") <= k)
    )


class InvertedIndex:
    """Inverted index over one shard of candidates.

    Each term has separate posting lists for positive and negative weights. One of the two can only
    lower a query's scores, so its upper bound is 0 and it rarely needs to be traversed.
    """

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("id")
        self.ids = rows["id"].to_numpy()
        (terms, offsets), (weights, _) = list_view(rows["terms"]), list_view(
            rows["weights"]
        )
        order = np.lexsort((weights > 0, terms))
        order = order[weights[order] != 0]
        self._rows = sizes_to_segment_ids(np.diff(offsets))[order]
        self._weights = weights[order]
        self._offsets = run_offsets(terms[order], self._weights > 0)
        self._terms = terms[order][self._offsets[:-1]]
        self._highest = np.maximum.reduceat(self._weights, self._offsets[:-1])
        self._lowest = np.minimum.reduceat(self._weights, self._offsets[:-1])
        self._by_row = {}
        for list_id in np.flatnonzero(
            np.diff(self._offsets) >= _DENSE_FRACTION * len(self.ids)
        ):
            rows, weights = self._postings(list_id)
            self._by_row[list_id] = np.zeros(len(self.ids), np.int64)
            self._by_row[list_id][rows] = weights

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` rows, in descending score order.

        Posting lists are traversed by descending upper bound while they are essential, that is,
        while an unseen row could still reach the threshold. The remaining lists are probed only
        for rows whose score upper bound meets the threshold.
        """
        list_ids, query_weights, suffix_bounds = self._by_bound(terms, weights)
        scores = np.zeros(len(self.ids), np.int64)
        seen = np.zeros(len(self.ids), bool)
        cursor, threshold = 0, np.iinfo(np.int64).min
        while cursor < len(list_ids) and suffix_bounds[cursor] >= threshold:
            rows, row_weights = self._postings(list_ids[cursor])
            np.add.at(scores, rows, query_weights[cursor] * row_weights)
            seen[rows] = True
            cursor += 1
            # Fully score the current top k to raise the threshold, doubling the interval each time.
            if cursor.bit_count() == 1 and len(scores) > k:
                top_rows = np.argpartition(-scores, k)[:k]
                full_scores = scores[top_rows] + self._probe(
                    top_rows, list_ids[cursor:], query_weights[cursor:]
                )
                threshold = max(threshold, full_scores.min())

        rows = np.flatnonzero(seen | (suffix_bounds[cursor] >= threshold))
        for start in range(cursor, len(list_ids), _LISTS_PER_PROBE):
            rows = rows[scores[rows] + suffix_bounds[start] >= threshold]
            probe_slice = slice(start, start + _LISTS_PER_PROBE)
            scores[rows] += self._probe(
                rows, list_ids[probe_slice], query_weights[probe_slice]
            )
        rows = rows[scores[rows] >= threshold]
        top_k = rows[np.argsort(-scores[rows], kind="stable")[:k]]
        return self.ids[top_k], scores[top_k]

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return list ids by descending bound, their query weights and the bounds' suffix sums."""
        list_ids = np.flatnonzero(np.isin(self._terms, terms[weights != 0]))
        term_order = np.argsort(terms)
        query_weights = weights[
            term_order[np.searchsorted(terms, self._terms[list_ids], sorter=term_order)]
        ]
        extremes = np.array([self._highest[list_ids], self._lowest[list_ids]])
        if np.abs(extremes * query_weights.astype(float)).max(axis=0).sum() >= 2.0**63:
            raise OverflowError("the weights are too large for scores of 64 bits")
        bounds = (extremes * query_weights).max(axis=0, initial=0)
        order = np.lexsort((-np.abs(query_weights), -bounds))
        suffix_bounds = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        return list_ids[order], query_weights[order], suffix_bounds

    def _postings(self, list_id: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self._offsets[list_id], self._offsets[list_id + 1])
        return self._rows[span], self._weights[span]

    def _probe(
        self, rows: np.ndarray, list_ids: np.ndarray, query_weights: np.ndarray
    ) -> np.ndarray:
        """Score `rows` against the given posting lists, using dense lookup or binary search."""
        partial_scores = np.zeros(len(rows), np.int64)
        for list_id, query_weight in zip(
            list_ids.tolist(), query_weights.tolist(), strict=True
        ):
            if list_id in self._by_row:
                partial_scores += query_weight * self._by_row[list_id][rows]
            else:
                posting_rows, weights = self._postings(list_id)
                indices = posting_rows.searchsorted(rows, "right") - 1
                partial_scores += (
                    query_weight * weights[indices] * (posting_rows[indices] == rows)
                )
        return partial_scores


def _clean_vectors(df: DataFrame) -> DataFrame:
    terms = col("terms")
    weights = col("weights").cast("array<long>")
    is_valid = (size(array_compact(terms)) == size(weights)) & (
        size(array_compact(weights)) == size(terms)
    )
    df = df.filter(terms.isNotNull() & is_valid)
    df = df.select(col("id").cast("long"), terms, weights.alias("weights"))
    return deduplicate_by_id(df, "id", "terms", "weights")


def _partition_and_replicate(
    df: DataFrame, partition_by: tuple[str, int], replicate_by: tuple[str, int]
) -> DataFrame:
    """Hash rows into `partition_by` and replicate them across `replicate_by`, each `(column, count)`."""
    return (
        df.withColumn(
            partition_by[0], pmod(xxhash64("id"), lit(partition_by[1])).cast("int")
        )
        .withColumn(
            replicate_by[0], explode(sequence(lit(0), lit(replicate_by[1] - 1)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "shard", "block")
    )
