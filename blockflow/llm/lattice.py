"""Segment words into subword pieces by building and decoding a lattice with DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    flatten,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from blockflow.llm.vocabulary import POSITION_SHIFT, Vocabulary

# Extra cost of an out-of-vocabulary character over the least likely piece in a unigram model.
_UNKNOWN_PENALTY = 10.0

# Sentinel that terminates every merge list, so a longer list sorts before any of its prefixes.
_NO_MORE_MERGES = 2**63 - 1


def segment_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the token `ids` of each word's lowest-cost segmentation.

    Rows must be distinct, and `word` must be short, non-empty and normalized. Every substring up
    to the maximum piece length is joined to the piece table, whose size is fixed by the model.
    The matches form the lattice edges, and Viterbi decoding runs as an aggregate over character
    positions. Out-of-vocabulary characters use byte fallback.
    """
    pieces = words.sparkSession.createDataFrame(vocabulary.pieces)
    max_piece_len = max(map(len, vocabulary.pieces["piece"].to_pylist()))
    if isinstance(pieces.schema["cost"].dataType, ArrayType):
        start_cost, extend_cost = array(lit(_NO_MORE_MERGES)), _pool_merges
        unknown_cost = array().cast("array<long>")
    else:
        start_cost, extend_cost = lit(0.0), _add_costs
        unknown_cost = lit(
            max(vocabulary.pieces["cost"].to_pylist()) + _UNKNOWN_PENALTY
        )

    length = F.length("word")
    start = col("start")
    end = col("end")
    edge = struct(start, end, coalesce("cost", unknown_cost).alias("cost"), "piece_id")
    lattices = (
        words.withColumn("start", explode(sequence(lit(0), length - 1)))
        .withColumn(
            "end", explode(sequence(start + 1, least(length, start + max_piece_len)))
        )
        .withColumn("piece", col("word").substr(start + 1, end - start))
        .join(broadcast(pieces), "piece", "left")
        .filter(col("piece_id").isNotNull() | (end == start + 1))
        .groupBy(*words.columns)
        .agg(collect_list(edge).alias("edges"))
    )

    def forward_step(best: Column, position: Column) -> Column:
        candidates = transform(
            F.filter("edges", lambda edge: edge.end == position),
            lambda edge: _step(
                extend_cost(best[edge.start].cost, edge), edge.start, edge.piece_id
            ),
        )
        return array_append(best, array_min(candidates))

    def backtrack(best: Column) -> Column:
        def backward_step(path: Column, position: Column) -> Column:
            step = best[position]
            fallback_ids = _byte_fallback_ids(
                col("word").substr(position, lit(1)), vocabulary
            )
            ids = _if_else(step.piece_id.isNull(), fallback_ids, array(step.piece_id))
            extended_path = _suffix_struct(step.start, _concat_arrays(ids, path.ids))
            return _if_else(position == path.start, extended_path, path)

        empty_path = _suffix_struct(length, array().cast("array<int>"))
        return aggregate(sequence(length, lit(1)), empty_path, backward_step).ids

    initial_state = array(_step(start_cost, lit(0), lit(0)))
    ids = aggregate(sequence(lit(1), length), initial_state, forward_step, backtrack)
    return lattices.select(*words.columns, ids.alias("ids"))


def _step(cost: Column, start: Column, piece_id: Column) -> Column:
    return struct(cost.alias("cost"), start.alias("start"), piece_id.alias("piece_id"))


def _suffix_struct(start: Column, ids: Column) -> Column:
    return struct(start.alias("start"), ids.alias("ids"))


def _add_costs(cost: Column, edge: Column) -> Column:
    return cost + edge.cost


def _pool_merges(merges: Column, edge: Column) -> Column:
    offset = shiftleft(edge.start.cast("long"), POSITION_SHIFT)
    combined = sort_array(
        _concat_arrays(merges, transform(edge.cost, lambda merge: merge + offset))
    )
    return _if_else(size(edge.cost) > 0, combined, merges)


def _if_else(condition: Column, then: Column, otherwise: Column) -> Column:
    """Call SQL `if`, which is cheaper than `when` inside lambdas, where codegen does not apply."""
    return call_function("if", condition, then, otherwise)


def _concat_arrays(first: Column, second: Column) -> Column:
    """Concatenate two arrays with `flatten`, which is cheaper than `concat` inside lambdas."""
    return flatten(array(first, second))


def _byte_fallback_ids(character: Column, vocabulary: Vocabulary) -> Column:
    byte_ids = lit(vocabulary.byte_ids)
    hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
    return transform(
        hex_bytes, lambda hex_byte: byte_ids[conv(hex_byte, 16, 10).cast("int")]
    )
