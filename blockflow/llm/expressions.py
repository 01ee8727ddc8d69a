"""Column expression helpers for per-row array operations using built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_SCAN_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for reuse in `body`, since lambdas lack subexpression elimination."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sums or maxima of an array of non-negative integers.

    `aggregate` copies its accumulator at each step, so long arrays are processed in chunks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: concat(acc, array(combine(element_at(acc, -1), item))),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_SCAN_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE))

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(chunks, lambda chunk: aggregate(chunk, lit(0), combine))
        prefixes = F.slice(scan(totals, lit(0)), 1, size(chunks))
        return zip_with(
            chunks,
            prefixes,
            lambda chunk, prefix: F.slice(scan(chunk, prefix), 2, _SCAN_CHUNK_SIZE),
        )

    return flatten(let(let(values, split_into_chunks), scan_chunks))


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as `start, end, match` structs.

    Offsets are zero-based and measured in code points. Spark does not report match positions, so
    they are computed from cumulative match and gap lengths. Null text has no matches.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches,
            prefix_scan(strides, lambda total, stride: total + stride),
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), compute_spans)
