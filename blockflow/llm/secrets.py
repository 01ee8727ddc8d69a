"""Detect and redact credentials using regexes and randomness tests, without Python UDFs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    log10,
    log2,
    make_valid_utf8,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from blockflow.llm.expressions import let, find_match_spans, prefix_scan
from blockflow.llm.randomness import combined_p_value, infer_alphabet

# Regex for each kind of secret. The order here breaks ties between spans with the same start.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
MIN_ASSIGNED_LENGTH = 12
RANDOM_KIND = "random"

_CANDIDATE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_BINS_PER_DECADE = 100
_MIN_P_VALUE = 1e-20


def scan_secrets(
    documents: DataFrame, *, text_col: str = "text", false_discovery_rate: float = 0.02
) -> DataFrame:
    """Add a `secrets` array of `kind, start, end` spans (0-based code points), sorted by start.

    Matches of `PATTERNS` are reported regardless of randomness. Tokens of 20 or more characters
    with both letters and digits are reported as `random` unless `randomness.run_randomness_tests`
    rejects them as non-random. The false discovery rate applies to these rejections: for each
    length and alphabet, the expected fraction of rejected tokens that are actually random is at
    most `false_discovery_rate`. Spans of different kinds may overlap.

    Only a histogram of p-values is shuffled. Every row, including duplicates, is scanned in full
    and returned. Null or empty text has no spans. An existing `secrets` column is replaced and all
    other columns are preserved. Empty input produces empty output.
    """
    text = make_valid_utf8(text_col)
    thresholds = compute_fdr_thresholds(documents.select(text), false_discovery_rate)
    matches = {
        kind: find_match_spans(text, pattern) for kind, pattern in PATTERNS.items()
    }
    matches["assign"] = F.filter(
        matches["assign"],
        lambda span: length(regexp_extract(span.match, PATTERNS["assign"], 2))
        >= MIN_ASSIGNED_LENGTH,
    )
    matches[RANDOM_KIND] = F.filter(
        find_match_spans(text, _CANDIDATE_PATTERN),
        lambda span: _is_random(span.match, thresholds),
    )
    ranked = [
        _tag_spans(spans, kind, rank)
        for rank, (kind, spans) in enumerate(matches.items())
    ]
    spans = transform(sort_array(concat(*ranked)), lambda entry: entry.span)
    return documents.withColumn("secrets", spans)


def compute_fdr_thresholds(
    texts: DataFrame, false_discovery_rate: float
) -> dict[str, float]:
    """Compute the Benjamini-Hochberg p-value threshold for each stratum of tokens in `texts`.

    Tokens at or below the threshold are considered non-random. Statistical power grows with token
    length, so tokens are stratified by alphabet size and power-of-two length bucket. This stops
    large numbers of easily rejected long tokens from relaxing the threshold for short ones. There
    are at most about 200 strata.
    """
    tokens = texts.select(
        explode(regexp_extract_all(texts[0], lit(_CANDIDATE_PATTERN), 0)).alias("token")
    )
    p_value = greatest(col("tested.p_value"), lit(_MIN_P_VALUE))
    upper_edge = F.pow(10.0, ceil(log10(p_value) * _BINS_PER_DECADE) / _BINS_PER_DECADE)
    histogram = (
        tokens.filter(_is_candidate_key(col("token")))
        .select(_score_randomness(col("token")).alias("tested"))
        .groupBy(col("tested.stratum").alias("stratum"), upper_edge.alias("p_value"))
        .count()
    )
    window = Window.partitionBy("stratum")
    ecdf = F.sum("count").over(window.orderBy("p_value")) / F.sum("count").over(window)
    bins = histogram.withColumn("passes", col("p_value") <= ecdf * false_discovery_rate)
    return dict(
        bins.filter("passes").groupBy("stratum").agg(F.max("p_value")).collect()
    )


def redact(text: Column, spans: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace `spans` from `scan_secrets` with `placeholder`, merging overlapping or adjacent ones."""

    def build_redacted_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            indices = sequence(start, end - 1)
            substring = array_join(transform(indices, lambda i: chars[i]), "")
            return when(start < end, substring).otherwise("")

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = when(i > 0, get(max_ends, i - 1)).otherwise(0)
            is_new_range = (i == 0) | (span.start > prev_end)
            return when(
                is_new_range, concat(slice_text(prev_end, span.start), lit(placeholder))
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    max_ends = prefix_scan(spans.end, lambda acc, end: greatest(acc, end))
    redacted = let(
        split(make_valid_utf8(text), ""),
        lambda chars: let(max_ends, lambda ends: build_redacted_text(chars, ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _is_candidate_key(token: Column) -> Column:
    return token.rlike("[0-9]") & token.rlike("[A-Za-z]")


def _score_randomness(token: Column) -> Column:
    def score_token(alphabet: Column) -> Column:
        stratum = concat_ws(":", length(alphabet), floor(log2(length(token))))
        p_value = combined_p_value(token, alphabet)
        return struct(stratum.alias("stratum"), p_value.alias("p_value"))

    return let(infer_alphabet(token), score_token)


def _is_random(token: Column, thresholds: Mapping[str, float]) -> Column:
    threshold_map = map_from_arrays(
        lit(list(thresholds)).cast("array<string>"),
        lit(list(thresholds.values())).cast("array<double>"),
    )
    exceeds_threshold = let(
        _score_randomness(token),
        lambda score: score.p_value > coalesce(threshold_map[score.stratum], lit(0.0)),
    )
    return when(_is_candidate_key(token), exceeds_threshold).otherwise(False)


def _tag_spans(spans: Column, kind: str, rank: int) -> Column:
    def build_sort_entry(span: Column) -> Column:
        start = span.start.alias("start")
        tagged_span = struct(lit(kind).alias("kind"), start, span.end.alias("end"))
        return struct(start, lit(rank).alias("rank"), tagged_span.alias("span"))

    return transform(spans, build_sort_entry)
