"""Test whether a token could be uniformly random in its encoding, using built-in Spark functions."""

import math
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    exp,
    get,
    greatest,
    least,
    length,
    lit,
    ltrim,
    position,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from blockflow.llm.expressions import let

# Alphabets of common key encodings, ordered from smallest to largest.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "lower_base32": "234567" + ascii_lowercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64_url": "-_" + digits + ascii_uppercase + ascii_lowercase,
    "mixed": "+/-_" + digits + ascii_uppercase + ascii_lowercase,
}

_CHAR_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
_CLASS_RUN_PATTERN = "|".join(f"{char_class}+" for char_class in _CHAR_CLASSES)


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet in `ENCODINGS` that contains all of the token's characters."""
    alphabets = lit(list(ENCODINGS.values()))
    return get(F.filter(alphabets, lambda alphabet: ltrim(token, alphabet) == ""), 0)


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return a struct of p-values under the null hypothesis that the token is uniformly random.

    `symbols` and `classes` are chi-squared tests on character and character class frequencies
    (digits, uppercase, lowercase and punctuation). `runs` tests the number of class transitions,
    and `serial` tests the correlation between the alphabet indices of adjacent characters.
    """
    class_probs = array(
        *(
            _count(alphabet, char_class) / length(alphabet)
            for char_class in _CHAR_CLASSES
        )
    )
    return let(
        class_probs,
        lambda probs: struct(
            _symbol_uniformity_p_value(token, alphabet).alias("symbols"),
            _class_uniformity_p_value(token, probs).alias("classes"),
            _runs_p_value(token, probs).alias("runs"),
            _serial_correlation_p_value(token, alphabet).alias("serial"),
        ),
    )


def combined_p_value(token: Column, alphabet: Column) -> Column:
    """Return the minimum p-value, using Bonferroni correction because the tests are dependent."""
    return let(
        run_randomness_tests(token, alphabet),
        lambda p: least(4 * least(p.symbols, p.classes, p.runs, p.serial), lit(1.0)),
    )


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Run Pearson's test with a three-moment chi-squared approximation, since counts are low."""
    n = length(token).cast("double")
    k = length(alphabet).cast("double")
    counts = transform(
        split(alphabet, ""), lambda symbol: n - length(replace(token, symbol))
    )
    statistic = _power_sum(counts, 2) * k / n - n
    variance = 2 * (k - 1) * (n - 1) / n
    scale = (2 * n + k - 6) / (2 * n)
    effective_dof = variance / (2 * scale * scale)
    return let(
        effective_dof,
        lambda dof: _chi_squared_tail(dof + (statistic - (k - 1)) / scale, dof),
    )


def _class_uniformity_p_value(token: Column, class_probs: Column) -> Column:
    """Run Pearson's test on character class counts, with half of Yates's continuity correction."""
    terms = []
    for i, char_class in enumerate(_CHAR_CLASSES):
        expected = length(token) * class_probs[i]
        deviation = greatest(
            F.abs(_count(token, char_class) - expected) - 0.25, lit(0.0)
        )
        terms.append(coalesce(try_divide(F.pow(deviation, 2), expected), lit(0.0)))
    dof = size(F.filter(class_probs, lambda prob: prob > 0)) - 1
    return _chi_squared_tail(reduce(add, terms), dof)


def _runs_p_value(token: Column, class_probs: Column) -> Column:
    n_pairs = length(token) - 1
    p_same = _power_sum(class_probs, 2)
    p_triple = _power_sum(class_probs, 3)
    variance = n_pairs * p_same * (1 - p_same) + 2 * (n_pairs - 1) * (
        p_triple - p_same * p_same
    )
    n_transitions = _count(token, _CLASS_RUN_PATTERN) - 1
    return 2 * _normal_tail(
        F.abs(n_transitions - n_pairs * (1 - p_same)) / sqrt(variance)
    )


def _serial_correlation_p_value(token: Column, alphabet: Column) -> Column:
    k = length(alphabet)
    n_pairs = length(token) - 1
    centred = transform(
        split(token, ""), lambda symbol: position(symbol, alphabet) - (k + 1) / 2
    )
    products = let(
        centred,
        lambda values: zip_with(
            F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), lambda a, b: a * b
        ),
    )
    return 2 * _normal_tail(
        F.abs(_power_sum(products, 1)) / ((k * k - 1) / 12 * sqrt(n_pairs))
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail by a cube-root transform (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z: Column) -> Column:
    """Approximate the normal upper tail within 0.3% for any `z` (Börjesson and Sundberg, 1979)."""

    def compute_tail(z: Column) -> Column:
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, compute_tail)


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _power_sum(values: Column, power: int) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + F.pow(value, power))
