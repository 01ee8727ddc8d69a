"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline_outer, struct


def evaluate_once(**columns: Column) -> Column:
    """Project the named columns so that each is evaluated exactly once per row.

    Predicate pushdown inlines a projection's expressions into the filter, so a string would be
    re-parsed for every predicate on the result. Filters on a generator's output are not pushed
    down, so the columns are wrapped in a generator that yields exactly one row.
    """
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    return inline_outer(array(struct_col))
