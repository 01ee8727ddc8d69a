"""Strict conversions from JSON values, held as variants, to column types.

A plain cast would turn `"7"` and `7.9` into 7. These give null unless the JSON type is right.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    is_variant_null,
    length,
    lit,
    map_entries,
    map_from_entries,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from blockflow.functions.times import parse_minute_timestamp

_MAX_EXTRACT_DEPTH = 12


def is_missing_or_null(value: Column) -> Column:
    """Whether a field is missing or holds JSON null."""
    return value.isNull() | is_variant_null(value)


def json_integer(value: Column, sql_type: str) -> Column:
    """A number written without point, exponent or quotes that fits `sql_type`."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(sql_type))


def json_text(value: Column, max_length: int | None = None) -> Column:
    """A string, kept exactly, of at most `max_length` characters."""
    text = value.try_cast("string")
    fits = schema_of_variant(value) == "STRING"
    if max_length is not None:
        fits &= length(text) <= max_length
    return when(fits, text)


def json_minute(value: Column) -> Column:
    """A string holding a real time written like `2024-01-05T13:30Z`."""
    return parse_minute_timestamp(value.try_cast("string"))


def flatten_json(value: Column) -> Column:
    """An object's leaves at any depth, as a map from dotted name to text. Lists stay whole.

    Anything but an object has none. Of leaves whose dotted names clash, the shallowest counts.
    """

    def members(prefix: Column, parent: Column) -> Column:
        return transform(
            map_entries(parent.try_cast("map<string, variant>")),
            lambda member: struct(
                concat(prefix, member.key).alias("key"), member.value.alias("value")
            ),
        )

    def open_one_level(leaves: Column, _: Column) -> Column:
        def opened(leaf: Column) -> Column:
            return coalesce(
                members(concat(leaf.key, lit(".")), leaf.value), array(leaf)
            )

        return flatten(transform(leaves, opened))

    def as_map(leaves: Column) -> Column:
        def is_last_of_its_name(leaf: Column, place: Column) -> Column:
            return ~array_contains(
                F.slice(leaves.key, place + 2, size(leaves)), leaf.key
            )

        unique = map_from_entries(F.filter(leaves, is_last_of_its_name))
        return transform_values(unique, lambda _, leaf: leaf.cast("string"))

    most_levels = regexp_count(to_json(value), lit(r":\{"))
    top = coalesce(members(lit(""), value), array())
    return aggregate(array_repeat(lit(0), most_levels), top, open_one_level, as_map)


def extract_raw_element(body: Column, path: str, place: Column) -> Column:
    """Cut an array's element out of well-formed JSON, character for character.

    `path` is `$` or `$.name`. Parsing would lose what matters in a quarantine, such as the point
    in `151.0`. Gives null where `_DEEPEST_CUT` is exceeded or the name is written with escapes.
    """
    string = r'"(?:[^"\\]++|\\.)*+"'
    container = "(?!)"
    for _ in range(_MAX_EXTRACT_DEPTH):
        container = rf'[\[{{](?:{string}|[^"\[\]{{}}]++|{container})*+[\]}}]'
    value = rf'(?:{string}|{container}|[^"\[\]{{}},\s]++)'
    if path != "$":
        members = regexp_extract_all(
            body, lit(rf"\G\s*[{{,]\s*({string}\s*:\s*{value})"), 1
        )
        # JSON holds no raw control character, so one can mark where each member begins.
        marked = concat(lit("\x01"), array_join(members, "\x01"))
        body = regexp_extract(marked, rf'(?s)\A.*\x01"\Q{path[2:]}\E"\s*:([^\x01]*)', 1)
    return get(regexp_extract_all(body, lit(rf"\G\s*[\[,]\s*({value})"), 1), place)
