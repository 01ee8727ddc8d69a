"""Flatten JSON records with an unknown schema.

Records can be nested to any depth, and duplicate leaf names resolve to the last value. Spark's JSON
functions neither recurse nor preserve key order, so a small Python UDF traverses each body.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    col,
    inline,
    inline_outer,
    map_from_arrays,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from blockflow.functions.json_text import dump, parse
from blockflow.runtime import limit_batch_bytes
from blockflow.sources.services import is_http_ok

LOADED = "loaded"

_LEAF_TYPE = pa.struct(
    {
        "field": pa.string(),
        "kind": pa.string(),
        "text": pa.string(),
        "length": pa.int32(),
    }
)
_RECORDS_TYPE = pa.list_(
    pa.struct(
        {"outcome": pa.string(), "pos": pa.int32(), "leaves": pa.list_(_LEAF_TYPE)}
    )
)

# Leaves use dozens of times more memory as Python objects than as JSON text.
_CHUNK_CHARACTERS = 1 << 17


def flatten_responses(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return a row with `pos` and `leaves` for each object in a body's top-level or `data` array.

    Each leaf has a dotted `field` path and a `kind`: `string`, `number`, `boolean`, `list` or `null`.
    Its `text` is the raw value for strings and JSON otherwise; lists also have a `length`. Every
    row includes its response's `outcome`: `request_error`, `malformed_json`, `no_data` or `loaded`.
    A response with no records still produces one row to report its outcome.
    """
    limit_batch_bytes(responses.sparkSession)
    parse_udf = arrow_udf(batch_records, from_arrow_type(_RECORDS_TYPE))
    # With plain `inline`, Spark would add an empty-array filter and parse each body twice.
    records = responses.select(
        "*", inline_outer(parse_udf(when(is_http_ok(), col("body"))))
    )
    outcome = when(is_http_ok(), col("outcome")).otherwise("request_error")
    return records.select(*extra_cols, outcome.alias("outcome"), "pos", "leaves")


def explode_leaves(records: DataFrame) -> DataFrame:
    """Explode each record into one row per leaf."""
    return records.select("*", inline("leaves")).drop("leaves")


def infer_field_types(leaves: DataFrame, *keys: str) -> DataFrame:
    """Infer the narrowest `sql_type` that fits each field's values, using string for mixed types."""
    is_integer = col("text").try_cast("bigint").isNotNull()

    def all_non_null_match(condition: Column) -> Column:
        return bool_and(when(col("kind") != "null", condition))

    is_number = col("kind") == "number"
    sql_type = (
        when(all_non_null_match(is_number & is_integer), "bigint")
        .when(all_non_null_match(is_number), "double")
        .when(all_non_null_match(col("kind") == "boolean"), "boolean")
        .otherwise("string")
    )
    return leaves.groupBy(*keys, "field").agg(sql_type.alias("sql_type"))


def pivot_fields(
    records: DataFrame, record_key: Sequence[str], types: Mapping[str, str]
) -> DataFrame:
    """Pivot each field in `types` into its own column. Lists are kept as JSON strings."""
    mapped = records.withColumn("texts", map_from_arrays("leaves.field", "leaves.text"))
    values = [col("texts")[field].cast(sql_type) for field, sql_type in types.items()]
    return mapped.select(*record_key, *values).toDF(
        *_deduplicate_column_names([*record_key, *types])
    )


def batch_records(bodies: pa.Array) -> pa.Array:
    """Apply `parse_body_records` to each body, converting to Arrow in chunks to limit memory use."""
    chunks, buffer, buffered_chars = [], [], 0
    for body in bodies:
        text = body.as_py() or ""
        buffer.append(parse_body_records(text))
        buffered_chars += len(text)
        if buffered_chars >= _CHUNK_CHARACTERS:
            chunks.append(pa.array(buffer, _RECORDS_TYPE))
            buffer, buffered_chars = [], 0
    return pa.concat_arrays([*chunks, pa.array(buffer, _RECORDS_TYPE)])


def parse_body_records(body: str | None) -> list[dict]:
    """Parse a body into flattened records, or a single outcome-only entry if there are none."""
    try:
        document = parse(body or "")
    except ValueError:
        return [{"outcome": "malformed_json"}]
    elements = document.get("data") if isinstance(document, dict) else document
    if not isinstance(elements, list):
        return [{"outcome": "no_data"}]
    records = [
        {
            "pos": pos,
            "leaves": [
                _describe_leaf(*leaf) for leaf in dict(_iter_leaves(record)).items()
            ],
        }
        for pos, record in enumerate(elements)
        if isinstance(record, dict)
    ]
    return [{"outcome": LOADED, **record} for record in records or [{}]]


def _iter_leaves(record: dict) -> Iterator[tuple[str, object]]:
    path, stack = [], [iter(record.items())]
    while stack:
        for name, value in stack[-1]:
            if isinstance(value, dict):
                path.append(name)
                stack.append(iter(value.items()))
                break
            yield _replace_lone_surrogates(".".join([*path, name])), value
        else:
            stack.pop()
            del path[-1:]


def _describe_leaf(field: str, value: object) -> dict:
    leaf = {"field": field}
    if value is None:
        return {**leaf, "kind": "null"}
    if isinstance(value, str):
        return {**leaf, "kind": "string", "text": _replace_lone_surrogates(value)}
    text = _replace_lone_surrogates(dump(value))
    if isinstance(value, list):
        return {**leaf, "kind": "list", "text": text, "length": len(value)}
    return {
        **leaf,
        "kind": "boolean" if isinstance(value, bool) else "number",
        "text": text,
    }


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with `?`, since JSON can escape them but UTF-8 cannot encode them."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to empty or duplicate names, comparing case-insensitively as Spark does."""
    seen, unique_names = {""}, []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names
