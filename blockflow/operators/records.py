"""Parse raw HTTP responses into typed rows: classify, explode, flatten, rename and cast.

Each body is parsed once, in the JVM, and no step requires a shuffle. Invalid input produces a row
describing the error instead of failing the job.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    lit,
    posexplode_outer,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from blockflow.functions.evaluation import evaluate_once
from blockflow.functions.json_values import extract_raw_element, is_missing_or_null
from blockflow.schemas import HTTP_EXCHANGE_SCHEMA
from blockflow.sources.services import is_http_ok

# Quarantine schema for failed responses (`body`) and invalid records (`pos`, `record`).
REJECTION_SCHEMA = {
    **HTTP_EXCHANGE_SCHEMA,
    "pos": "int",
    "record": "string",
    "reason": "string",
}


@dataclass(frozen=True)
class Field:
    """A record field: its dotted source name, target column and type conversion."""

    wire_name: str
    column: str
    convert: Callable[[Column], Column]
    required: bool = False


@dataclass(frozen=True)
class RecordFormat:
    """The JSON path to the record array in a response body, and the fields of each record."""

    path: str
    fields: Sequence[Field]

    @property
    def columns(self) -> list[str]:
        """The names of the typed output columns."""
        return [field.column for field in self.fields]

    @property
    def renames(self) -> dict[str, str]:
        """The mapping from source field names to column names."""
        return {field.wire_name: field.column for field in self.fields}

    @property
    def record_type(self) -> str:
        """The DDL of the nested struct used to parse a record, with variant leaf values."""
        return _build_struct_ddl(self.renames)

    def only(self, *columns: str) -> "RecordFormat":
        """Return a copy of this format restricted to the given columns."""
        return RecordFormat(
            self.path, [field for field in self.fields if field.column in columns]
        )


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add `document`: `body` parsed as a variant, or null unless it is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the body is
    wrapped in an array followed by its own hash, and accepted only if the second element matches.
    Also configures the session to allow duplicate object keys; the last value takes precedence.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body_hash = xxhash64("body")
    wrapped_body = try_parse_json(
        concat(lit("["), "body", lit(","), body_hash.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get("sealed", "$[1]", "bigint") == body_hash
    document = when(is_single_value, try_variant_get("sealed", "$[0]", "variant"))
    parsed = responses.withColumn("sealed", wrapped_body)
    return parsed.select(*responses.columns, evaluate_once(document=document))


def classify_responses(
    responses: DataFrame, path: str, record_type: str = "variant"
) -> DataFrame:
    """Add each response's `outcome`, and its array of `records` if it is usable.

    The outcome is `request_error`, `malformed_json`, `no_data`, or the usable `empty` or `ok`.
    """
    records = try_variant_get("document", path, f"array<{record_type}>")
    outcome = (
        when(~is_http_ok(), "request_error")
        .when(col("document").isNull(), "malformed_json")
        .when(col("records").isNull(), "no_data")
        .when(array_size("records") == 0, "empty")
        .otherwise("ok")
    )
    return (
        with_parsed_body(responses)
        .select("*", evaluate_once(records=when(is_http_ok(), records)))
        .withColumn("outcome", outcome)
        .drop("document")
    )


def is_usable() -> Column:
    """Return whether a classified response contains a record array, even an empty one."""
    return col("outcome").isin("ok", "empty")


def explode_records(classified: DataFrame) -> DataFrame:
    """Explode `records` into `pos` and `record`; both are null for responses with no records."""
    exploded = classified.select(
        "*", posexplode_outer("records").alias("pos", "record")
    )
    return exploded.drop("records")


def flatten(df: DataFrame, column: str = "record") -> DataFrame:
    """Add a column per leaf of a nested struct, named by dotted path. Arrays are not exploded."""
    return df.select(
        "*", *_iter_leaf_columns(col(column), df.schema[column].dataType, ())
    )


def cast_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast each field to its target type, and record the first invalid field's name in `fault`.

    A value that fails to cast becomes null; the record's other values are preserved.
    """
    cast_exprs = {
        f"typed_{field.column}": field.convert(col(field.column)) for field in fields
    }
    field_errors = [
        when(
            col(name).isNull()
            & (~is_missing_or_null(col(field.column)) | field.required),
            field.wire_name.rpartition(".")[2],
        )
        for name, field in zip(cast_exprs, fields)
    ]
    columns = [field.column for field in fields]
    return (
        df.select("*", evaluate_once(**cast_exprs))
        .withColumn("fault", coalesce(*field_errors))
        .drop(*columns)
        .withColumnsRenamed(dict(zip(cast_exprs, columns)))
    )


def validate_responses(responses: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Parse and validate responses for use with `get_valid_records` and `get_rejections`.

    Raw text is retained only for diagnosing failures: `body` for unusable responses, and `record`
    for invalid records. `record` holds the record exactly as received, or the whole body if it is
    nested too deeply to extract.
    """
    records = explode_records(
        classify_responses(responses, record_format.path, record_format.record_type)
    )
    renamed = flatten(records).withColumnsRenamed(record_format.renames)
    body = col("body")
    raw_record = coalesce(
        extract_raw_element(body, record_format.path, col("pos")), body
    )
    is_invalid = col("pos").isNotNull() & col("fault").isNotNull()
    return cast_fields(renamed, record_format.fields).withColumns(
        {"record": when(is_invalid, raw_record), "body": when(~is_usable(), body)}
    )


def is_valid_record() -> Column:
    """Return whether a row is a record that passed schema validation."""
    return col("pos").isNotNull() & col("fault").isNull()


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed schema validation."""
    return validated.filter(is_valid_record())


def get_rejections(validated: DataFrame) -> DataFrame:
    """Return the unusable responses and invalid records, each with a rejection `reason`."""
    reason = when(~is_usable(), col("outcome")).when(
        col("pos").isNotNull(), concat(lit("invalid_"), "fault")
    )
    return validated.withColumn("reason", reason).filter(col("reason").isNotNull())


def _build_struct_ddl(dotted_names: Iterable[str]) -> str:
    children: dict[str, list[str]] = {}
    for dotted_name in dotted_names:
        name, _, subpath = dotted_name.partition(".")
        children.setdefault(name, []).extend([subpath] if subpath else [])
    field_ddls = (
        f"`{name}`: {_build_struct_ddl(subpaths) if subpaths else 'variant'}"
        for name, subpaths in children.items()
    )
    return f"struct<{', '.join(field_ddls)}>"


def _iter_leaf_columns(
    column: Column, data_type: DataType, path: tuple[str, ...]
) -> Iterator[Column]:
    if not isinstance(data_type, StructType):
        yield column.alias(".".join(path))
        return
    for field in data_type.fields:
        yield from _iter_leaf_columns(
            column.getField(field.name), field.dataType, (*path, field.name)
        )
