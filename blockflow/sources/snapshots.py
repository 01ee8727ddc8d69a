"""Read CSV snapshots: a 0-based row number followed by a block's six fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    trim,
    when,
)

from blockflow.folders import Location
from blockflow.functions.evaluation import evaluate_once
from blockflow.functions.times import parse_minute_timestamp
from blockflow.runtime import batched_listing, get_shuffle_partitions
from blockflow.schemas import Schema, to_ddl, create_empty_df
from blockflow.sources.feeds import MAX_INDEX_LENGTH, STATS_FEED

# The row number column has an empty header.
HEADER_FIELDS = ("", *STATS_FEED.renames)
SNAPSHOT_COLUMNS = ("row_index", *STATS_FEED.columns)

# RFC 4180: quotes inside a field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_NUMERIC_COLUMNS = ("intensity_max", "intensity_average", "intensity_min")
_CSV_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_CSV_LINE_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(SNAPSHOT_COLUMNS) - 1}}}\z"
)


def read_lines(
    spark: SparkSession, path: str, partition_schema: Schema, whole_files: bool = False
) -> DataFrame:
    """Read the files under `path` into a `line` column, along with their partition columns."""
    schema = {"line": "string", **partition_schema}
    if not Location(spark, path).has_data():
        return create_empty_df(spark, schema)
    with batched_listing(spark):
        if not whole_files:
            return spark.read.schema(to_ddl(schema)).text(path)
        files_df = spark.read.load(
            path, "binaryFile", f"{_BINARY_FILE_SCHEMA}, {to_ddl(partition_schema)}"
        )
    # Coalesce, or Spark would launch a task for every few dozen files, however small they are.
    contents_df = files_df.select(
        col("content").cast("string").alias("line"), *partition_schema
    )
    return contents_df.coalesce(get_shuffle_partitions(spark))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line` into seven typed columns, with the first validation error in `fault`.

    An invalid field becomes null without affecting the others. Spark's CSV parser tolerates stray
    quotes and missing fields, so each line's structure is validated before parsing.
    """
    line = col("line")
    csv_struct = from_csv(
        line, to_ddl(dict.fromkeys(SNAPSHOT_COLUMNS, "string")), CSV_DIALECT
    )
    parsed_df = lines_df.select(
        "*", evaluate_once(texts=when(line.rlike(_CSV_LINE_PATTERN), csv_struct))
    )
    raw_fields = {
        name: nullif(col("texts")[name], lit("")) for name in SNAPSHOT_COLUMNS
    }
    label = raw_fields["intensity_index"]
    typed_fields = {
        "row_index": _extract_integer(
            raw_fields["row_index"], r"\A(\d{1,18})\z", "bigint"
        ),
        "from_date": parse_minute_timestamp(raw_fields["from_date"]),
        "to_date": parse_minute_timestamp(raw_fields["to_date"]),
        **{
            name: _extract_integer(raw_fields[name], r"\A(-?\d+)(?:\.0)?\z", "smallint")
            for name in _NUMERIC_COLUMNS
        },
        "intensity_index": when(length(label) <= MAX_INDEX_LENGTH, label),
    }
    error = when(col("texts").isNull(), "shape")
    for name in SNAPSHOT_COLUMNS:
        required = name in ("row_index", "from_date", "to_date")
        error = error.when(
            col(name).isNull() & (raw_fields[name].isNotNull() | required), name
        )
    return (
        parsed_df.select("*", evaluate_once(**typed_fields))
        .withColumn("fault", error)
        .drop("texts")
    )


def is_header_or_blank() -> Column:
    """Check whether `line` is a header or blank line, which can safely be skipped."""
    unquoted = replace("line", lit('"'), lit(""))
    return (unquoted == ",".join(HEADER_FIELDS)) | (trim("line") == "")


def _extract_integer(text: Column, pattern: str, sql_type: str) -> Column:
    return regexp_extract(text, pattern, 1).try_cast(sql_type)
