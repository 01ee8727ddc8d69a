"""Read and write CSV snapshots of blocks, with one directory per export."""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    substring_index,
    to_csv,
)

from blockflow.folders import Location, claim_output_dir
from blockflow.functions.times import format_minute_timestamp
from blockflow.runtime import batched_listing, get_shuffle_partitions
from blockflow.schemas import (
    BLOCKS_SCHEMA,
    MEASURES,
    Schema,
    to_ddl,
    create_empty_df,
    select_fields,
)
from blockflow.sources.snapshots import CSV_DIALECT, HEADER_FIELDS, read_lines

# About 30 MB. Larger exports are split into multiple files, each with its own header.
MAX_ROWS_PER_FILE = 500_000

_CSV_SCHEMA = {
    "row_index": "bigint",
    "from_text": "string",
    "to_text": "string",
    **select_fields(BLOCKS_SCHEMA, *MEASURES),
}

_WRITE_OPTIONS = {**CSV_DIALECT, "emptyValue": "", "nullValue": ""}

# Characters that are percent-encoded in partition directory names.
_RESERVED_PATH_CHARS = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# A record ends at the first unquoted line feed.
_CSV_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


class SnapshotFolder:
    """CSV snapshots under a root path, partitioned by `export_key`."""

    def __init__(self, spark: SparkSession, path: str, export_key: Schema):
        self.spark = spark
        self.export_key = export_key
        self.rows_path = claim_output_dir(
            spark, path, f"CSV PARTITIONED BY {to_ddl(export_key)}"
        )
        self._staged_path = f"{path}/staged"

    def replace(
        self, blocks_df: DataFrame, rows_per_file: int = MAX_ROWS_PER_FILE
    ) -> None:
        """Overwrite all snapshots with `blocks_df`, which must include a `row_index` column.

        Rows are repartitioned by output file, not by export, so a large export writes in parallel.
        """
        file_number = floor(col("row_index") / rows_per_file)
        fields = [
            "row_index",
            format_minute_timestamp("from_date"),
            format_minute_timestamp("to_date"),
            *MEASURES,
        ]
        repartitioned_df = blocks_df.repartition(
            get_shuffle_partitions(self.spark), *self.export_key, file_number
        )
        sorted_df = repartitioned_df.sortWithinPartitions(*self.export_key, "row_index")
        if Location(self.spark, self.rows_path).mounted_path():
            self._replace_mounted(
                sorted_df, file_number, to_csv(struct(*fields), _WRITE_OPTIONS)
            )
            return
        records_df = sorted_df.select(*self.export_key, *fields).toDF(
            *self.export_key, *HEADER_FIELDS
        )
        writer = self._overwriter(records_df).options(
            **_WRITE_OPTIONS, header=True, encoding="UTF-8"
        )
        writer.option("maxRecordsPerFile", rows_per_file).csv(self.rows_path)

    def read(self) -> DataFrame:
        """Read the snapshots as typed columns, leaving timestamps as strings."""
        reader = self.spark.read.schema(to_ddl({**_CSV_SCHEMA, **self.export_key}))
        with batched_listing(self.spark):
            records_df = reader.options(**CSV_DIALECT, header=True, multiLine=True).csv(
                self.rows_path
            )
        return records_df.select(*self.export_key, *_CSV_SCHEMA)

    def read_text(self) -> DataFrame:
        """Read each raw CSV record as `line`, with its export key and `row_index`."""
        files_df = read_lines(
            self.spark, self.rows_path, self.export_key, whole_files=True
        )
        records = regexp_extract_all("line", lit(_CSV_RECORD_PATTERN), 1)
        row_index = substring_index("line", ",", 1).cast("bigint")
        return (
            files_df.select(
                *self.export_key, posexplode(records).alias("line_no", "line")
            )
            .filter(col("line_no") > 0)
            .select(*self.export_key, row_index.alias("row_index"), "line")
        )

    def _replace_mounted(
        self, sorted_df: DataFrame, file_number: Column, line: Column
    ) -> None:
        """Write files directly from tasks to a staging directory, then rename it into place.

        On a local or mounted disk, Hadoop's writer spawns three processes per export just to
        set permissions, which costs far more than writing a small export.
        """
        empty_df = create_empty_df(self.spark, {**self.export_key, "line": "string"})
        staging_dir = Path(Location(self.spark, self._staged_path).mounted_path())
        self._overwriter(empty_df).csv(self._staged_path)
        key_cols = (col(name).cast("string") for name in self.export_key)
        lines_df = sorted_df.select(
            *key_cols, file_number.alias("file_number"), line.alias("line")
        )
        write_fn = partial(_write_files, staging_dir, list(self.export_key))
        lines_df.mapInArrow(write_fn, "unused int").write.save(
            format="noop", mode="append"
        )
        # The rename can only replace an empty directory, so suppress the _SUCCESS marker.
        no_marker_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
        }
        self._overwriter(empty_df).options(**no_marker_options).csv(self.rows_path)
        staging_dir.replace(Location(self.spark, self.rows_path).mounted_path())

    def _overwriter(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.partitionBy(*self.export_key)
        return writer.option("partitionOverwriteMode", "static").mode("overwrite")


def restore_files(lines_df: DataFrame, path: str, file_key: Schema) -> str:
    """Rebuild the source files from archived lines and return the output directory."""
    spark = lines_df.sparkSession
    rows_path = claim_output_dir(spark, path, f"CSV PARTITIONED BY {to_ddl(file_key)}")
    part_number = floor(col("line_no") / MAX_ROWS_PER_FILE)
    (
        lines_df.repartition(get_shuffle_partitions(spark), *file_key, part_number)
        .sortWithinPartitions(*file_key, "line_no")
        .select(*file_key, "line")
        .write.partitionBy(*file_key)
        .option("partitionOverwriteMode", "static")
        .mode("overwrite")
        .text(rows_path)
    )
    return rows_path


def _write_files(
    root: Path, key_names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write sorted (*keys, file number, line) rows to CSV files. Task retries are idempotent."""
    rows = chain.from_iterable(
        zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )
        for batch in batches
    )
    for (*key_values, file_number), records in groupby(rows, lambda row: row[:-1]):
        partition_dir = root.joinpath(
            *map(_format_partition_dir, key_names, key_values)
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        temp_path = partition_dir / f".{uuid.uuid4().hex}"
        with temp_path.open("w", encoding="utf-8", newline="") as file:
            file.write(",".join(HEADER_FIELDS) + "\n")
            file.writelines(f"{record[-1]}\n" for record in records)
        temp_path.replace(partition_dir / f"part-{file_number:05d}.csv")
    return iter(())


def _format_partition_dir(name: str, value: str | None) -> str:
    escaped = _RESERVED_PATH_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", value or ""
    )
    return f"{name}={escaped or '__HIVE_DEFAULT_PARTITION__'}"
