"""Helpers for comparing results with expected rows or DuckDB output, ignoring row order."""

import math
from pathlib import Path

import duckdb

from blockflow.registry import load_equivalent_sql
from blockflow.schemas import INPUT_SCHEMAS

SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "MAP(VARCHAR, VARCHAR)": "map<string,string>",
}


def sort_rows(rows):
    """Return rows as sorted tuples. Floats come last in the sort key, as rounding may differ."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df):
    return sort_rows(df.collect())


def assert_rows(df, expected):
    actual = collect_sorted(df)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_table(spark, output_dir, name):
    """Read a job's output table using its declared schema."""
    ddl = Path(output_dir, name, "_declaration").read_text()
    schema = ddl.partition(" PARTITIONED BY")[0].removeprefix("PARQUET (")[:-1]
    df = spark.read.schema(schema).parquet(f"{output_dir}/{name}/rows")
    return df.drop("period", "batch")


def get_file_mtimes(directory, pattern="*"):
    """Map each matching file under `directory` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob(pattern)
        if path.is_file()
    }


def read_csv_texts(output_dir, name):
    """Return the contents of each CSV file in a snapshot directory."""
    return [
        path.read_bytes().decode() for path in Path(output_dir, name).rglob("*.csv")
    ]


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the input tables and return its column types and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        schema = connection.execute(f"DESCRIBE {statement}").fetchall()
        dtypes = [
            (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in schema
        ]
        return dtypes, connection.execute(statement).fetchall()


def assert_matches_sql(df, data_dir, job_name):
    expected_dtypes, expected_rows = run_sql(data_dir, load_equivalent_sql(job_name))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, expected_rows)


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
