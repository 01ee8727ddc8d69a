"""Tests for parsing API responses into records. The malformed bodies are synthetic."""

import json

from pyspark.sql import DataFrameWriter

from blockflow.operators.records import flatten
from blockflow.plans.fetching.responses import (
    classify_failures,
    conform_records,
    flatten_records,
    rename_columns,
    unwrap_records,
)
from blockflow.registry import load_equivalent_sql
from tests.building import jan, make_response
from tests.comparing import assert_rows, read_table, run_sql

BOUNDS_JSON = '"from": "2024-01-01T00:00Z", "to": "2024-01-02T00:00Z"'


def test_classifies_each_failure_type(spark, inputs, output):
    cases = [
        (None, '{"data": [1]}', "request_error", None),
        (500, '{"data": [1]}', "request_error", None),
        (200, None, "malformed_json", None),
        (200, " ", "malformed_json", None),
        (200, '{"data": [1]', "malformed_json", None),
        (200, '{"data": [1]}]', "malformed_json", None),
        (200, '{"data": [1]}, 5', "malformed_json", None),
        (200, '{"data": [NaN]}', "malformed_json", None),
        (200, '{"data": [1,]}', "malformed_json", None),
        (200, "null", "no_data", None),
        (200, '[{"data": []}]', "no_data", None),
        (200, '{"DATA": [1]}', "no_data", None),
        (200, '\r\n{"data": []}\t', "empty", 0),
        (200, '{"data": 5, "data": [null, 1]}', "ok", 2),
    ]
    responses = [
        make_response(case[1], status=case[0], request_id=n)
        for n, case in enumerate(cases)
    ]
    result_df = classify_failures(spark, inputs(stats_responses=responses), output)
    assert_rows(result_df, [(n, 1, case[0], *case[2:]) for n, case in enumerate(cases)])
    unusable_df = read_table(spark, output, "unusable_responses").select(
        "status", "body", "outcome"
    )
    assert_rows(unusable_df, [case[:3] for case in cases if case[3] is None])


def test_field_validation_requires_matching_json_type(spark, inputs, output):
    cases = [
        ('{"max": 32767, "min": -32768}', 32767, -32768, None, None),
        ('{"max": 32768, "min": 1}', None, 1, None, "max"),
        ('{"max": 1, "min": 1.0}', 1, None, None, "min"),
        ('{"max": 1e2, "min": "1"}', None, None, None, "max"),
        ('{"max": -0, "MIN": "x", "index": null}', 0, None, None, None),
        ('{"index": 5}', None, None, None, "index"),
        (json.dumps({"index": "😀" * 50}), None, None, "😀" * 50, None),
        (json.dumps({"index": "x" * 51}), None, None, None, "index"),
        ('"no object"', None, None, None, None),
    ]
    records = ", ".join(f'{{{BOUNDS_JSON}, "intensity": {case[0]}}}' for case in cases)
    data_dir = inputs(stats_responses=[make_response(f'{{"data": [{records}, null]}}')])
    result_df = conform_records(spark, data_dir, output)
    assert_rows(
        result_df.drop("request_id", "series_id", "to_date", "intensity_average"),
        [(pos, jan(1), *case[1:]) for pos, case in enumerate(cases)]
        + [(len(cases), None, None, None, None, "from")],
    )
    for verdict, expected_count in {"fitting": 4, "rejected": 6}.items():
        partition_df = spark.read.parquet(
            f"{output}/conformed_records/rows/verdict={verdict}"
        )
        assert partition_df.count() == expected_count


def test_rejected_records_preserve_raw_json(spark, inputs, output):
    raw_records = [
        f'{{{BOUNDS_JSON},\n "intensity": {{"max":151.0, "min": 1e2}}, "note": ["],", {{}}]}}',
        '{"From": "2024-01-01T00:00Z", "é": "\\u00e9\\"\\\\"}',
        '"junk"',
        "null",
        "-0.50",
    ]
    body = f'{{"data": [0], "meta": {{"data": [1]}}, "data" : [ {" , ".join(raw_records)} ], "z": "data"}}'
    deeply_nested_body = '{"data": [' + "[" * 40 + "]" * 40 + "]}"
    conform_records(
        spark,
        inputs(
            stats_responses=[make_response(body), make_response(deeply_nested_body)]
        ),
        output,
    )
    rejected_df = read_table(spark, output, "conformed_records").select("pos", "record")
    assert_rows(rejected_df, [*enumerate(raw_records), (0, deeply_nested_body)])


def test_flatten_and_rename_preserve_unknown_fields(spark, inputs):
    intensity = {"max": 5, "fuel": {"mix": {"gas": [1]}}, "n": None}
    record = json.dumps({"from": "x", "To": 1, "intensity": intensity})
    data_dir = inputs(stats_responses=[make_response(f'{{"data": [{record}, 7]}}')])
    other_fields = {"To": "1", "intensity.fuel.mix.gas": "[1]", "intensity.n": None}
    expected = [(0, "x", None, "5", other_fields), (1, None, None, None, {})]
    flat_df = flatten_records(spark, data_dir)
    renamed_df = rename_columns(spark, data_dir)
    assert_rows(
        flat_df.select("pos", "from", "to", "`intensity.max`", "other_fields"), expected
    )
    assert_rows(
        renamed_df.select(
            "pos", "from_date", "to_date", "intensity_max", "other_fields"
        ),
        expected,
    )


def test_unwrap_records_preserves_json_values(spark, unruly_data):
    query = (
        f"SELECT request_id, pos, record FROM ({load_equivalent_sql('raw_records')})"
    )
    expected = {
        row[:2]: json.loads(row[2] or "null") for row in run_sql(unruly_data, query)[1]
    }
    rows = unwrap_records(spark, unruly_data).collect()
    assert {
        (row.request_id, row.pos): json.loads(row.record) for row in rows
    } == expected
    assert len(rows) == len(expected)


def test_flatten_names_columns_by_path_and_preserves_arrays(spark):
    nested_df = spark.createDataFrame(
        [((1, ([2, 3], (4,))),), (None,)],
        "record struct<a: int, b: struct<list: array<int>, c: struct<d: int>>>",
    )
    flat_df = flatten(nested_df).drop("record")
    assert flat_df.columns == ["a", "b.list", "b.c.d"]
    assert_rows(flat_df, [(1, [2, 3], 4), (None, None, None)])


def test_writes_valid_and_rejected_partitions_without_sort(
    spark, inputs, monkeypatch, capsys
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def explain_and_write(writer, path):
        writer._df.explain()
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    body = f'{{"data": [{{{BOUNDS_JSON}}}, 7, {{{BOUNDS_JSON}}}]}}'
    result_df = conform_records(spark, inputs(stats_responses=[make_response(body)]))
    assert "Sort" not in capsys.readouterr().out
    assert min(writer_limits) > 2
    assert spark.conf.get(conf_key, None) is None
    assert_rows(result_df.select("pos", "fault"), [(0, None), (1, "from"), (2, None)])
