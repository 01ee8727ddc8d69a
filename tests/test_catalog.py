"""Tests for the product dimension and schemaless ingestion, using synthetic payloads."""

import json
import tracemalloc

import pyarrow as pa
import pytest

from blockflow.functions.json_text import dump, parse
from blockflow.operators.leaves import batch_records, parse_body_records
from blockflow.plans.catalog.payloads import (
    endpoint_fetch_and_ingest,
    generic_json_ingest,
    payload_schema_drift,
)
from blockflow.runtime import BATCH_BYTES_SETTING
from blockflow.sources.http import HttpService
from tests.building import jan, make_response
from tests.comparing import assert_rows, read_table


def test_writes_wide_table_per_endpoint_with_inferred_types(spark, inputs, output):
    records = [
        {
            "id": 2**53 + 1,
            "a": {"b": 1.5},
            "ok": True,
            "tags": [1, {"x": "é"}],
            "mixed": 1,
        },
        {"id": 2, "ID": "upper", "a": {"b": 2}, "pos": None, "mixed": "one"},
        {},
    ]
    responses = [
        make_response(json.dumps({"data": records}), endpoint="a/b", request_id=1),
        make_response('[{"other": 1}]', endpoint="plain"),
        make_response("gone", endpoint="plain", status=410),
    ]
    generic_json_ingest(spark, inputs(catalog_responses=responses), output)
    wide_df = spark.read.parquet(f"{output}/endpoints/endpoint=a%2Fb/rows")
    assert wide_df.dtypes[2:] == [
        ("ID", "string"),
        ("a.b", "double"),
        ("id_", "bigint"),
        ("mixed", "string"),
        ("ok", "boolean"),
        ("pos_", "string"),
        ("tags", "string"),
    ]
    assert_rows(
        wide_df,
        [
            (1, 0, None, 1.5, 2**53 + 1, "1", True, None, '[1,{"x":"é"}]'),
            (1, 1, "upper", 2.0, 2, "one", None, None, None),
            (1, 2, *[None] * 7),
        ],
    )
    plain_df = spark.read.parquet(f"{output}/endpoints/endpoint=plain/rows")
    assert plain_df.columns == ["request_id", "pos", "other"]
    failures_df = read_table(spark, output, "endpoints/failed_responses")
    assert_rows(failures_df.select("status", "body"), [(410, "gone")])


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ('[{"a.b": 1, "a": {"b": 2}}]', {"a.b": "2"}),
        ('[{"a.b": 1, "a": {"b": 2}, "a.b": 3}]', {"a.b": "3"}),
        ('[{"a": {"b": 2}, "a.b": null}]', {"a.b": None}),
        ('[{"": {"": "\\ud800"}}]', {".": "?"}),
        ('[{"a": NaN}]', {}),
        ("[" * 100_000, {}),
    ],
    ids=[
        "nested last",
        "repeated key",
        "null last",
        "half a pair",
        "not JSON",
        "never closed",
    ],
)
def test_flattens_edge_case_response_bodies(body, expected):
    leaves = [
        leaf for record in parse_body_records(body) for leaf in record.get("leaves", [])
    ]
    assert {leaf["field"]: leaf.get("text") for leaf in leaves} == expected


@pytest.mark.parametrize(
    ("inner", "is_json"),
    [
        ('{"a":[1,"]\\"[",{}],"é":null}', True),
        ("[NaN,[]]", False),
        ("[1}", False),
        ("[][]", False),
    ],
)
def test_json_parsing_stays_strict_beyond_recursion_limit(inner, is_json):
    text = "[" * 30_000 + inner + "]" * 30_000
    if is_json:
        assert dump(parse(text)) == text
    for malformed in (text[1:], text[:-1]) if is_json else (text,):
        with pytest.raises(ValueError):
            parse(malformed)


@pytest.mark.parametrize("depth", [995, 30_000])
def test_flattens_deeply_nested_records(spark, inputs, output, depth):
    body = '[{"flat": true}, ' + '{"a":' * depth + "7" + "}" * depth + "]"
    data_dir = inputs(catalog_responses=[make_response(body), make_response(body[:-1])])
    nested_path = ".".join("a" * depth)
    leaves_df = generic_json_ingest(spark, data_dir, output).select(
        "pos", "field", "number_value"
    )
    assert_rows(leaves_df, [(0, "flat", None), (1, nested_path, 7.0)])
    failures_df = read_table(spark, output, "endpoints/failed_responses")
    assert_rows(failures_df.select("body", "reason"), [(body[:-1], "malformed_json")])
    drift_df = payload_schema_drift(spark, data_dir).select("field", "kind", "records")
    assert_rows(drift_df, [("flat", "boolean", 1), (nested_path, "number", 1)])


def test_fetches_and_ingests_arbitrary_endpoints(spark, tmp_path, output):
    responses = {
        "full": (
            200,
            '{"data": [{"a": {"b": 1}, "c": null}, 5, {"a": {"b": 2}, "d": []}]}',
        ),
        "empty": (200, "[]"),
        "other": (200, '{"Data": []}'),
        "cut": (200, "[{"),
        "gone": (404, "no"),
    }
    urls_path = str(tmp_path / "urls")
    spark.createDataFrame(
        [("parts", url) for url in responses], ["endpoint", "url"]
    ).write.parquet(urls_path)
    service = HttpService(tasks=1, transport=lambda url, timeout: responses[url])
    for run_count in (1, 2):
        report_df = endpoint_fetch_and_ingest(
            spark, "unused", output, urls_path=urls_path, service=service
        )
        assert_rows(
            report_df.drop("request_id", "endpoint", "fetched_at"),
            [
                ("full", "loaded", 2, 3, 2),
                ("empty", "loaded", 0, 0, 0),
                ("other", "no_data", 0, 0, 0),
                ("cut", "malformed_json", 0, 0, 0),
                ("gone", "request_error", 0, 0, 0),
            ],
        )
        assert (
            read_table(spark, output, "fetched_endpoints/landing").count()
            == 5 * run_count
        )
    wide_df = spark.read.parquet(f"{output}/fetched_endpoints/endpoint=parts/rows")
    assert_rows(wide_df.drop("request_id"), [(0, 1, None, None), (2, 2, None, "[]")])
    failures_df = read_table(spark, output, "fetched_endpoints/failed_responses")
    assert_rows(
        failures_df.select("status", "body"),
        [responses[url] for url in ("other", "cut", "gone")],
    )


def test_ingesting_recorded_responses_is_idempotent(spark, inputs, output):
    attempts = [
        make_response("", jan(1), status=500),
        make_response("[{}]", jan(2), request_id=7, endpoint="z"),
    ]
    for _ in range(2):
        report_df = endpoint_fetch_and_ingest(
            spark, inputs(catalog_responses=attempts), output
        )
        assert_rows(report_df.drop("url"), [(7, "z", jan(2), "loaded", 1, 0, 0)])
    assert read_table(spark, output, "fetched_endpoints/landing").count() == 1


def test_batch_flattening_uses_bounded_memory():
    body = json.dumps([{f"field {i}": i for i in range(20)}] * 20)
    bodies = pa.array([body] * 400 + [None])
    tracemalloc.start()
    try:
        records = batch_records(bodies)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10_000_000
    assert records.value_lengths().to_pylist() == [20] * 400 + [1]
    assert records[400].as_py() == [
        {"outcome": "malformed_json", "pos": None, "leaves": None}
    ]


def test_limits_arrow_batch_size_for_response_bodies(spark, inputs):
    spark.conf.unset(BATCH_BYTES_SETTING)
    drift_df = payload_schema_drift(
        spark, inputs(catalog_responses=[make_response('[{"a": 1}]')])
    )
    assert_rows(drift_df.select("field", "kind", "records"), [("a", "number", 1)])
    assert spark.conf.get(BATCH_BYTES_SETTING) == "4m"
