"""Edge-case tests for the time, URL and alert rule functions."""

from datetime import datetime, timedelta, timezone
from urllib.parse import quote_plus

from pyspark.sql.functions import col, struct

from blockflow.functions import times
from blockflow.functions.alerts import DEFAULT_ALERT_RULE, AlertRule
from blockflow.functions.urls import form_encode, build_query_string

# Falls in the daylight saving gap, so it does not exist in the session time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def evaluate(spark, sql_type, values, column):
    df = spark.createDataFrame([(value,) for value in values], f"x {sql_type}")
    return [result for (result,) in df.select(column).collect()]


def test_parse_minute_timestamp_requires_valid_time_and_exact_format(spark):
    cases = {
        "2024-02-29T23:59Z": datetime(2024, 2, 29, 23, 59),
        "2024-03-10T02:30Z": DST_GAP_TIMESTAMP,
        "2023-02-29T00:00Z": None,
        "2024-01-05T24:00Z": None,
        "2024-01-05T13:30:00Z": None,
        "2024-01-05T13:30z": None,
        "2024-01-05T13:30Z\n": None,
        "0000-01-05T13:30Z": None,
        None: None,
    }
    assert evaluate(spark, "string", cases, times.parse_minute_timestamp("x")) == list(
        cases.values()
    )


def test_offsets_are_converted_to_utc(spark):
    cases = {
        "2024-01-05T21:30:00-03:00": datetime(2024, 1, 6, 0, 30),
        "2024-01-05T00:10:07+0530": datetime(2024, 1, 4, 18, 40, 7),
        "2024-01-05T00:00:00-00:30": datetime(2024, 1, 5, 0, 30),
        "2024-03-10T02:30:00Z": DST_GAP_TIMESTAMP,
        "2024-01-05T00:00:00": None,
        "2024-01-05T00:00:00+03": None,
        "2024-01-05T00:00:00+03:60": None,
        "2024-01-05T23:59:60Z": None,
    }
    assert evaluate(spark, "string", cases, times.parse_offset_timestamp("x")) == list(
        cases.values()
    )


def test_time_arithmetic_ignores_session_time_zone(spark):
    timestamps = [DST_GAP_TIMESTAMP, datetime(1969, 12, 31, 23, 59, 59, 500_000)]
    results = struct(
        times.format_minute_timestamp("x").alias("text"),
        times.hour_start(times.epoch_hour("x")).alias("hour"),
        times.elapsed_whole_seconds("x", times.start_of_day("x")).alias("seconds"),
    )
    assert evaluate(spark, "timestamp_ntz", timestamps, results) == [
        ("2024-03-10T02:30Z", datetime(2024, 3, 10, 2), -9000),
        ("1969-12-31T23:59Z", datetime(1969, 12, 31, 23), -86400),
    ]


def test_timestamp_literal_with_offset_is_converted_to_utc(spark):
    timestamp = datetime(2024, 1, 5, 22, tzinfo=timezone(timedelta(hours=-3)))
    assert evaluate(spark, "int", [0], times.utc_timestamp_literal(timestamp)) == [
        datetime(2024, 1, 6, 1)
    ]


def test_form_encode_matches_quote_plus(spark):
    texts = ["".join(map(chr, range(256))), "%7E~*", "😀"]
    assert evaluate(spark, "string", texts, form_encode(col("x"))) == list(
        map(quote_plus, texts)
    )


def test_query_string_skips_incomplete_parameters(spark):
    param_lists = [None, [], [("a", None), None], [("a", "1"), (None, "2"), ("a", "")]]
    sql_type = "array<struct<name: string, value: string>>"
    assert evaluate(spark, sql_type, param_lists, build_query_string("x")) == [
        "",
        "",
        "",
        "?a=1&a=",
    ]


def test_alert_rule(spark):
    cases = [
        (220, "moderate", "normal", False, True),
        (221, "moderate", "max", True, True),
        (221, "high", "max_and_index", True, True),
        (100, "high", "index", True, False),
        (100, "very high", "normal", False, True),
        (100, None, "normal", False, False),
        (None, "high", "undecided", None, None),
    ]
    blocks_df = spark.createDataFrame(
        [case[:2] for case in cases], "intensity_max smallint, intensity_index string"
    )
    custom_rule = AlertRule(limit=200, levels=["very high"])
    result_df = blocks_df.select(
        "*",
        DEFAULT_ALERT_RULE.verdict(),
        DEFAULT_ALERT_RULE.alerts(),
        custom_rule.alerts(),
    )
    assert result_df.collect() == cases
