"""Tests for shared directories, concurrent actions and the CLI."""

from contextlib import ExitStack
from datetime import date, timedelta
from types import SimpleNamespace

import pytest

from blockflow.cli import main, parse_settings
from blockflow.functions.alerts import AlertRule
from blockflow.registry import discover_jobs, discover_stream_jobs
from blockflow.runtime import (
    default_settings,
    resolve_output_dir,
    run_concurrently,
    get_shared_dir,
)
from blockflow.sources.http import HttpService
from tests.building import block, jan, reading, series, make_staged_block, write_rows
from tests.comparing import assert_rows, read_table


def make_stub_session(master, settings):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_default_output_dir_is_unique_and_under_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert resolve_output_dir(cluster_session, None).startswith(
        "hdfs:///shared/blockflow-"
    )
    assert resolve_output_dir(cluster_session, None) != resolve_output_dir(
        cluster_session, None
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    local_session = make_stub_session("local[2]", {})
    assert get_shared_dir(local_session) == get_shared_dir(local_session)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_default_settings_preserve_user_config_and_reset_on_exit(spark, settings):
    user_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.pivotMaxValues"
    settings(user_key, "5")
    with default_settings(spark, {user_key: "7", unset_key: "7"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("5", "7")
    assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == ("5", None)


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    key = "spark.sql.pivotMaxValues"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(default_settings(spark, {key: "7"}))
        with default_settings(spark, {key: "7"}):
            outer_stack.close()
            assert spark.conf.get(key, None) == "7"
    assert spark.conf.get(key, None) is None


def test_default_settings_are_isolated_per_session(spark):
    key = "spark.sql.pivotMaxValues"
    other_session = spark.newSession()
    with default_settings(spark, {key: "7"}):
        with default_settings(other_session, {key: "9"}):
            assert (spark.conf.get(key), other_session.conf.get(key)) == ("7", "9")
        assert (spark.conf.get(key), other_session.conf.get(key, None)) == ("7", None)


def test_parse_settings_converts_values_to_declared_types():
    backfill_settings = parse_settings(
        discover_jobs()["history_backfill"], ["as_of=2024-03-01", "service=http"]
    )
    assert backfill_settings == {"as_of": date(2024, 3, 1), "service": HttpService()}
    fetch_settings = parse_settings(
        discover_jobs()["live_feed_fetch"],
        ["service=http,tasks=32,timeout_seconds=2.5"],
    )
    assert fetch_settings == {"service": HttpService(tasks=32, timeout_seconds=2.5)}
    alert_settings = parse_settings(
        discover_jobs()["threshold_alert"], ["rule=200,very high"]
    )
    assert alert_settings == {"rule": AlertRule(200, ["very high"])}
    silence_settings = parse_settings(
        discover_stream_jobs()["FeedSilences"], ["patience=90min"]
    )
    assert silence_settings == {"patience": timedelta(minutes=90)}
    with pytest.raises(SystemExit, match="cannot take count=many"):
        parse_settings(discover_jobs()["head_rows"], ["count=many"])


def test_cli_list_prints_all_jobs(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == [
        *discover_jobs(),
        *discover_stream_jobs(),
    ]


@pytest.fixture
def command(spark, monkeypatch, settings):
    def fake_build_session(master, conf):
        for key, value in conf.items():
            settings(key, value)
        return spark

    monkeypatch.setattr("blockflow.cli.build_session", fake_build_session)
    return lambda command_line: main(command_line.split())


def test_cli_run_executes_job_and_saves_result(spark, command, inputs, output):
    data_dir = inputs(grid_series=[series(1)])
    command(
        f"run run_intervals --data-dir {data_dir} --set as_of=2024-01-02 --save {output}/runs"
    )
    expected = [(1, jan(1), jan(2), "2024-01-01T00:00Z", "2024-01-02T23:59Z")]
    assert_rows(read_table(spark, output, "runs"), expected)


def test_cli_input_override_reads_upstream_job_output(spark, command, inputs, output):
    data_dir = inputs(staged_blocks=[make_staged_block(block(jan(1), 300), jan(2))])
    command(f"run upsert_sink --data-dir {data_dir} --output-dir {output}")
    input_override = f"spark.blockflow.input.stored_blocks={output}/facts/rows"
    command(
        f"run head_rows --data-dir {data_dir} --conf {input_override} --save {output}/preview"
    )
    assert_rows(
        read_table(spark, output, "preview"), [(0, *block(jan(1), 300).values())]
    )


def test_cli_follow_streams_from_landing_dir(spark, command, tmp_path, output):
    write_rows(
        tmp_path / "grid_readings" / "a.parquet", "grid_readings", [reading(jan(1), 7)]
    )
    command(f"follow DailyBlockStats --landing-dir {tmp_path} --output-dir {output}")
    assert_rows(
        read_table(spark, output, "daily_stats"), [(1, jan(1), jan(2), 1, 7, 7, 7)]
    )
