"""Tests for physical plan properties that affect job scalability."""

import inspect
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from blockflow.operators.joins import enable_skew_join
from blockflow.operators.merge import upsert
from blockflow.registry import discover_jobs
from tests.comparing import assert_rows

REPORT_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "output_dir" not in inspect.signature(job).parameters
}

# Reports that need Python UDFs because Spark built-ins cannot express their inner loops.
PYTHON_UDF_JOBS = {
    "clipped_alert_limits",
    "level_shift_segments",
    "missing_day_estimates",
    "payload_schema_drift",
    "zone_series_correlation",
}


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def get_formatted_plan(name):
        REPORT_JOBS[name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_plans_avoid_unscalable_operators(plan_of, settings, name):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(name)
    for operator in ("Cartesian", "Broadcast", "SinglePartition", "BatchEvalPython"):
        assert operator not in plan
    assert ("Python" in plan or "Pandas" in plan) == (name in PYTHON_UDF_JOBS)


@pytest.mark.parametrize("name", ["conform_schema"])
def test_response_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


@pytest.mark.parametrize(
    "name", ["clipped_alert_limits", "level_shift_segments", "payload_schema_drift"]
)
def test_python_udf_is_evaluated_once(plan_of, name):
    assert plan_of(name).count(") ArrowEvalPython") == 1


@pytest.mark.parametrize("name", ["head_rows", "worst_days"])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, name):
    assert ", Partial" in plan_of(name)


def test_scans_prune_columns_and_push_down_filters(plan_of):
    plan = plan_of("block_stats")
    assert (
        "ReadSchema: struct<series_id:bigint,ts:timestamp_ntz,intensity:smallint>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(intensity)]" in plan
    assert "GreaterThanOrEqual(ts," in plan_of("range_block_stats")


@pytest.mark.parametrize("join", ["lookup", "upsert"])
def test_skew_join_splits_hot_key_across_tasks(spark, settings, capsys, join):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(100_000).withColumn("key", least("id", lit(1000)))
    if join == "lookup":
        joined_df = skewed_df.join(
            enable_skew_join(skewed_df.groupBy("key").count()), "key"
        )
    else:
        joined_df = upsert(skewed_df, skewed_df.filter("id <= 1000"), ["key"])
    totals_df = joined_df.agg(count("*"), F.sum("id"))
    assert totals_df.collect()[0][0] == 100_000
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_small_batch_upsert_shuffles_only_matching_target_keys(spark):
    target_df = (
        spark.range(5_000_000).withColumn("amount", lit(0)).withColumn("id", -col("id"))
    )
    merged_df = upsert(
        target_df, spark.range(-2, 3).withColumn("amount", lit(1)), ["id"]
    )
    changed_df = merged_df.filter("amount = 1")
    assert len(changed_df.collect()) == 5
    plan = changed_df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    shuffle_row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) <= 5


def test_upsert_runs_at_most_one_join_per_task(spark, settings, many_slices, capsys):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    schema = "id long, part int, amount int"
    target_df = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, None, 0)], schema)
    batch_df = spark.createDataFrame([(1, 1, 5), (2, None, 6), (3, 1, 7)], schema)
    merged_df = upsert(target_df, batch_df, ["id", "part"])
    merged_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (3, 6)
    assert merged_df.rdd.getNumPartitions() == 16
    assert_rows(
        merged_df, [(1, 1, 5), (1, 1, 5), (2, None, 0), (2, None, 6), (3, 1, 7)]
    )
