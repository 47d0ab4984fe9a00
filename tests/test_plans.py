"""Physical-plan properties: pushdown, pruning, no Python in native operators, no single-task shuffles."""

import pytest

from thermoflow.operators import lateness, rolling
from thermoflow.plans import lines, readings, words
from thermoflow.sources import tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "FlatMapGroupsInArrow")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_prefix_filter_and_pruning_reach_the_scan(spark, small_dir):
    plan = _plan(lines.lines_with_prefix(spark, small_dir))
    assert "StringStartsWith(line,sensor_1)" in plan
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan


@pytest.mark.parametrize("job", [readings.rolling_max, readings.lateness_classification, readings.event_window_min_by,
                                 readings.allowed_lateness_firings, readings.keyed_last_n_values,
                                 words.words_with_position, lines.good_lines])
def test_native_jobs_run_without_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_bucketed_prefix_shuffles_on_key_and_bucket(spark, small_dir):
    r = tables.complete_readings(spark, small_dir)
    plan = _plan(rolling.rolling_max(r, rows_per_bucket=200))
    assert "hashpartitioning(id#" in plan and "_bucket" in plan
    watermark = _plan(lateness.classify(r, rows_per_bucket=200))
    # The only single-partition exchange is over the per-bucket table, never over the readings.
    for line in watermark.splitlines():
        if "SinglePartition" in line:
            assert "Exchange SinglePartition" in line
    assert "hashpartitioning(_bucket" in watermark


def test_running_aggregates_sort_their_rows_once(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with large tables
    try:
        plan = _plan(rolling.keyed_running_count(tables.complete_readings(spark, small_dir).select("seq", "id")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above, _, below = plan.partition("SortMergeJoin")
    assert below and "Sort [" not in above
