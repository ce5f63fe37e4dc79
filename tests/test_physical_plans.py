"""Physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from levelcast.queries import live, stations
from levelcast.queries.catalog import all_queries
from tests.executions import recorded

RELATIONAL_QUERIES = (
    "station_grid",
    "tail_features",
    "station_outages",
    "station_file_audit",
    "daily_station_quality",
    "hazard_episodes",
    "station_metrics",
    "live_backtest",
    "live_sensor_outcomes",
    "stored_prediction_skill",
    "refresh_grid_features",
    "rescore_stored_predictions",
    "sensor_reading_audit",
)


@pytest.fixture
def executed(capsys, spark_setting):
    spark_setting("spark.sql.maxMetadataStringLength", "1000")

    def get_final_plan(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize("name", RELATIONAL_QUERIES)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, small_dir, name
):
    with recorded(spark) as executions:
        all_queries()[name](spark, small_dir).toArrow()
    # Ignore global aggregates (counts and estimates), which shuffle only one row per task.
    plans = re.sub(
        r"Exchange SinglePartition.*\n\w*Aggregate\(keys?=\[\]",
        "",
        "\n".join(executions.plans),
    )
    assert not re.findall(
        r"CartesianProduct|NestedLoopJoin|SinglePartition|Python|InArrow|InPandas",
        plans,
    )


def test_backtest_pushes_time_range_down_to_every_readings_scan(
    spark, small_dir, spark_setting
):
    spark_setting("spark.sql.maxMetadataStringLength", "1000")
    with recorded(spark) as executions:
        live.live_backtest(spark, small_dir).toArrow()
    scans = re.findall(
        r"FileScan .*sensor_reading.*PushedFilters: (.*)", "\n".join(executions.plans)
    )
    assert len(scans) == 2
    assert all(
        re.search(r"GreaterThanOrEqual\(time_stamp.*LessThan\w*\(time_stamp", scan)
        for scan in scans
    )


def test_grid_features_scan_once_and_partition_windows_by_block(
    spark, small_dir, executed
):
    plan = executed(stations.grid_features(spark, small_dir))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert "raw_value" not in plan
    window_partition_keys = re.findall(
        r"windowspecdefinition\(([^()]*), bin#\d+L ASC", plan
    )
    assert window_partition_keys and all(
        "block#" in keys for keys in window_partition_keys
    )


def test_tail_features_apply_group_limit_before_shuffle(spark, small_dir, executed):
    assert re.search(
        r"WindowGroupLimit .*, 6, Partial",
        executed(stations.tail_features(spark, small_dir)),
    )


def test_live_readings_push_down_lookback_filter_and_avoid_shuffle(
    spark, small_dir, executed
):
    plan = executed(live.live_readings(spark, small_dir))
    assert "GreaterThanOrEqual(time_stamp" in plan
    assert "hashpartitioning" not in plan
