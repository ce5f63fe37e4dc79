import pytest

from levelcast.columns import FEATURES
from levelcast.operators.features import build_file_features, grid_features
from levelcast.operators.quality import flag_late_readings
from levelcast.operators.resample import BlockSpec, resample_to_grid
from levelcast.operators.spans import hazard_episodes, find_outages
from levelcast.queries import stations_sql
from levelcast.queries.snapshot import Snapshot
from levelcast.session import get_shuffle_partitions
from levelcast.settings import DatasetSettings
from tests.builders import at, collect_column, readings, records
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def north(spark):
    levels = {
        "00:00": 10,
        "00:04:59": 14,
        "00:05": 15,
        "00:20": 24,
        "00:25": None,
        "00:30": 20,
        "00:35": float("nan"),
    }
    outlier_times = ("00:04:59", "00:25")
    rows = [
        {
            "station_id": "north",
            "time": at(t),
            "level": v,
            "outlier": int(t in outlier_times),
        }
        for t, v in levels.items()
    ]
    return readings(spark, rows)


@pytest.fixture(scope="module")
def small_readings(spark, small_dir):
    return Snapshot(spark, small_dir).table("station_readings")


def test_grid_features_match_worked_example(north):
    rows = records(grid_features(north), "time")

    assert [row["level_signal"] for row in rows] == [12, 15, 18, 21, 24, 22, 20, 20]
    assert [row["outlier"] for row in rows] == [1, 0, 0, 0, 0, 1, 0, 0]
    assert [row["future_level"] for row in rows] == [20, 20, *[None] * 6]
    assert [rows[0][name] for name in FEATURES[:11]] == [
        12,
        *[None] * 6,
        12,
        12,
        12,
        None,
    ]
    expected = [20, 20, 24, 15, 0, -4, 5, 20.666667, 20.833333, 24, 1.154701, *[0] * 8]
    assert [rows[-1][name] for name in FEATURES] == pytest.approx(expected, abs=1e-6)


def test_step_horizon_and_signal_are_configurable(spark):
    rows = [
        {"station_id": "a", "time": at(minute), "depth_s": float(minute)}
        for minute in (0, 10, 50)
    ]
    features_df = grid_features(
        readings(spark, rows),
        DatasetSettings("depth_s", step_minutes=15, horizon_steps=2),
    )
    assert collect_column(features_df, "level_signal", "time") == [5, 20, 35, 50]
    assert collect_column(features_df, "future_level", "time") == [35, 50, None, None]


def test_measures_are_interpolated_independently(spark):
    rows = [(0, None, None), (5, 1.0, None), (15, None, 7.0), (25, 5.0, None)]
    grid_df = resample_to_grid(
        readings(
            spark,
            [
                {"station_id": "a", "time": at(m), "level": a, "depth_s": b}
                for m, a, b in rows
            ],
        ),
        5,
        2,
    )
    interpolated = [
        (row["level"], row["depth_s"], row["raw_value"])
        for row in records(grid_df, "time")
    ]
    assert interpolated == [(level, 7, None) for level in (1, 1, 2, 3, 4, 5)]


def test_multi_year_gap_fill_is_distributed_across_partitions(spark):
    num_bins = 400_000
    grid_df = resample_to_grid(
        readings(spark, [("a", -5 * num_bins, 0.0), ("a", 0, float(num_bins))])
    )
    [summary] = records(
        grid_df.selectExpr("*", "spark_partition_id() AS task").selectExpr(
            "count(*) AS bins", "sum(level) AS total", "count(DISTINCT task) AS tasks"
        )
    )
    assert summary == {
        "bins": num_bins + 1,
        "total": num_bins * (num_bins + 1) / 2,
        "tasks": get_shuffle_partitions(spark),
    }


@pytest.mark.parametrize("block_bins", [1, 5, 17])
def test_results_are_independent_of_block_size(
    spark, small_dir, small_readings, block_bins
):
    assert_same_rows(
        resample_to_grid(small_readings, block_bins=block_bins),
        run_sql(stations_sql.STATION_GRID, small_dir),
    )
    features_df = grid_features(
        small_readings.repartition(3), blocks=BlockSpec(block_bins)
    )
    assert_same_rows(features_df, run_sql(stations_sql.GRID_FEATURES, small_dir))
    assert_same_rows(
        find_outages(small_readings, block_bins=block_bins),
        run_sql(stations_sql.STATION_OUTAGES, small_dir),
    )
    dataset = Snapshot(spark, small_dir).labelled_levels()
    episodes_df = hazard_episodes(
        dataset.grid, dataset.threshold, block_bins=block_bins
    )
    assert_same_rows(episodes_df, run_sql(stations_sql.HAZARD_EPISODES, small_dir))


def test_resampling_is_idempotent(small_readings):
    grid_df = resample_to_grid(small_readings)
    assert_same_rows(resample_to_grid(grid_df), grid_df)


def test_file_features_look_back_five_rows(spark):
    rows = [
        {
            "station_id": "a",
            "time": at(n),
            "level": n,
            "ffill": int(n == 1),
            "stamp": int(n == 2),
        }
        for n in range(1, 8)
    ]
    [latest_row] = records(
        build_file_features(
            readings(spark, rows + [("short", n, 1.0) for n in range(5)])
        )
    )
    assert [latest_row[name] for name in FEATURES[:11]] == [
        7,
        6,
        4,
        2,
        1,
        3,
        5,
        6,
        4.5,
        7,
        1,
    ]
    assert (latest_row["ffill"], latest_row["stamp"]) == (0, 1)


def test_timestamp_ties_are_broken_by_reading_id_or_by_value_if_absent(spark):
    readings_df = readings(
        spark, [("a", 0, level) for level in (9.0, 1.0, 8.0, 2.0, 7.0, 3.0, 6.0)]
    )
    assert collect_column(build_file_features(readings_df), "level_signal") == [6]
    [unkeyed_row] = records(
        build_file_features(readings_df.drop("reading_id", "station_id").repartition(4))
    )
    assert (
        unkeyed_row["station_id"],
        unkeyed_row["level_signal"],
        unkeyed_row["level_lag_6"],
    ) == ("station_1", 9, 2)


@pytest.mark.parametrize("chunks", [2, 1024])
def test_late_readings_are_flagged_across_chunks(spark, chunks):
    readings_df = readings(
        spark,
        [
            ("a", 50, 0),
            ("b", 1, 0),
            ("a", 50, 0),
            ("a", 10, 0),
            ("b", 2, 0),
            ("a", 20, 0),
            ("a", 60, 0),
        ],
    )
    assert collect_column(
        flag_late_readings(readings_df, chunks), "late", "reading_id"
    ) == [False, False, False, True, False, True, False]
