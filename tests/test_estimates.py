"""Tests that approximate queries match the exact results within their documented error bounds."""

import pandas as pd
import pytest

from levelcast.operators.quantiles import PROFILE_QUANTILES
from levelcast.queries import (
    drift_sql,
    estimates,
    evaluation_sql,
    live_sql,
    shared_sql,
    stations_sql,
    streams,
)
from tests.brute_force import assert_rank_within
from tests.comparison import spark_to_pandas, sql_to_pandas

HOUR = pd.Timedelta(hours=1)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def windows(df, window_hours):
    """Return the rows of each non-empty, hour-aligned sliding window of ``window_hours``, keyed by window end."""
    window_ends = {
        start + offset * HOUR
        for start in df.time.dt.floor("h").unique()
        for offset in range(1, window_hours + 1)
    }
    return {
        end: df[(df.time >= end - window_hours * HOUR) & (df.time < end)]
        for end in window_ends
    }


def test_hazard_thresholds(spark, data_dir):
    train_df = sql_to_pandas(stations_sql.HAZARD_LABELS, data_dir).query(
        "split == 'train'"
    )
    approx_df = spark_to_pandas(estimates.approx_hazard_threshold(spark, data_dir))
    assert list(approx_df.hazard_percent) == [90, 95, 99]
    for row in approx_df.itertuples():
        assert_rank_within(
            train_df.level_signal, row.threshold, row.hazard_percent / 100, 0.001
        )
        assert (row.train_rows, row.hazards) == (
            len(train_df),
            (train_df.future_level >= row.threshold - 1e-9).sum(),
        )


def test_type_profiles(spark, data_dir):
    readings_df = sql_to_pandas(
        f"SELECT sensor_type_id, raw_value FROM ({drift_sql.LAST_DAY_READINGS}) JOIN sensor USING (sensor_id)",
        data_dir,
    )
    sensor_types_df = sql_to_pandas(
        "SELECT *, coalesce(type_name ILIKE '%ultrasonic%', false) AS ultrasonic FROM sensor_type",
        data_dir,
    )
    approx_df = spark_to_pandas(estimates.approx_type_profiles(spark, data_dir))
    assert (
        len(approx_df.merge(sensor_types_df)) == len(sensor_types_df) == len(approx_df)
    )
    for _, row in approx_df.iterrows():
        type_values = readings_df.raw_value[
            readings_df.sensor_type_id == row.sensor_type_id
        ]
        exact_stats = [
            len(type_values),
            type_values.min(),
            type_values.max(),
            type_values.mean(),
            type_values.std(),
        ]
        assert list(row[["count", "min", "max", "mean", "std"]]) == pytest.approx(
            exact_stats, nan_ok=True
        )
        for name, quantile in PROFILE_QUANTILES.items():
            if len(type_values):
                assert_rank_within(type_values, row[name], quantile, 0.002)
            else:
                assert pd.isna(row[name])


def test_weekly_levels(spark, data_dir):
    daily_sql = f"SELECT station_id, make_timestamp(us)::DATE AS day, level FROM ({stations_sql.READINGS})"
    levels_df = sql_to_pandas(f"{daily_sql} WHERE isfinite(level)", data_dir).dropna()
    approx_df = spark_to_pandas(estimates.approx_weekly_levels(spark, data_dir))
    assert sorted(zip(approx_df.station_id, approx_df.day, strict=True)) == sorted(
        set(zip(levels_df.station_id, levels_df.day, strict=True))
    )
    for _, row in approx_df.iterrows():
        week_levels = levels_df.level[
            (levels_df.station_id == row.station_id)
            & levels_df.day.between(row.day - pd.Timedelta(days=6), row.day)
        ]
        assert list(row[["count", "min", "max"]]) == [
            len(week_levels),
            week_levels.min(),
            week_levels.max(),
        ]
        assert_rank_within(week_levels, row.p50, 0.5, 0.02)
        assert_rank_within(week_levels, row.p90, 0.9, 0.02)


def test_roc_auc(spark, data_dir):
    exact_df = sql_to_pandas(
        shared_sql.metrics(evaluation_sql.SCORED_ROWS, "split"), data_dir
    ).sort_values("split")
    approx_df = spark_to_pandas(estimates.approx_roc_auc(spark, data_dir)).sort_values(
        "split"
    )
    assert list(approx_df.positives) == list(
        exact_df.true_positive + exact_df.false_negative
    )
    assert list(approx_df.negatives) == list(
        exact_df.true_negative + exact_df.false_positive
    )
    assert list(approx_df.roc_auc) == pytest.approx(
        list(exact_df.roc_auc), abs=0.005, nan_ok=True
    )


def test_active_sensors(spark, data_dir):
    columns = "station_id, location_id::VARCHAR AS place, make_timestamp(us) AS time"
    expected_windows = windows(
        sql_to_pandas(
            f"SELECT {columns} FROM ({live_sql.READINGS_WITH_LOCATION})", data_dir
        ),
        6,
    )
    approx_df = spark_to_pandas(estimates.approx_active_sensors(spark, data_dir))
    assert sorted(approx_df.window_end) == sorted(expected_windows)
    for row in approx_df.itertuples():
        window_df = expected_windows[row.window_end]
        assert row.readings == len(window_df)
        assert [row.sensors, row.locations] == pytest.approx(
            [window_df.station_id.nunique(), window_df.place.nunique()], 0.05, 2
        )


def test_hourly_drift(spark, data_dir):
    readings_df = sql_to_pandas(
        f"""SELECT make_timestamp(epoch_us(time_stamp)) AS time, raw_value
            FROM sensor_reading JOIN ({live_sql.ULTRASONIC_SENSORS}) USING (sensor_id) WHERE isfinite(raw_value)""",
        data_dir,
    )
    expected_windows = windows(readings_df.dropna(), 24)
    training_median = sql_to_pandas(
        f"SELECT {stations_sql.TRAINING_MEDIAN}", data_dir
    ).iloc[0, 0]
    approx_df = spark_to_pandas(streams.stream_hourly_drift(spark, data_dir))
    assert sorted(approx_df.window_end) == sorted(expected_windows)
    for _, row in approx_df.iterrows():
        window_values = expected_windows[row.window_end].raw_value
        ratio = row.live_median / training_median
        assert list(row[["count", "min", "max", "mean"]]) == pytest.approx(
            [
                len(window_values),
                window_values.min(),
                window_values.max(),
                window_values.mean(),
            ]
        )
        assert_rank_within(window_values, row.live_median, 0.5, 0.01)
        assert (row.median_ratio, row.drifted) == (
            pytest.approx(ratio),
            not 0.5 <= ratio <= 2,
        )
