import json

import pytest

from levelcast.columns import FEATURES
from levelcast.operators.features import grid_features, grid_levels
from levelcast.operators.label_sweep import LabelParamGrid, sweep_label_settings
from levelcast.operators.labels import (
    feature_medians,
    impute_features,
    label_hazards,
    split_by_time,
)
from levelcast.operators.timeline import collect_timeline
from levelcast.plans.training import build_feature_matrix
from levelcast.settings import DatasetSettings, RiskBands
from levelcast.sources.scratch import create_local_df
from tests.builders import at, collect_column, readings, records


def grid(spark, rows):
    schema = (
        "station_id string, time timestamp, level_signal double, future_level double"
    )
    return create_local_df(
        spark,
        [
            (station, at(5 * step), level, future_level)
            for station, step, level, future_level in rows
        ],
        schema,
    )


@pytest.mark.parametrize(
    "times, sizes",
    [(1, [0, 0, 1]), (3, [2, 0, 1]), (20, [14, 3, 3]), (90, [62, 14, 14])],
)
def test_split_sizes_truncate_floating_point_product(spark, times, sizes):
    grid_df = grid(
        spark,
        [(station, step * step, 1.0, 1.0) for station in "ab" for step in range(times)],
    )
    splits = collect_column(
        split_by_time(grid_df).filter("station_id = 'a'"), "split", "time"
    )
    assert splits == ["train"] * sizes[0] + ["valid"] * sizes[1] + ["test"] * sizes[2]


def test_timeline_ranks_timestamps_spanning_decades(spark):
    steps = [-6_000_000, -5_680_000, -1, 0, 6553, 6554, 100_000]
    timeline = collect_timeline(
        grid(spark, [("a", step, 1.0, 1.0) for step in steps * 2])
    )
    assert [timeline.at(rank) for rank in range(len(timeline) + 1)] == [
        *(at(5 * step) for step in steps),
        None,
    ]


def test_threshold_uses_only_train_rows_and_is_inclusive(spark):
    future_levels = {0: 11.7, 1: 11.7 - 5e-10, 2: 11.7 - 5e-9}
    rows = [
        ("a", step, float(step) if step < 14 else 1000.0, future_levels.get(step, 0.0))
        for step in range(20)
    ]
    dataset = label_hazards(
        grid(spark, [*rows, ("a", 20, 5.0, None), ("b", 21, None, 5.0)])
    )
    assert dataset.threshold == pytest.approx(11.7)
    assert collect_column(dataset.rows, "target", "time") == [1, 1] + [0] * 18


def test_threshold_is_none_without_train_rows(spark):
    dataset = label_hazards(grid(spark, [("a", 0, 1.0, 1.0)]))
    assert (dataset.threshold, collect_column(dataset.rows, "target")) == (None, [0])
    assert label_hazards(grid_levels(readings(spark, []))).rows.isEmpty()


def test_medians_interpolate_and_default_to_zero(spark):
    df = create_local_df(
        spark,
        [(1, None), (2, None), (3, None), (4, None), (None, None)],
        "a int, b double",
    )
    medians = feature_medians(df, ["a", "b"])
    assert medians == (2.5, 0.0)
    assert records(impute_features(df, medians, ["a", "b"]).filter("a = 2.5")) == [
        {"a": 2.5, "b": 0, "filled_features": 2}
    ]


def test_build_feature_matrix_saves_medians(spark, tmp_path):
    build_feature_matrix(
        label_hazards(grid_features(readings(spark, [("a", 0, 0.0), ("a", 75, 15.0)]))),
        str(tmp_path),
    )
    saved = json.loads((tmp_path / "feature_medians.json").read_text())
    assert saved["feature_columns"] == list(FEATURES)
    assert saved["medians"][:5] == [3, 2.5, 1.5, 0, 1]


def test_sweep_includes_combinations_without_rows(spark):
    readings_df = readings(spark, [("a", 0, 0.0), ("a", 50, 10.0)])
    sweep_df = sweep_label_settings(
        readings_df, LabelParamGrid(("depth_s", "level"), (5,), (1, 99), (50,))
    )
    actual = [
        (row["hazard_threshold"], row["train_rows"], row["train_hazards"])
        for row in records(sweep_df, "signal", "horizon_steps")
    ]
    assert actual == [(None, 0, 0), (None, 0, 0), (3.0, 7, 5), (None, 0, 0)]


@pytest.mark.parametrize(
    "wrong",
    [
        {"signal": "flow"},
        {"step_minutes": 7},
        {"horizon_steps": 0},
        {"hazard_percentile": 90},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        DatasetSettings(**wrong)


def test_risk_bands_must_be_ordered():
    with pytest.raises(ValueError, match="low_max"):
        RiskBands(0.7, 0.3)
