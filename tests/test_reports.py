"""Tests for file scoring, the evidence report and the drift check, using hand-written input files."""

import json

import pytest

from levelcast.columns import FEATURES
from levelcast.plans.drift_check import drift_report
from levelcast.plans.evidence import evidence_report
from levelcast.plans.file_scoring import score_file_with_audit, score_file
from levelcast.settings import DatasetSettings, DriftSettings
from levelcast.sources.csv import read_csv
from tests.builders import (
    HEADER,
    at,
    collect_column,
    fleet,
    make_level_bundle,
    line,
    model_folder,
    records,
    table,
)


def write(path, *lines):
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def dataset(tmp_path, rows, header=("split", "target")):
    lines = [
        f"{split},{target},007,2024-01-01 00:00:00+00:00,{level}" + "," * 18
        for split, target, level in rows
    ]
    return write(
        tmp_path / "dataset.csv",
        ",".join([*header, "station_id", "time", *FEATURES]),
        *lines,
    )


@pytest.fixture
def model_dir(spark, tmp_path):
    return model_folder(spark, tmp_path / "model")


def test_file_without_station_id_is_scored_as_single_series(spark, model_dir, tmp_path):
    path = write(
        tmp_path / "r.csv",
        HEADER,
        *(line(f"2024-01-01 00:0{n}:30+00:00", 94 + n) for n in range(7)),
    )
    [scored] = records(score_file(spark, path, model_dir, str(tmp_path / "out")))
    assert list(scored.values()) == ["station_1", at("00:06:30"), 0.5, "medium", 30]
    assert collect_column(
        read_csv(spark, str(tmp_path / "out/file_predictions")), "risk_score"
    ) == ["0.5"]

    [resampled] = records(
        score_file(spark, path, model_dir, str(tmp_path / "out"), resample=True)
    )
    assert resampled["time"] == at("00:05") and resampled["risk_score"] < 0.5


def test_scoring_uses_signal_column_from_model_bundle(spark, tmp_path):
    model_dir = model_folder(
        spark,
        tmp_path / "model",
        make_level_bundle(1, DatasetSettings("depth_s", horizon_steps=3)),
    )
    path = write(
        tmp_path / "r.csv",
        f",{HEADER}",
        *(f"{n},{line(at(n).isoformat(), 999)}" for n in range(6)),
    )
    [scored] = records(score_file(spark, path, model_dir, str(tmp_path / "out")))
    assert (scored["risk_score"], scored["predicted_hazard_minutes"]) == (0.5, 15)


def test_scoring_writes_no_output_with_too_few_readings(spark, model_dir, tmp_path):
    path = write(
        tmp_path / "r.csv",
        HEADER,
        *(line(at(n).isoformat(), 1) for n in range(5)),
        line("no time", 1),
    )
    assert score_file(spark, path, model_dir, str(tmp_path / "out")).isEmpty()
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "form",
    ["2024-01-01 10:0{}", "2024-01-01 10:0{}:00+00", "2024-01-01 12:0{}:00.0+02"],
)
def test_parses_abbreviated_iso_timestamps(spark, model_dir, tmp_path, form):
    path = write(
        tmp_path / "r.csv", HEADER, *(line(form.format(n), 100) for n in range(8))
    )
    assert collect_column(
        score_file(spark, path, model_dir, str(tmp_path / "out")), "time"
    ) == [at("10:07")]


def test_audit_counts_rows_dropped_for_invalid_timestamps(
    spark, model_dir, tmp_path, caplog
):
    path = write(
        tmp_path / "r.csv",
        HEADER,
        *(line(f"1.1.2024 10:0{n}", 100) for n in range(8)),
        line("unset", 1),
    )
    for formats, expected in {
        (): (0, 9, None),
        ("d.M.yyyy HH:mm",): (8, 1, at("10:07")),
    }.items():
        [row] = records(
            score_file_with_audit(
                spark, path, model_dir, str(tmp_path / "out"), time_formats=formats
            )
        )
        assert (row["kept_rows"], row["dropped_rows"], row["time"]) == expected
        assert f"Dropped {expected[1]} rows" in caplog.text


def test_scoring_rejects_file_missing_required_column(spark, model_dir, tmp_path):
    with pytest.raises(ValueError, match="level"):
        score_file(
            spark,
            write(tmp_path / "r.csv", HEADER.removesuffix(",level")),
            model_dir,
            str(tmp_path / "out"),
        )


def test_evidence_report_writes_nested_json_with_explicit_nulls(
    spark, model_dir, tmp_path
):
    path = dataset(
        tmp_path,
        [("train", 1, 200), ("test", 0, 100), ("test", "0.0", 10), ("test", 0, "")],
    )
    evidence_report(spark, path, model_dir, str(tmp_path))

    report = json.loads((tmp_path / "evidence_report.json").read_text())
    assert (report["model_name"], report["hazard_threshold"], report["test_rows"]) == (
        "logistic_regression",
        100,
        3,
    )
    assert report["confusion_matrix"] == {
        "true_negative": 2,
        "false_positive": 1,
        "false_negative": 0,
        "true_positive": 0,
    }
    assert (
        report["metrics"]["roc_auc"],
        report["metrics"]["miss_rate"],
        report["metrics"]["recall"],
    ) == (None, None, 0)
    assert report["classification_report"]["0"] == {
        "precision": 1,
        "recall": 2 / 3,
        "f1-score": 0.8,
        "support": 3,
    }
    assert report["classification_report"]["accuracy"] == 2 / 3
    predictions_df = read_csv(spark, str(tmp_path / "test_predictions"))
    assert collect_column(predictions_df, "predicted_label") == ["0", "0", "1"] and set(
        collect_column(predictions_df, "station_id")
    ) == {"007"}


def test_evidence_report_rejects_incomplete_inputs(spark, model_dir, tmp_path):
    def run_report(dataset_path, model_path=model_dir):
        evidence_report(spark, dataset_path, model_path, str(tmp_path / "out"))

    with pytest.raises(FileNotFoundError, match="training dataset"):
        run_report(str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="no saved model"):
        run_report(dataset(tmp_path, [("test", 0, 1)]), str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="split, target"):
        run_report(dataset(tmp_path, [("test", 0, 1)], header=("part", "label")))
    with pytest.raises(ValueError, match="no test rows"):
        run_report(dataset(tmp_path, [("train", 0, 1)]))
    assert not (tmp_path / "out").exists()


def check_drift(spark, tmp_path, dataset_path, live_values):
    readings_df = table(
        spark, "sensor_reading", [(1, at(0), value) for value in live_values]
    )
    drift_report(
        dataset_path,
        readings_df,
        fleet(spark, [(1, 1, None)], []),
        str(tmp_path),
        DriftSettings(at(24 * 60)),
    )
    return json.loads((tmp_path / "drift_report.json").read_text())


@pytest.mark.parametrize(
    "training, live, ratio, drifted",
    [
        ([5, 6], [2.75], 0.5, False),
        ([5, 6], [11.0], 2.0, False),
        ([5, 6], [2.7], 2.7 / 5.5, True),
        ([5, 6], [11.1], 11.1 / 5.5, True),
        ([-1, 1], [3.0], None, False),
        ([5, 6], [float("nan")], None, None),
        (["NaN"], [3.0], None, None),
    ],
)
def test_drift_check_reports_median_ratio_and_drift_flag(
    spark, tmp_path, training, live, ratio, drifted
):
    report = check_drift(
        spark,
        tmp_path,
        write(tmp_path / "dataset.csv", "level", *map(str, training)),
        live,
    )
    assert (report["median_ratio"], report["drifted"]) == (ratio, drifted)
    assert report["live_raw_value"]["count"] == sum(value == value for value in live)


def test_drift_check_prefers_level_signal_column(spark, tmp_path):
    report = check_drift(
        spark,
        tmp_path,
        write(tmp_path / "dataset.csv", "level,level_signal", "1,", "1,8"),
        [8.0],
    )
    assert (report["training_signal"]["count"], report["training_signal"]["p50"]) == (
        1,
        8,
    )
    with pytest.raises(ValueError, match="level_signal"):
        check_drift(
            spark, tmp_path, write(tmp_path / "other.csv", "depth_s", "1"), [8.0]
        )
    with pytest.raises(FileNotFoundError, match="training dataset"):
        check_drift(spark, tmp_path, str(tmp_path / "absent"), [8.0])
