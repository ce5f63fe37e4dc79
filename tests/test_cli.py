import json

import pytest

from levelcast.cli import main
from levelcast.plans.maintenance import prediction_table
from levelcast.queries.snapshot import Snapshot
from levelcast.sources.csv import read_csv
from levelcast.sources.model_store import ModelStore
from tests.builders import HEADER, collect_column, line, model_folder
from tests.comparison import sql_to_pandas

CLOCK = "--clock=2025-03-12T12:00:00"


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def stations(small_dir, tmp_path):
    stations_dir = tmp_path / "stations"
    stations_dir.mkdir()
    for file_name, lines in sql_to_pandas(
        "FROM station_lines ORDER BY line_no", small_dir
    ).groupby("file_name"):
        (stations_dir / file_name).write_text("\n".join(lines.line_text) + "\n")
    return stations_dir


def test_jobs_consume_upstream_output_files(spark, run, stations, small_dir, tmp_path):
    output_dir = tmp_path / "out"
    model_args = ("--model", tmp_path / "model")
    dataset_args = ("--dataset", output_dir / "training_dataset")

    run(
        "train",
        "--input",
        stations,
        *model_args,
        "--output",
        output_dir,
        "--trees=5",
        "--signal=depth_s",
        "--horizon-steps=3",
    )
    run(
        "score-file",
        "--readings",
        output_dir / "combined_readings",
        *model_args,
        "--output",
        output_dir,
    )
    run(
        "score-live",
        "--data",
        small_dir,
        "--predictions",
        tmp_path / "table",
        *model_args,
        "--output",
        output_dir,
        CLOCK,
        "--phase=trial",
    )
    run("evidence", *dataset_args, *model_args, "--output", output_dir)
    run(
        "drift",
        *dataset_args,
        "--data",
        small_dir,
        "--output",
        output_dir,
        CLOCK,
        "--lookback-hours=2",
    )

    assert (
        ModelStore(spark, str(tmp_path / "model")).load().metadata.main_signal
        == "depth_s"
    )
    assert set(
        collect_column(
            read_csv(spark, str(output_dir / "file_predictions")),
            "predicted_hazard_minutes",
        )
    ) == {"15"}
    stored_metadata = collect_column(
        prediction_table(spark, str(tmp_path / "table")).read(), "meta_json"
    )
    assert {json.loads(meta)["phase"] for meta in stored_metadata} == {"trial"}
    assert (
        json.loads((output_dir / "evidence_report.json").read_text())["test_rows"] > 0
    )
    assert (
        json.loads((output_dir / "drift_report.json").read_text())["live_raw_value"][
            "count"
        ]
        > 0
    )


def test_live_training_scoring_and_prediction_cleanup(spark, run, small_dir, tmp_path):
    common_args = (
        "--data",
        small_dir,
        "--model",
        tmp_path / "model",
        "--output",
        tmp_path / "out",
        CLOCK,
    )
    table = prediction_table(spark, str(tmp_path / "table"))

    run("train-live", *common_args, "--trees=3", "--c=0.5")
    assert (
        ModelStore(spark, str(tmp_path / "model")).load().metadata.main_signal
        == "raw_value"
    )
    report_args = (
        "--dataset",
        tmp_path / "out/training_dataset",
        "--output",
        tmp_path / "out",
    )
    run("evidence", *report_args, "--model", tmp_path / "model")
    run("drift", *report_args, "--data", small_dir, CLOCK)
    assert (
        json.loads((tmp_path / "out/evidence_report.json").read_text())["main_signal"]
        == "raw_value"
    )
    assert (
        json.loads((tmp_path / "out/drift_report.json").read_text())["drifted"] is False
    )
    for _ in range(2):
        run("score-live", *common_args, "--predictions", tmp_path / "table")
    before_cleanup_df = table.read()
    run(
        "tidy-predictions",
        "--predictions",
        tmp_path / "table",
        "--low-max=0",
        "--medium-max=0",
    )
    assert before_cleanup_df.count() > table.read().count()
    assert (
        collect_column(table.read(), "risk_level")
        == ["high"] * before_cleanup_df.distinct().count()
    )


def test_audit(spark, run, stations, tmp_path):
    run("audit", "--input", stations, "--output", tmp_path / "out")
    assert set(
        collect_column(read_csv(spark, str(tmp_path / "out/file_audit")), "status")
    ) == {"accepted", "ignored", "rejected"}
    with pytest.raises(ValueError, match="rejected station files"):
        run("ingest", "--input", stations, "--output", tmp_path / "out", "--strict")


def test_streams_process_available_data_and_terminate(
    spark, run, stations, small_dir, tmp_path, capsys
):
    run("watch-files", "--input", stations, "--output", tmp_path / "files")
    Snapshot(spark, small_dir).table("sensor_reading").write.parquet(
        str(tmp_path / "inbox")
    )
    model_dir = model_folder(spark, tmp_path / "model")
    run(
        "watch-sensors",
        "--inbox",
        tmp_path / "inbox",
        "--data",
        small_dir,
        "--model",
        model_dir,
        "--output",
        tmp_path / "risk",
    )
    stdout = capsys.readouterr().out
    assert "frozen_high" in stdout and "batch_0" in stdout


def test_runs_query_by_name(spark, run, small_dir, tmp_path):
    run(
        "query",
        "live_run_counts",
        "--data",
        small_dir,
        "--output",
        tmp_path / "counts",
        CLOCK,
    )
    assert spark.read.parquet(str(tmp_path / "counts")).first().inserted > 0
    run(
        "query",
        "live_run_counts",
        "--data",
        small_dir,
        "--output",
        tmp_path / "later",
        "--clock=2026-01-01",
    )
    assert spark.read.parquet(str(tmp_path / "later")).first().fetched_rows == 0
    with pytest.raises(ValueError, match="--clock"):
        run("query", "live_run_counts", "--data", small_dir)


def test_file_scoring_accepts_additional_time_formats(spark, run, tmp_path):
    (tmp_path / "r.csv").write_text(
        "\n".join([HEADER, *(line(f"01/31/2024 10:0{n}", 100) for n in range(6))])
    )
    path_args = (
        "--readings",
        tmp_path / "r.csv",
        "--model",
        model_folder(spark, tmp_path / "model"),
        "--output",
        tmp_path,
    )
    run("score-file", *path_args, "--time-formats", "MM/dd/yyyy HH:mm")
    assert collect_column(
        read_csv(spark, str(tmp_path / "file_predictions")), "time"
    ) == ["2024-01-31T10:05:00.000000Z"]


def test_live_scoring_requires_database_url(run, tmp_path, monkeypatch):
    monkeypatch.delenv("DATABASE_URL", raising=False)
    with pytest.raises(ValueError, match="address"):
        run("score-live", "--model", tmp_path, "--output", tmp_path)
