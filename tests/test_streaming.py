"""Test streaming state across micro-batches and crash recovery. Final results are compared with SQL elsewhere."""

import random
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from levelcast.queries import streams, streams_sql
from levelcast.queries.snapshot import Snapshot
from levelcast.settings import DriftSettings, LiveSettings
from levelcast.sources.history import HistoryTable
from levelcast.sources.model_store import ModelStore
from levelcast.sources.station_files import watch_files
from levelcast.sources.table import Table
from levelcast.streaming.bins import SensorBins, StationFileBins, StationGrid
from levelcast.streaming.monitoring import HourlyDrift, PredictionOutcomes, SensorUptime
from levelcast.streaming.replay import Feed, run_batches
from levelcast.streaming.retraining import LAST_BATCH, Retraining, HotSwapLiveRisk
from levelcast.streaming.risk import LiveRisk, TailRisk
from levelcast.streaming.suppression import DuplicateSuppression
from tests.builders import (
    HEADER,
    at,
    collect_column,
    run_micro_batch,
    fleet,
    make_level_bundle,
    line,
    model_folder,
    readings,
    records,
    make_predictions_df,
    table,
)
from tests.comparison import assert_same_rows, run_sql


def sent(spark, *minutes, value=100.0):
    return table(
        spark, "sensor_reading", [(1, at(minute), value) for minute in minutes]
    )


@pytest.fixture
def one_sensor(spark):
    return fleet(spark, [(1, 1, 1)], [(1, 100)])


CRASH_CASES = {
    "STREAM_STATION_FILES": (StationFileBins, ["station_lines"], lambda snapshot: ()),
    "STREAM_SENSOR_BINS": (
        SensorBins,
        ["sensor_reading"],
        lambda snapshot: (snapshot.fleet(),),
    ),
    "STREAM_STATION_GRID": (StationGrid, ["station_readings"], lambda snapshot: ()),
    "STREAM_TAIL_RISK": (
        TailRisk,
        ["station_readings"],
        lambda snapshot: (snapshot.bundle("current"),),
    ),
    "STREAM_SENSOR_UPTIME": (SensorUptime, ["sensor_reading"], lambda snapshot: ()),
    "STREAM_PREDICTION_OUTCOMES": (
        PredictionOutcomes,
        ["prediction", "sensor_reading"],
        lambda snapshot: (),
    ),
    "STREAM_SUPPRESS_DUPLICATES": (
        DuplicateSuppression,
        ["ordered_prediction"],
        lambda snapshot: (),
    ),
    "STREAM_LIVE_RISK": (
        LiveRisk,
        ["sensor_reading"],
        lambda snapshot: (snapshot.fleet(), snapshot.bundle("current"), LiveSettings()),
    ),
}


@pytest.fixture
def crash_after(monkeypatch):
    """Return a context manager that fails a job after its first call to a method, before Spark commits the batch."""

    @contextmanager
    def inject_crash(target, method_name):
        original_method = getattr(target, method_name)

        def call_then_crash(*args, **kwargs):
            original_method(*args, **kwargs)
            raise OSError("crashed")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed"
        ):
            patch.setattr(target, method_name, call_then_crash)
            yield

    return inject_crash


def make_shuffled_feed(snapshot, name):
    if name == "station_lines":
        return Feed.of_station_files(snapshot.table(name), batches=2)
    if name == "ordered_prediction":
        return Feed.of_rows(
            snapshot.table("prediction"), "unix_micros(time_stamp)", batches=2
        )
    return Feed.of_rows(
        snapshot.table(name), "hash(monotonically_increasing_id())", batches=2
    )


@pytest.mark.parametrize("statement", CRASH_CASES)
def test_crash_after_write_does_not_double_count_rows(
    spark, small_dir, tmp_path, crash_after, statement
):
    snapshot, (job_class, sources, get_job_args) = (
        Snapshot(spark, small_dir),
        CRASH_CASES[statement],
    )
    feeds = [make_shuffled_feed(snapshot, name) for name in sources]
    with crash_after(job_class, "merge"):
        run_batches(
            [job_class(spark, str(tmp_path), *get_job_args(snapshot))], feeds, [0]
        )
    run_batches([job_class(spark, str(tmp_path), *get_job_args(snapshot))], feeds, [0])
    with (
        crash_after(Table, "upsert")
        if job_class in (TailRisk, SensorUptime)
        else crash_after(HistoryTable, "write")
    ):
        run_batches(
            [job_class(spark, str(tmp_path), *get_job_args(snapshot))], feeds, [1]
        )
    resumed_job = job_class(spark, str(tmp_path), *get_job_args(snapshot))
    run_batches([resumed_job], feeds, [1])
    assert_same_rows(
        resumed_job.result(), run_sql(getattr(streams_sql, statement), small_dir)
    )


def test_drift_windows_recover_from_crash_between_table_writes(
    spark, one_sensor, tmp_path, crash_after
):
    job = HourlyDrift(
        spark, str(tmp_path), one_sensor, 100.0, DriftSettings(lookback_hours=1)
    )
    with crash_after(Table, "upsert"):
        run_micro_batch(job, sent(spark, 0, 1, 60))
    assert collect_column(
        run_micro_batch(job, sent(spark, 61)), "count", "window_end"
    ) == [2, 2]


def test_watermark_closes_old_sensor_bins(spark, one_sensor, tmp_path):
    job = SensorBins(spark, str(tmp_path), one_sensor, lateness="1 hour")
    run_micro_batch(job, sent(spark, 0, 600))
    assert collect_column(
        run_micro_batch(job, sent(spark, 1, 601)), "readings", "time"
    ) == [1, 2]


def test_stream_records_rejected_files_and_continues(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "bad.csv").write_text(HEADER.removeprefix("time,"))
    (inbox / "_good.csv").write_text(
        "\r".join([HEADER, line(at(1).isoformat(), 2), line(at(4).isoformat(), 4)])
    )
    job = StationFileBins(spark, str(tmp_path / "job"))
    for new_file_names in ([], [f"empty{number:02}.csv" for number in range(13)], []):
        for name in new_file_names:
            (inbox / name).touch()
        files = watch_files(spark, str(inbox), str(tmp_path / "journal"))
        job.writer(files).trigger(availableNow=True).start().awaitTermination()

    assert collect_column(job.rejected.read(), "missing_columns", "file_name") == [
        "time",
        *[HEADER] * 13,
    ]
    assert [
        (row["station_id"], row["readings"], row["level"])
        for row in records(job.result())
    ] == [("_good", 2, 3)]


def test_new_and_late_readings_update_gap_filled_bins(spark, tmp_path):
    job = StationGrid(spark, str(tmp_path))
    assert collect_column(
        run_micro_batch(job, readings(spark, [("a", -10, 0.0), ("a", 0, None)])),
        "level",
        "time",
    ) == [0, 0, 0]
    assert collect_column(
        run_micro_batch(job, readings(spark, [("a", 10, 8.0)])), "level", "time"
    ) == [0, 2, 4, 6, 8]
    assert collect_column(
        run_micro_batch(job, readings(spark, [("a", 5, 3.0), ("a", -15, None)])),
        "level",
        "time",
    ) == [0, 0, 1, 2, 3, 8]


def test_reading_gap_retracts_sensor_risk(spark, one_sensor, tmp_path):
    job = LiveRisk(
        spark, str(tmp_path), one_sensor, make_level_bundle(), LiveSettings()
    )
    assert collect_column(run_micro_batch(job, sent(spark, 0, 30)), "time") == [at(30)]
    assert run_micro_batch(job, sent(spark, 391)).isEmpty()
    assert job.lookbacks.read(job.lookbacks.periods()[-1:]).count() == 1
    assert collect_column(run_micro_batch(job, sent(spark, 31)), "time") == [at(390)]


def test_tail_state_retains_six_readings_per_station(spark, tmp_path):
    job = TailRisk(spark, str(tmp_path), make_level_bundle())
    run_micro_batch(
        job, readings(spark, [("a", minute, 1.0) for minute in range(10, 30, 2)])
    )
    [risk] = records(
        run_micro_batch(job, readings(spark, [("a", 0, 1.0), ("a", 27, 1.0)]))
    )
    assert (risk["readings"], risk["oldest_time"], job.tails.read().count()) == (
        12,
        at(20),
        6,
    )


def test_duplicate_suppression_persists_across_batches(spark, tmp_path):
    job = DuplicateSuppression(spark, str(tmp_path))
    run_micro_batch(job, make_predictions_df(spark, [(1, at("11:00"), 0.2)]))
    run_micro_batch(
        job, make_predictions_df(spark, [(1, at("11:00"), 0.4), (1, at("11:05"), 0.9)])
    )
    deduplicated_df = run_micro_batch(
        job,
        make_predictions_df(
            spark, [(1, at("11:05"), 0.9), (1, at("11:10"), 0.1), (2, at("11:05"), 0.3)]
        ),
    )
    assert [
        tuple(row.values())
        for row in records(deduplicated_df, "location_id", "time_stamp")
    ] == [
        (1, at("11:00"), 2, 0.4, 2),
        (1, at("11:10"), 1, 0.1, 0),
        (2, at("11:05"), 1, 0.3, 0),
    ]


def test_skewed_location_keeps_rows_intact_across_arrow_batches(
    spark, spark_setting, tmp_path
):
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(1)
    rows = sorted(
        (rng.choice([1, 1, rng.randrange(9)]), at(rng.randrange(2000) / 2), 0.5)
        for _ in range(1500)
    )
    expected = []
    for location, time, score in rows:
        if (
            not expected
            or expected[-1][0] != location
            or not 0 < (time - expected[-1][1]).total_seconds() <= 300
        ):
            expected.append((location, time, score))

    job = DuplicateSuppression(spark, str(tmp_path))
    run_micro_batch(job, make_predictions_df(spark, rows))
    assert_same_rows(job.kept.read(), make_predictions_df(spark, expected))


def test_late_row_merges_two_uptime_sessions(spark, tmp_path):
    job = SensorUptime(spark, str(tmp_path))
    assert collect_column(
        run_micro_batch(job, sent(spark, 0, 60, 90.01)), "readings", "start_time"
    ) == [1, 1, 1]
    assert collect_column(
        run_micro_batch(job, sent(spark, 30)), "readings", "start_time"
    ) == [3, 1]


def test_outcome_updates_regardless_of_stream_arrival_order(spark, tmp_path):
    job = PredictionOutcomes(spark, str(tmp_path))
    prediction = make_predictions_df(spark, [(100, at(3), 0.5)]).withColumn(
        "meta_json", F.lit('{"station_id": "1"}')
    )
    assert run_micro_batch(
        job, prediction.limit(0), sent(spark, 32.9, 33, value=10.0)
    ).isEmpty()
    assert collect_column(
        run_micro_batch(job, prediction, sent(spark)), "observed_level"
    ) == [10]
    assert collect_column(
        run_micro_batch(job, prediction.limit(0), sent(spark, 37.9, 38, value=20.0)),
        "observed_level",
    ) == [15]


def test_late_value_updates_every_window_containing_it(spark, one_sensor, tmp_path):
    job = HourlyDrift(
        spark, str(tmp_path), one_sensor, 100.0, DriftSettings(lookback_hours=2)
    )
    assert collect_column(
        run_micro_batch(job, sent(spark, 0, 60)), "drifted", "window_end"
    ) == [False, False, False]
    assert collect_column(
        run_micro_batch(job, sent(spark, 1, 2, 3, value=1000.0)),
        "drifted",
        "window_end",
    ) == [True, True, False]


def test_running_stream_loads_new_model(spark, one_sensor, tmp_path):
    store = ModelStore(
        spark, model_folder(spark, tmp_path / "model", make_level_bundle(0))
    )
    job = HotSwapLiveRisk(
        spark, str(tmp_path / "job"), one_sensor, store, LiveSettings()
    )
    feed = Feed.of_rows(
        sent(spark, 0, 30, 60, 90), "unix_micros(time_stamp)", batches=2
    )

    def iter_batches_with_model_swap():
        yield 0
        store.save(make_level_bundle(200))
        yield 1

    run_batches([job], [feed], iter_batches_with_model_swap())
    assert [
        (row["model_version"], row["risk_level"])
        for row in records(job.result(), "time")
    ] == [(1, "high"), (2, "low")]
    assert collect_column(job.risk.read(), "risk_level") == ["low"]


def test_model_does_not_score_its_training_batches(spark, one_sensor, tmp_path):
    store = ModelStore(
        spark, model_folder(spark, tmp_path / "model", make_level_bundle(0))
    )
    store.save(replace(make_level_bundle(200), fit_settings={LAST_BATCH: 0}))
    job = HotSwapLiveRisk(
        spark, str(tmp_path / "job"), one_sensor, store, LiveSettings()
    )
    run_micro_batch(job, sent(spark, 0, 30))
    assert collect_column(
        run_micro_batch(job, sent(spark, 60)), "model_version", "time"
    ) == [1, 2]


def test_retraining_on_single_class_keeps_served_model(spark, one_sensor, tmp_path):
    store = ModelStore(spark, model_folder(spark, tmp_path / "model"))
    run_micro_batch(
        Retraining(spark, str(tmp_path / "job"), one_sensor, store, lambda: at(120)),
        sent(spark, 0, 120),
    )
    assert len(store.versions()) == 1


def test_retrained_models_replace_saved_model_mid_stream(spark, small_dir):
    first_result = streams.stream_model_swap(spark, small_dir)
    scores = records(first_result, "batch")
    assert {(row["batch"], row["model_version"]) for row in scores} == {
        (f"batch_{n}", n + 1) for n in range(3)
    }
    assert_same_rows(
        streams.stream_model_swap(spark, small_dir), first_result, tolerance=1e-6
    )
    assert scores[-1]["main_signal"] == "raw_value"
    assert all(0 <= row["risk_score"] <= 1 for row in scores)
    latest = {row["station_id"]: row["time"].replace(tzinfo=None) for row in scores}
    expected = {
        row["station_id"]: row["time"]
        for row in run_sql(streams_sql.STREAM_LIVE_RISK, small_dir).to_pylist()
    }
    assert latest.items() >= expected.items()
