"""Check that micro-batch I/O depends on batch size, not on accumulated history. All readings are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from levelcast.settings import LiveSettings
from levelcast.sources.model_store import ModelStore
from levelcast.sources.station_files import list_files
from levelcast.streaming.bins import SensorBins, StationFileBins, StationGrid
from levelcast.streaming.monitoring import PredictionOutcomes
from levelcast.streaming.retraining import Retraining, HotSwapLiveRisk
from levelcast.streaming.suppression import DuplicateSuppression
from tests.builders import (
    HEADER,
    at,
    run_micro_batch,
    fleet,
    line,
    model_folder,
    readings,
    make_predictions_df,
    table,
)
from tests.executions import recorded

NOON = 720


def sent(spark, minutes):
    return table(
        spark,
        "sensor_reading",
        [(1, at(minute), math.sin(minute / 50)) for minute in minutes],
    )


def predicted(spark, minutes):
    predictions_df = make_predictions_df(
        spark, [(100, at(minute - 30), 0.5) for minute in minutes]
    )
    return predictions_df.withColumn("meta_json", F.lit('{"station_id": "1"}'))


def make_single_sensor_fleet(spark):
    return fleet(spark, [(1, 1, 1)], [(1, 100)])


def station_files(spark, folder, minutes):
    input_dir = folder / f"inbox{len(minutes)}"
    input_dir.mkdir(parents=True)
    (input_dir / "north.csv").write_text(
        "\n".join([HEADER, *(line(at(minute).isoformat(), 1) for minute in minutes)])
    )
    StationFileBins(spark, str(folder)).merge(
        list_files(spark, str(input_dir)), int(minutes[0] == NOON)
    )


def sensor_bins(spark, folder, minutes):
    run_micro_batch(
        SensorBins(spark, str(folder), make_single_sensor_fleet(spark)),
        sent(spark, minutes),
    )


def station_grid(spark, folder, minutes):
    run_micro_batch(
        StationGrid(spark, str(folder)),
        readings(spark, [("a", minute, 1.0) for minute in minutes]),
    )


def outcomes(spark, folder, minutes):
    run_micro_batch(
        PredictionOutcomes(spark, str(folder)),
        predicted(spark, minutes),
        sent(spark, minutes),
    )


def live_risk(spark, folder, minutes):
    model_store = ModelStore(spark, model_folder(spark, folder / "model"))
    run_micro_batch(
        HotSwapLiveRisk(
            spark,
            str(folder),
            make_single_sensor_fleet(spark),
            model_store,
            LiveSettings(),
        ),
        sent(spark, minutes),
    )


def retraining(spark, folder, minutes):
    model_store = ModelStore(spark, str(folder / "model"))
    now = at(minutes[-1])
    run_micro_batch(
        Retraining(
            spark,
            str(folder),
            make_single_sensor_fleet(spark),
            model_store,
            lambda: now,
            24,
        ),
        sent(spark, minutes),
    )


def suppression(spark, folder, minutes):
    run_micro_batch(DuplicateSuppression(spark, str(folder)), predicted(spark, minutes))


@pytest.mark.parametrize(
    "run",
    [
        station_files,
        sensor_bins,
        station_grid,
        outcomes,
        live_risk,
        retraining,
        suppression,
    ],
)
def test_micro_batch_io_does_not_grow_with_history(spark, tmp_path, run):
    io_counts = []
    for history_days in (2, 20):
        run(
            spark,
            tmp_path / str(history_days),
            range(NOON - history_days * 1440, NOON, 10),
        )
        with recorded(spark) as executions:
            run(spark, tmp_path / str(history_days), [NOON, NOON + 10])
        io_counts.append((executions.rows_read, executions.rows_written))
    assert min(io_counts[0]) > 0 and io_counts[1] == pytest.approx(
        io_counts[0], rel=0.2
    )
