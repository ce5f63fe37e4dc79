"""Queries that replay full snapshot tables through the streaming jobs in batches, with a restart midway."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from levelcast.queries.snapshot import EXPORTED_AT, SERVED_MODEL, Snapshot
from levelcast.settings import DriftSettings, LiveSettings
from levelcast.sources.model_store import ModelStore
from levelcast.streaming.bins import SensorBins, StationFileBins, StationGrid
from levelcast.streaming.monitoring import HourlyDrift, PredictionOutcomes, SensorUptime
from levelcast.streaming.replay import BATCHES, Feed, replay, run_batches
from levelcast.streaming.retraining import Retraining, HotSwapLiveRisk
from levelcast.streaming.risk import LiveRisk, TailRisk
from levelcast.streaming.suppression import DuplicateSuppression

_TIME_ORDER = "unix_micros(time_stamp)"


def stream_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean station files as they arrive in a watched directory and aggregate them into five-minute bins."""
    snapshot = Snapshot(spark, data_dir)
    job_factory = partial(StationFileBins, spark, snapshot.scratch("stream"))
    return replay(job_factory, Feed.of_station_files(snapshot.table("station_lines")))


def stream_sensor_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ultrasonic reading stream into five-minute mean levels with sensor locations."""
    snapshot = Snapshot(spark, data_dir)
    job_factory = partial(
        SensorBins, spark, snapshot.scratch("stream"), snapshot.fleet()
    )
    return replay(job_factory, Feed.of_rows(snapshot.table("sensor_reading")))


def stream_station_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a gap-filled level series per station, updating filled bins as new or late readings arrive."""
    snapshot = Snapshot(spark, data_dir)
    job_factory = partial(StationGrid, spark, snapshot.scratch("stream"))
    return replay(
        job_factory, Feed.of_rows(snapshot.table("station_readings"), "reading_id")
    )


def stream_live_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live sensor's current risk using a six-hour lookback from its latest reading."""
    snapshot = Snapshot(spark, data_dir)
    job_factory = partial(
        LiveRisk,
        spark,
        snapshot.scratch("stream"),
        snapshot.fleet(),
        snapshot.bundle(SERVED_MODEL),
        LiveSettings(),
    )
    return replay(job_factory, Feed.of_rows(snapshot.table("sensor_reading")))


def stream_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each station's risk from its latest six readings as rows are appended."""
    snapshot = Snapshot(spark, data_dir)
    job_factory = partial(
        TailRisk, spark, snapshot.scratch("stream"), snapshot.bundle(SERVED_MODEL)
    )
    return replay(
        job_factory, Feed.of_rows(snapshot.table("station_readings"), "reading_id")
    )


def stream_suppress_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate predictions within a five-minute window, counting suppressed duplicates per retained row."""
    snapshot = Snapshot(spark, data_dir)
    job_factory = partial(DuplicateSuppression, spark, snapshot.scratch("stream"))
    return replay(job_factory, Feed.of_rows(snapshot.table("prediction"), _TIME_ORDER))


def stream_hourly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trailing 24-hour median of ultrasonic values with the training median for each hour."""
    snapshot = Snapshot(spark, data_dir)
    job_factory = partial(
        HourlyDrift,
        spark,
        snapshot.scratch("stream"),
        snapshot.fleet(),
        snapshot.training_median(),
        DriftSettings(),
    )
    return replay(job_factory, Feed.of_rows(snapshot.table("sensor_reading")))


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the prediction and reading streams to get the observed level at each predicted hazard time."""
    snapshot = Snapshot(spark, data_dir)
    job_factory = partial(PredictionOutcomes, spark, snapshot.scratch("stream"))
    return replay(
        job_factory,
        Feed.of_rows(snapshot.table("prediction")),
        Feed.of_rows(snapshot.table("sensor_reading")),
    )


def stream_sensor_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's readings into sessions, split at gaps longer than the forecast horizon."""
    snapshot = Snapshot(spark, data_dir)
    job_factory = partial(SensorUptime, spark, snapshot.scratch("stream"))
    return replay(job_factory, Feed.of_rows(snapshot.table("sensor_reading")))


def stream_model_swap(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Return all scores by batch and model version from a stream that keeps running while another retrains."""
    snapshot = Snapshot(spark, data_dir)
    fleet = snapshot.fleet()
    store = ModelStore(spark, snapshot.model_folder())
    scoring_job = HotSwapLiveRisk(
        spark, snapshot.scratch("stream"), fleet, store, LiveSettings()
    )
    retraining_job = Retraining(
        spark, snapshot.scratch("stream"), fleet, store, lambda: clock
    )
    run_batches(
        [scoring_job, retraining_job],
        [Feed.of_rows(snapshot.table("sensor_reading"), _TIME_ORDER)],
        range(BATCHES),
    )
    return scoring_job.result()
