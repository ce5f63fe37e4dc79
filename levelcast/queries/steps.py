"""Queries that expose intermediate job results for debugging unexpected labels, scores or warnings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from levelcast.columns import ALL_FLAGS, FLAGS, MEASURES
from levelcast.functions.time import bin_start
from levelcast.operators.drift import live_values
from levelcast.operators.features import (
    latest_features,
    latest_readings,
    select_scoring_readings,
)
from levelcast.operators.labels import summarise_imputation, summarise_splits
from levelcast.operators.resample import bin_readings
from levelcast.queries.snapshot import EXPORTED_AT, Snapshot
from levelcast.settings import STEP_MINUTES, DriftSettings


def bucket_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into five-minute bins with means and flags, without filling gaps."""
    bins = bin_readings(
        Snapshot(spark, data_dir).table("station_readings"),
        counts=["count(*) AS readings"],
    )
    return bins.selectExpr(
        "station_id",
        f"{bin_start('bin', STEP_MINUTES)} AS time",
        "readings",
        *MEASURES,
        *ALL_FLAGS,
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, class balance and hazard threshold of the train, validation and test splits."""
    return summarise_splits(Snapshot(spark, data_dir).labelled_levels())


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's training median and the number of rows imputed with it."""
    return summarise_imputation(Snapshot(spark, data_dir).dataset())


def last_n_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest six readings per station, the only ones used by file scoring."""
    return latest_readings(
        select_scoring_readings(Snapshot(spark, data_dir).table("station_readings"))
    )


def latest_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each station's latest bin without building its full grid."""
    return latest_features(
        bin_readings(
            Snapshot(spark, data_dir).table("station_readings"), ["level"], FLAGS
        ),
        "level",
    )


def readings_with_type(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the drift check's live input: the last 24 hours of ultrasonic values, including sensors with no node."""
    snapshot = Snapshot(spark, data_dir)
    return live_values(
        snapshot.table("sensor_reading"), snapshot.fleet(), DriftSettings(clock)
    )
