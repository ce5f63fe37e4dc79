"""Drift between live values and the training signal: pooled, per sensor and per feature."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from levelcast.operators import drift
from levelcast.plans import drift_check
from levelcast.queries.snapshot import EXPORTED_AT, SERVED_MODEL, Snapshot
from levelcast.settings import DriftSettings, RiskBands
from levelcast.sources.csv import write_csv


def drift_report(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Profile the training signal and the last day's live values, and flag drift between their medians."""
    snapshot = Snapshot(spark, data_dir)
    dataset_path = snapshot.scratch("dataset")
    write_csv(snapshot.labelled_levels().rows, dataset_path)
    readings = snapshot.table("sensor_reading")
    return drift_check.drift_report(
        dataset_path,
        readings,
        snapshot.fleet(),
        snapshot.scratch("drift"),
        DriftSettings(clock),
    )


def sensor_drift(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Check each ultrasonic sensor for drift, to find those that report in different units."""
    snapshot = Snapshot(spark, data_dir)
    return drift.sensor_drift(
        snapshot.table("sensor_reading"),
        snapshot.fleet(),
        snapshot.training_median(),
        DriftSettings(clock),
    )


def feature_drift(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Compare each level feature's training distribution with its current live distribution."""
    snapshot = Snapshot(spark, data_dir)
    return drift.feature_drift(snapshot.dataset().train, snapshot.live_features(clock))


def score_live_calibrated(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Score each live sensor before and after rescaling drifted sensors to the training median."""
    snapshot = Snapshot(spark, data_dir)
    drift_df = sensor_drift(spark, data_dir, clock)
    return drift.calibrated_scores(
        snapshot.live_features(clock),
        drift_df,
        snapshot.bundle(SERVED_MODEL),
        RiskBands(),
    )
