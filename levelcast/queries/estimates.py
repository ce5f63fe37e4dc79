"""Approximate queries for very large inputs, each with a stated error bound."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from levelcast.operators import sketches
from levelcast.operators.features import grid_levels
from levelcast.operators.labels import split_by_time
from levelcast.operators.metrics import approximate_auc
from levelcast.queries.snapshot import EXPORTED_AT, SERVED_MODEL, Snapshot
from levelcast.settings import DriftSettings, LiveSettings
from levelcast.sources.scratch import materialize
from levelcast.sources.table import Table


def approx_hazard_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p90, p95 and p99 of the train levels (0.01% rank error) and report the labels each produces."""
    levels_df = split_by_time(
        materialize(grid_levels(Snapshot(spark, data_dir).table("station_readings")))
    )
    return sketches.approximate_thresholds(
        levels_df.filter("split = 'train'"), (90, 95, 99)
    )


def approx_type_profiles(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Profile the last day's values per sensor type as a cheap drift check (0.01% quantile rank error)."""
    snapshot = Snapshot(spark, data_dir)
    return sketches.profile_sensor_types(
        snapshot.table("sensor_reading"), snapshot.fleet(), DriftSettings(clock)
    )


def approx_weekly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's median and p90 over a trailing week, using only stored daily summaries."""
    snapshot = Snapshot(spark, data_dir)
    schema = f"station_id string, day date, {sketches.SUMMARY_SCHEMA}"
    summary_table = Table(
        spark, snapshot.scratch("summaries"), schema, ["station_id", "day"]
    )
    summary_table.upsert(
        sketches.build_daily_summaries(snapshot.table("station_readings"))
    )
    return sketches.estimate_rolling_levels(summary_table.read())


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the served model's ROC AUC per split to within 0.005, without ranking every score."""
    snapshot = Snapshot(spark, data_dir)
    return approximate_auc(
        snapshot.bundle(SERVED_MODEL).score(snapshot.dataset().rows), ["split"]
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each hour, how many sensors and locations a live run would have fetched."""
    snapshot = Snapshot(spark, data_dir)
    return sketches.estimate_fleet_coverage(
        snapshot.table("sensor_reading"), snapshot.fleet(), LiveSettings()
    )
