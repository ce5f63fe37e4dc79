"""Queries that run the live scoring job on the sensor tables, by stage and end to end."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.functions.time import instant
from levelcast.operators import sensors
from levelcast.operators.predictions import with_provenance
from levelcast.operators.reading_audit import (
    QUARANTINE_SCHEMA,
    get_invalid_readings,
    validate_readings,
    count_verdicts,
)
from levelcast.plans.training import LIVE_TRAINING_HOURS, build_live_dataset
from levelcast.queries.snapshot import EXPORTED_AT, Snapshot
from levelcast.settings import LiveSettings
from levelcast.sources.csv import write_csv
from levelcast.sources.table import Table


def live_readings(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the last six hours of ultrasonic readings with their locations, in the station readings format."""
    snapshot = Snapshot(spark, data_dir)
    return sensors.get_live_readings(
        snapshot.table("sensor_reading"), snapshot.fleet(), LiveSettings(clock)
    )


def sensor_reading_audit(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Quarantine invalid readings and return reading counts per sensor and validation result."""
    snapshot = Snapshot(spark, data_dir)
    validated_df = validate_readings(
        snapshot.table("sensor_reading"), snapshot.table("sensor"), clock
    )
    Table(spark, snapshot.scratch("quarantine"), QUARANTINE_SCHEMA).overwrite(
        get_invalid_readings(validated_df)
    )
    return count_verdicts(validated_df)


def live_features(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the features for each live sensor's latest bin, excluding sensors with insufficient history."""
    return Snapshot(spark, data_dir).live_features(clock)


def live_preview(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Return each sensor's score, risk band, hazard time and provenance without storing them (dry run)."""
    return Snapshot(spark, data_dir).live_job(clock).preview()


def score_live(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Run the live job once against a copy of the prediction table and return the inserted rows."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.prediction_copy()
    snapshot.live_job(clock).run(table)
    return with_provenance(table.read_appended(), "station_id")


def score_live_restart(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Count logged and inserted rows per sensor after a run interrupted before its insert, then two full runs."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.prediction_copy()
    job = snapshot.live_job(clock)
    job.prepare(table)
    job.run(table)
    scored_df = job.run(table).scored.select("station_id", "location_id", "time")
    outputs = {
        "logged": job.read_log(),
        "inserted": with_provenance(table.read_appended(), "station_id"),
    }
    for name, output_df in outputs.items():
        scored_df = scored_df.join(
            output_df.groupBy("station_id").agg(F.count("*").alias(name)),
            "station_id",
            "left",
        )
    return scored_df.fillna(0, ["logged", "inserted"])


def live_sensor_outcomes(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Report why the live run inserts or skips a prediction for each registered sensor."""
    snapshot = Snapshot(spark, data_dir)
    readings_df = snapshot.table("sensor_reading")
    predictions_df = snapshot.table("prediction")
    return sensors.classify_sensor_outcomes(
        readings_df, snapshot.fleet(), predictions_df, LiveSettings(clock)
    )


def live_run_counts(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Count the rows and sensors that one live run fetches, scores, skips and inserts."""
    return sensors.summarise_run(live_sensor_outcomes(spark, data_dir, clock))


def score_live_schedule(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Backfill ten missed runs, scheduled two minutes apart, in order and return the inserted predictions."""
    snapshot = Snapshot(spark, data_dir)
    schedule = sensors.Schedule(clock - timedelta(minutes=18), clock, every_minutes=2)
    table = snapshot.prediction_copy(where=f"time_stamp < {instant(schedule.first)}")
    inserted_df = with_provenance(
        snapshot.live_job(clock).catch_up(table, schedule), "station_id"
    )
    return inserted_df.select(
        "run_time",
        "station_id",
        "location_id",
        "time_stamp",
        "risk_score",
        "risk_level",
    )


def live_backtest(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Replay live scoring hourly over the last 48 hours and join each prediction to the level later observed."""
    schedule = sensors.Schedule(clock - timedelta(hours=47), clock, every_minutes=60)
    return Snapshot(spark, data_dir).live_job(clock).backtest(schedule)


def live_training_dataset(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """A training dataset from the last week of raw sensor values, saved in the layout that training reads."""
    snapshot = Snapshot(spark, data_dir)
    dataset = build_live_dataset(
        snapshot.table("sensor_reading"),
        snapshot.fleet(),
        LiveSettings(clock, LIVE_TRAINING_HOURS),
    )
    write_csv(dataset.rows, snapshot.scratch("dataset"), compressed=True)
    return dataset.rows
