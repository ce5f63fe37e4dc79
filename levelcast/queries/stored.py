"""Evaluation and maintenance queries for predictions stored by earlier runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from levelcast.operators.outcomes import evaluate_stored_predictions
from levelcast.operators.predictions import (
    to_prediction_schema,
    build_candidate_predictions,
    suppress_duplicates,
)
from levelcast.operators.rescoring import RESCORED_SCHEMA, rescore
from levelcast.plans import maintenance
from levelcast.queries.snapshot import EXPORTED_AT, SERVED_MODEL, Snapshot
from levelcast.settings import LiveSettings, RiskBands
from levelcast.sources.table import Table


def stored_prediction_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored predictions against subsequent readings, per model version."""
    snapshot = Snapshot(spark, data_dir)
    return evaluate_stored_predictions(
        snapshot.table("prediction"), snapshot.table("sensor_reading")
    )


def compact_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate predictions stored more than once for the same sensor and bin."""
    return maintenance.compact_predictions(Snapshot(spark, data_dir).prediction_copy())


def reband_predictions(
    spark: SparkSession, data_dir: str, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Apply the current risk bands to stored predictions and count them by old and new risk level."""
    return maintenance.reband_predictions(
        Snapshot(spark, data_dir).prediction_copy(), bands
    )


def rescore_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each distinct stored prediction with the served model and save both scores to a separate table."""
    snapshot = Snapshot(spark, data_dir)
    stored_predictions = snapshot.table("prediction")
    readings = snapshot.table("sensor_reading")
    table = Table(spark, snapshot.scratch("rescored"), RESCORED_SCHEMA)
    table.overwrite(
        rescore(
            stored_predictions, readings, snapshot.bundle(SERVED_MODEL), LiveSettings()
        )
    )
    return table.read()


def upsert_location_risk(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Upsert a live run into the latest stored predictions and return each location's current risk."""
    snapshot = Snapshot(spark, data_dir)
    settings = LiveSettings(clock)
    stored_predictions = snapshot.table("prediction")
    table = maintenance.location_risk_table(spark, snapshot.scratch("risk"))
    maintenance.store_location_risk(table, stored_predictions)
    candidates = build_candidate_predictions(
        snapshot.live_features(clock), snapshot.bundle(SERVED_MODEL), settings
    )
    maintenance.upsert_location_risk(
        table,
        to_prediction_schema(
            suppress_duplicates(candidates, stored_predictions, settings)
        ),
    )
    return table.read()
