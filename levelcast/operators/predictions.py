"""Generate predictions from features and maintain stored predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelcast.functions.risk import read_provenance, risk_level
from levelcast.functions.time import instant, plus_minutes
from levelcast.models.bundle import ModelBundle, ModelMetadata
from levelcast.settings import LiveSettings, RiskBands


def predict(
    features: DataFrame,
    bundle: ModelBundle,
    keys: Sequence[str],
    bands: RiskBands = RiskBands(),
) -> DataFrame:
    """Score features and return ``keys``, ``time``, ``risk_score``, ``risk_level`` and the forecast timestamp."""
    return bundle.score(features).selectExpr(
        *keys,
        "time",
        "risk_score",
        f"{risk_level('risk_score', bands)} AS risk_level",
        f"{plus_minutes('time', bundle.metadata.prediction_horizon_minutes)} AS predicted_hazard_ts",
    )


def build_provenance_json(metadata: ModelMetadata, settings: LiveSettings) -> Column:
    """Build a JSON column identifying the model and sensor for each prediction."""
    fields = {
        "model_name": F.lit(metadata.best_model_name),
        "model_version": F.lit(settings.model_version),
        "phase": F.lit(settings.phase),
        "main_signal": F.lit(metadata.main_signal),
        "hazard_threshold": F.lit(metadata.hazard_threshold).cast("double"),
        "prediction_horizon_minutes": F.lit(metadata.prediction_horizon_minutes),
        "station_id": F.col("station_id"),
        "sensor_type": F.lit(settings.sensor_type),
    }
    return F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )


def build_candidate_predictions(
    features: DataFrame,
    bundle: ModelBundle,
    settings: LiveSettings,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build live predictions with ``meta_json``, before duplicate suppression."""
    scored = predict(
        features,
        bundle,
        [*passthrough_cols, "station_id", "location_id"],
        settings.bands,
    )
    return scored.withColumn(
        "meta_json", build_provenance_json(bundle.metadata, settings)
    )


def get_recently_scored_locations(
    predictions: DataFrame, settings: LiveSettings
) -> DataFrame:
    """Return locations with a stored prediction whose bin starts in or after the deduplication window."""
    return (
        predictions.filter(f"time_stamp >= {instant(settings.duplicate_start)}")
        .select("location_id")
        .distinct()
    )


def suppress_duplicates(
    candidates: DataFrame, stored: DataFrame, settings: LiveSettings
) -> DataFrame:
    """Keep candidates whose location is non-null and has no recent stored prediction.

    Candidates are not deduplicated against each other.
    """
    return candidates.filter("location_id IS NOT NULL").join(
        get_recently_scored_locations(stored, settings), "location_id", "left_anti"
    )


def to_prediction_schema(candidates: DataFrame) -> DataFrame:
    """Project candidates to the prediction table schema."""
    return candidates.selectExpr(
        "location_id",
        "time AS time_stamp",
        "risk_score",
        "risk_level",
        "predicted_hazard_ts",
        "meta_json",
    )


def with_provenance(predictions: DataFrame, *fields: str) -> DataFrame:
    """Extract ``fields`` from ``meta_json`` and prepend them as string columns."""
    parsed = predictions.withColumn("meta", F.expr(read_provenance("meta_json")))
    return parsed.select(*(f"meta.{name}" for name in fields), *predictions.columns)


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Keep the highest-risk row per location, bin, sensor and model version, with the row count in ``copies``."""
    dedup_keys = ["location_id", "time_stamp", "station_id", "model_version"]
    grouped = with_provenance(predictions, "station_id", "model_version").groupBy(
        *dedup_keys
    )
    highest_risk = F.expr(
        "max(struct(risk_score, predicted_hazard_ts, risk_level, meta_json)) AS kept"
    )
    value_cols = [
        "kept.risk_score",
        "kept.risk_level",
        "kept.predicted_hazard_ts",
        "kept.meta_json",
    ]
    return grouped.agg(highest_risk, F.expr("count(*) AS copies")).select(
        *dedup_keys, *value_cols, "copies"
    )


def reassign_risk_levels(predictions: DataFrame, bands: RiskBands) -> DataFrame:
    return predictions.withColumn("risk_level", F.expr(risk_level("risk_score", bands)))


def count_band_transitions(predictions: DataFrame, bands: RiskBands) -> DataFrame:
    """Count predictions and locations by model version, old risk level and new risk level under ``bands``."""
    transitions = with_provenance(predictions, "model_version").groupBy(
        "model_version",
        F.expr("risk_level AS old_level"),
        F.expr(f"{risk_level('risk_score', bands)} AS new_level"),
    )
    return transitions.agg(
        F.expr("count(*) AS predictions"),
        F.expr("count(DISTINCT location_id) AS locations"),
    )


def get_latest_location_risk(
    predictions: DataFrame, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Return the latest prediction for each location, breaking ties by highest risk score."""
    latest = predictions.groupBy("location_id").agg(
        F.expr("max(struct(time_stamp, risk_score)) AS first")
    )
    return reassign_risk_levels(latest.select("location_id", "first.*"), bands)
