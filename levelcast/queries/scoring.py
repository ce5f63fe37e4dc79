"""Queries that score station readings with saved models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.operators.features import build_file_features, grid_features
from levelcast.operators.predictions import predict
from levelcast.operators.resample import STATION_KEYS
from levelcast.plans import file_scoring
from levelcast.queries.snapshot import FOREST_MODEL, SERVED_MODEL, Snapshot
from levelcast.sources.csv import write_csv
from levelcast.sources.model_store import ModelStore
from levelcast.sources.table import Table

_HISTORY_SCHEMA = "station_id string, time timestamp, risk_score double, risk_level string, predicted_hazard_ts timestamp"


def score_file(spark: SparkSession, data_dir: str, resample: bool = False) -> DataFrame:
    """Write the readings to CSV and score the file, by default using each station's last six rows."""
    snapshot = Snapshot(spark, data_dir)
    readings_path = snapshot.scratch("readings")
    write_csv(snapshot.table("station_readings"), readings_path)
    output_dir = snapshot.scratch("predictions")
    return file_scoring.score_file(
        spark, readings_path, snapshot.model_folder(), output_dir, resample=resample
    )


def score_file_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run file scoring on each station's latest five-minute bin, using the same features as training."""
    return score_file(spark, data_dir, resample=True)


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table with the served model's predictions for every station bin and return its rows."""
    snapshot = Snapshot(spark, data_dir)
    table = Table(spark, snapshot.scratch("history"), _HISTORY_SCHEMA)
    table.overwrite(_score_all_bins(snapshot, SERVED_MODEL))
    return table.read()


def score_history_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every station bin with the saved random forest."""
    return _score_all_bins(Snapshot(spark, data_dir), FOREST_MODEL).drop(
        "predicted_hazard_ts"
    )


def model_bundle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each model bundle, then score every station with the reloaded model."""
    snapshot = Snapshot(spark, data_dir)
    scored_dfs = []
    for name, bundle in snapshot.bundles().items():
        store = ModelStore(spark, snapshot.scratch("model"))
        store.save(bundle)
        loaded_bundle = store.load()
        metadata = loaded_bundle.metadata
        scored_df = loaded_bundle.score(
            build_file_features(
                snapshot.table("station_readings"), metadata.main_signal
            )
        )
        scored_dfs.append(
            scored_df.select(
                F.lit(name).alias("bundle_name"),
                "station_id",
                F.lit(metadata.best_model_name).alias("best_model_name"),
                F.lit(metadata.hazard_threshold).alias("hazard_threshold"),
                F.lit(metadata.prediction_horizon_minutes).alias(
                    "prediction_horizon_minutes"
                ),
                F.lit(",".join(metadata.feature_columns)).alias("feature_order"),
                "risk_score",
            )
        )
    return reduce(DataFrame.union, scored_dfs)


def tail_grid_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew per station: scores from the last six raw rows versus resampled features."""
    snapshot = Snapshot(spark, data_dir)
    return file_scoring.compare_tail_and_grid(
        snapshot.table("station_readings"), snapshot.bundle(SERVED_MODEL)
    )


def _score_all_bins(data: Snapshot, model: str) -> DataFrame:
    bundle = data.bundle(model)
    return predict(
        grid_features(data.table("station_readings"), bundle.metadata.dataset_settings),
        bundle,
        STATION_KEYS,
    )
