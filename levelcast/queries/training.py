"""Queries for model training, tuning, validation and promotion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.columns import FEATURES
from levelcast.functions.risk import decision_label
from levelcast.functions.sql import double
from levelcast.models.per_station import STATION_MODELS_SCHEMA, fit_station_models
from levelcast.models.training import Trainer, evaluate_held_out
from levelcast.operators.features import grid_features
from levelcast.operators.labels import (
    feature_medians,
    impute_features,
    with_station_threshold,
)
from levelcast.operators.metrics import CONFUSION_CELLS
from levelcast.operators.predictions import predict, with_provenance
from levelcast.operators.sensors import LIVE_KEYS
from levelcast.plans import training
from levelcast.plans.drift_check import drift_report
from levelcast.plans.evidence import evidence_report
from levelcast.plans.file_scoring import score_file
from levelcast.plans.outputs import COMBINED_READINGS, TRAINING_DATASET
from levelcast.plans.station_models import score_stations, train_station_models
from levelcast.plans.walk_forward import walk_forward
from levelcast.queries.snapshot import EXPORTED_AT, Snapshot
from levelcast.settings import (
    DriftSettings,
    ForestSettings,
    LiveSettings,
    LogisticSettings,
)
from levelcast.sources.csv import read_csv
from levelcast.sources.model_store import ModelStore
from levelcast.sources.scratch import create_local_df
from levelcast.sources.table import Table

TUNING_CANDIDATES = (
    LogisticSettings(c=0.0001),
    LogisticSettings(c=0.01),
    LogisticSettings(c=1.0),
    ForestSettings(max_depth=5),
    ForestSettings(max_depth=10),
)


def train_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression and random forest models on the station files and save the better one."""
    snapshot = Snapshot(spark, data_dir)
    return training.train_and_select(
        spark,
        snapshot.station_folder(),
        snapshot.scratch("model"),
        snapshot.scratch("training"),
    )


def train_then_serve(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = EXPORTED_AT,
    work_dir: str | None = None,
) -> DataFrame:
    """Train, then run file scoring, live scoring, the evidence report and the drift check from saved artifacts.

    Returns the file and live predictions. Training is skipped if ``work_dir`` already contains
    a model, for example after an interrupted run.
    """
    snapshot = Snapshot(spark, data_dir)
    work_dir = work_dir or snapshot.scratch("serving")
    model_dir = f"{work_dir}/model"
    dataset_path = f"{work_dir}/{TRAINING_DATASET}"
    if not ModelStore(spark, model_dir).versions():
        training.train_and_select(spark, snapshot.station_folder(), model_dir, work_dir)

    file_predictions = score_file(
        spark, f"{work_dir}/{COMBINED_READINGS}", model_dir, work_dir
    )
    table = snapshot.prediction_copy()
    snapshot.live_job(clock, model_dir, work_dir).run(table)
    model_name = (
        evidence_report(spark, dataset_path, model_dir, work_dir).first().model_name
    )
    drift_report(
        dataset_path,
        snapshot.table("sensor_reading"),
        snapshot.fleet(),
        work_dir,
        DriftSettings(clock),
    )

    live_predictions = with_provenance(
        table.read_appended(), "station_id"
    ).withColumnRenamed("time_stamp", "time")
    columns = [
        "station_id",
        "time",
        F.lit(model_name).alias("model_name"),
        "risk_score",
        "risk_level",
    ]
    return file_predictions.select(F.lit("file").alias("source"), *columns).union(
        live_predictions.select(F.lit("live"), *columns)
    )


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the train split and return its coefficients, imputation medians and objective."""
    snapshot = Snapshot(spark, data_dir)
    settings = LogisticSettings()
    trainer = Trainer.of(snapshot.dataset())
    [fit] = trainer.logistic(settings)
    ModelStore(spark, snapshot.scratch("model")).save(
        trainer.bundle(fit.model, settings)
    )
    terms = [
        *zip(FEATURES, fit.model.weights, trainer.medians, strict=True),
        ("intercept", fit.model.intercept, None),
    ]
    schema = "term string, coefficient double, fill_value double, train_rows bigint, objective double"
    return create_local_df(
        spark, [(*term, trainer.rows, fit.objective) for term in terms], schema
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 300-tree random forest on the train split, save and reload it, and score the held-out rows."""
    snapshot = Snapshot(spark, data_dir)
    dataset = snapshot.dataset()
    store = ModelStore(spark, snapshot.scratch("model"))
    store.save(*Trainer.of(dataset).fit([ForestSettings()]))
    predictions = store.load().score(dataset.held_out, "predicted_probability")
    label_expr = f"{decision_label('predicted_probability')} AS predicted_label"
    return predictions.selectExpr(
        "station_id", "time", "split", "target", "predicted_probability", label_expr
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 19 features by their impurity-based importance in the fitted random forest."""
    importances = Trainer.of(Snapshot(spark, data_dir).dataset()).forest().importances
    ranked_indices = sorted(range(len(FEATURES)), key=lambda index: -importances[index])
    rows = [
        (FEATURES[index], index + 1, importances[index], rank)
        for rank, index in enumerate(ranked_indices, 1)
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, feature_position int, importance double, place int",
    )


def tune_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best of five hyperparameter configurations by F1 on the chronological validation split."""
    snapshot = Snapshot(spark, data_dir)
    best_bundle, results = training.select_model(snapshot.dataset(), TUNING_CANDIDATES)
    ModelStore(spark, snapshot.scratch("model")).save(best_bundle)
    return results.drop("hazard_threshold")


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit logistic regression on an expanding window, testing each fit on the next fifth of the timeline."""
    return walk_forward(
        grid_features(Snapshot(spark, data_dir).table("station_readings"))
    )


def station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression model per station using its own hazard threshold and save all to one table."""
    snapshot = Snapshot(spark, data_dir)
    dataset = snapshot.dataset()
    train_df = (
        with_station_threshold(dataset)
        .filter("split = 'train'")
        .withColumn("target", F.col("own_target"))
    )
    table = Table(
        spark, snapshot.scratch("models"), STATION_MODELS_SCHEMA, ["station_id"]
    )
    table.overwrite(
        fit_station_models(impute_features(train_df, feature_medians(dataset.train)))
    )
    return table.read()


def score_live_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's latest bin with its saved model, falling back to the pooled model."""
    snapshot = Snapshot(spark, data_dir)
    model_dir = snapshot.scratch("models")
    train_station_models(snapshot.dataset(), model_dir)
    return score_stations(
        snapshot.table("station_readings"), model_dir, snapshot.scratch("predictions")
    )


def train_on_live_readings(
    spark: SparkSession, data_dir: str, clock: datetime = EXPORTED_AT
) -> DataFrame:
    """Score live sensors with a logistic regression model retrained on their last week of raw values."""
    snapshot = Snapshot(spark, data_dir)
    live_settings = LiveSettings(clock, training.LIVE_TRAINING_HOURS)
    dataset = training.build_live_dataset(
        snapshot.table("sensor_reading"), snapshot.fleet(), live_settings
    )
    trainer = Trainer.of(dataset)
    store = ModelStore(spark, snapshot.scratch("model"))
    store.save(*trainer.fit([LogisticSettings()]))
    bundle = store.load()
    [metrics] = evaluate_held_out(dataset, [bundle])
    return predict(snapshot.live_features(clock), bundle, LIVE_KEYS).selectExpr(
        *LIVE_KEYS,
        "time",
        f"{trainer.rows}L AS train_rows",
        f"{double(dataset.threshold)} AS hazard_threshold",
        f"{double(metrics['test_roc_auc'])} AS test_roc_auc",
        "risk_score",
        "risk_level",
    )


def retrain_live_then_report(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = EXPORTED_AT,
    work_dir: str | None = None,
) -> DataFrame:
    """Retrain on live sensor values and return a one-row evidence and drift summary from the saved artifacts.

    Training is skipped if ``work_dir`` already contains a model, for example after an interrupted run.
    """
    snapshot = Snapshot(spark, data_dir)
    readings = snapshot.table("sensor_reading")
    fleet = snapshot.fleet()
    work_dir = work_dir or snapshot.scratch("retraining")
    model_dir = f"{work_dir}/model"
    dataset_path = f"{work_dir}/{TRAINING_DATASET}"
    if not ModelStore(spark, model_dir).versions():
        live_settings = LiveSettings(clock, training.LIVE_TRAINING_HOURS)
        training.train_live(
            readings, fleet, model_dir, work_dir, live_settings, [LogisticSettings()]
        )

    evidence = evidence_report(spark, dataset_path, model_dir, work_dir)
    profiles = drift_report(
        dataset_path, readings, fleet, work_dir, DriftSettings(clock)
    )
    live_profile, training_profile = sorted(
        profiles.collect(), key=lambda profile: profile.name
    )
    train_row_count = read_csv(spark, dataset_path).filter("split = 'train'").count()
    return evidence.selectExpr(
        "main_signal",
        "hazard_threshold",
        f"{train_row_count}L AS train_rows",
        "test_rows",
        "false_negative + true_positive AS test_hazards",
        *CONFUSION_CELLS,
        *("precision", "recall", "f1_score", "roc_auc"),
        f"{training_profile['count']}L AS training_count",
        f"{double(training_profile.p50)} AS training_median",
        f"{live_profile['count']}L AS live_count",
        f"{double(live_profile.p50)} AS live_median",
        f"{double(live_profile.median_ratio)} AS median_ratio",
    ).withColumn("drifted", F.lit(live_profile.drifted).cast("boolean"))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain logistic regression, promote it if it beats the served model on validation F1, and report the result."""
    snapshot = Snapshot(spark, data_dir)
    return training.retrain_and_promote(
        snapshot.dataset(), ModelStore(spark, snapshot.model_folder())
    )
