"""Train and serve per-station models, falling back to the pooled model for stations without one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.columns import FLAGS
from levelcast.functions.risk import logistic, risk_level
from levelcast.functions.sql import quoted
from levelcast.functions.time import plus_minutes
from levelcast.models.per_station import STATION_MODELS_SCHEMA, fit_station_models
from levelcast.models.training import Trainer
from levelcast.operators.features import filter_complete_features, latest_features
from levelcast.operators.labels import (
    LabelledDataset,
    impute_features,
    with_station_threshold,
)
from levelcast.operators.resample import STATION_KEYS, bin_readings
from levelcast.plans.outputs import STATION_PREDICTIONS
from levelcast.settings import LogisticSettings, RiskBands
from levelcast.sources.csv import write_csv
from levelcast.sources.model_store import ModelStore
from levelcast.sources.scratch import materialize
from levelcast.sources.table import Table


def train_station_models(
    dataset: LabelledDataset,
    model_dir: str,
    settings: LogisticSettings = LogisticSettings(),
) -> None:
    """Fit and save each station's model and threshold, then the pooled model. All share its feature order."""
    spark = dataset.rows.sparkSession
    trainer = Trainer.of(dataset)
    train_df = (
        with_station_threshold(dataset)
        .filter("split = 'train'")
        .withColumn("target", F.col("own_target"))
    )
    thresholds = train_df.groupBy(*STATION_KEYS).agg(
        F.expr("max(own_threshold) AS hazard_threshold")
    )
    models = fit_station_models(impute_features(train_df, trainer.medians), settings)
    _model_table(spark, model_dir).overwrite(models.join(thresholds, "station_id"))
    ModelStore(spark, model_dir).save(*trainer.fit([settings]))


def score_stations(
    readings: DataFrame, model_dir: str, output_dir: str, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Score each station's latest bin and write its risk with the model scope used: ``station`` or ``pooled``."""
    pooled_bundle = ModelStore(readings.sparkSession, model_dir).load()
    metadata = pooled_bundle.metadata
    signal = metadata.main_signal
    step = metadata.step_minutes
    latest_df = filter_complete_features(
        latest_features(
            bin_readings(readings, [signal], FLAGS, step), signal, STATION_KEYS, step
        )
    )
    fallbacks = {
        "hazard_threshold": metadata.hazard_threshold,
        "intercept": pooled_bundle.classifier.intercept,
        "weights": list(pooled_bundle.classifier.weights),
    }
    scoring_df = latest_df.join(
        _model_table(readings.sparkSession, model_dir).read().filter("fitted"),
        "station_id",
        "left",
    )
    scoring_df = scoring_df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fallbacks.items()}
    )
    feature_columns = [quoted(name) for name in metadata.feature_columns]
    score_expr = logistic(
        [f"weights[{index}]" for index in range(len(feature_columns))],
        "intercept",
        feature_columns,
    )
    predictions = materialize(
        scoring_df.withColumn("risk_score", F.expr(score_expr)).selectExpr(
            "station_id",
            "time",
            "if(fitted, 'station', 'pooled') AS model_scope",
            *fallbacks,
            "risk_score",
            f"{risk_level('risk_score', bands)} AS risk_level",
            f"{plus_minutes('time', metadata.prediction_horizon_minutes)} AS predicted_hazard_ts",
        )
    )
    # CSV does not support array columns, so serialize the weights as JSON.
    write_csv(
        predictions.withColumn("weights", F.to_json("weights")),
        f"{output_dir}/{STATION_PREDICTIONS}",
    )
    return predictions


def _model_table(spark: SparkSession, model_dir: str) -> Table:
    return Table(
        spark,
        f"{model_dir}/stations",
        f"{STATION_MODELS_SCHEMA}, hazard_threshold double",
        STATION_KEYS,
    )
