"""Training pipelines: build a labelled dataset from station files or live readings and select a model to serve."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from levelcast.columns import DATASET_SCHEMA, FEATURES, MEASURES
from levelcast.functions.time import MINUTES_PER_HOUR
from levelcast.models.bundle import ModelBundle
from levelcast.models.training import (
    RESULTS_SCHEMA,
    Candidate,
    Trainer,
    evaluate_held_out,
    rank_results,
)
from levelcast.operators.features import build_features_from_bins, grid_features
from levelcast.operators.labels import (
    HOLDOUT_SPLITS,
    SPLITS,
    LabelledDataset,
    feature_medians,
    impute_features,
    label_hazards,
)
from levelcast.operators.resample import BlockSpec, bin_readings
from levelcast.operators.sensors import LIVE_KEYS, Fleet, get_live_readings
from levelcast.plans.ingest import ingest_station_files
from levelcast.plans.outputs import FEATURE_MEDIANS, MODEL_RESULTS, TRAINING_DATASET
from levelcast.settings import (
    DatasetSettings,
    ForestSettings,
    IngestSettings,
    LiveSettings,
    LogisticSettings,
)
from levelcast.sources.csv import write_csv
from levelcast.sources.files import SharedPath
from levelcast.sources.model_store import ModelStore
from levelcast.sources.scratch import scratch_scope, create_local_df

log = logging.getLogger(__name__)

DEFAULT_CANDIDATES = (LogisticSettings(), ForestSettings())

# A week of live readings is enough to train on, and excludes timestamps from clocks that were reset to 1970.
LIVE_TRAINING_HOURS = 168


def build_training_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: DatasetSettings = DatasetSettings(),
    ingest_settings: IngestSettings = IngestSettings(),
) -> LabelledDataset:
    """Ingest a directory of station files and save the resampled grid with features, splits and labels."""
    ingest_result = ingest_station_files(spark, input_dir, output_dir, ingest_settings)
    bins = bin_readings(ingest_result.readings, step_minutes=settings.step_minutes)
    dataset = label_hazards(
        build_features_from_bins(bins, MEASURES, settings), settings
    )
    log.info(
        "Hazard threshold from %d files: %s", ingest_result.files, dataset.threshold
    )
    write_csv(
        dataset.rows.select(StructType.fromDDL(DATASET_SCHEMA).names),
        f"{output_dir}/{TRAINING_DATASET}",
    )
    return replace(dataset, source_files=ingest_result.files)


def build_live_dataset(
    readings: DataFrame,
    sensor_tables: Fleet,
    live_settings: LiveSettings,
    settings: DatasetSettings = DatasetSettings(),
) -> LabelledDataset:
    """Build a dataset from the database's raw values, so the model needs no calibration at serving time."""
    settings = replace(settings, signal="raw_value")
    live_readings = get_live_readings(
        readings, sensor_tables, live_settings
    ).withColumnRenamed("level_signal", settings.signal)
    blocks = BlockSpec(
        total_bins=sensor_tables.size
        * live_settings.lookback_hours
        * MINUTES_PER_HOUR
        // settings.step_minutes
    )
    return label_hazards(
        grid_features(live_readings, settings, LIVE_KEYS, blocks),
        settings,
        compact=True,
    )


def build_feature_matrix(dataset: LabelledDataset, output_dir: str) -> DataFrame:
    """Impute null features with the train medians, and save the medians for scoring."""
    medians = feature_medians(dataset.train)
    payload = {"feature_columns": FEATURES, "medians": medians}
    SharedPath(dataset.rows.sparkSession, f"{output_dir}/{FEATURE_MEDIANS}").write_json(
        payload
    )
    return impute_features(
        dataset.rows.select("station_id", "time", "split", "target", *FEATURES), medians
    )


def select_model(
    dataset: LabelledDataset, candidates: Sequence[Candidate]
) -> tuple[ModelBundle, DataFrame]:
    """Fit every candidate on the train split and select the best by validation F1, without refitting.

    Returns the best model, and one row per candidate with its settings and metrics on both holdout splits.
    """
    trainer = Trainer.of(dataset)
    bundles = trainer.fit(candidates)
    evaluations = list(
        zip(bundles, rank_results(evaluate_held_out(dataset, bundles)), strict=True)
    )
    [best_bundle] = (bundle for bundle, result in evaluations if result["is_best"])
    dataset_stats = {"train_rows": trainer.rows, "hazard_threshold": dataset.threshold}
    rows = [
        {
            "candidate": candidate_id,
            "model": bundle.classifier.name,
            **bundle.fit_settings,
            **dataset_stats,
            **result,
        }
        for candidate_id, (bundle, result) in enumerate(evaluations, 1)
    ]
    schema = "candidate int, model string, c double, max_depth int, train_rows bigint, hazard_threshold double"
    return best_bundle, create_local_df(
        dataset.rows.sparkSession, rows, f"{schema}, {RESULTS_SCHEMA}, is_best boolean"
    )


def save_best_model(
    dataset: LabelledDataset,
    model_dir: str,
    output_dir: str,
    candidates: Sequence[Candidate],
) -> DataFrame:
    """Write the candidate leaderboard, best first, then save the best model for serving.

    The model is written last, so its presence means that all other outputs are complete.
    """
    best_bundle, results = select_model(dataset, candidates)
    sorted_results = results.coalesce(1).sortWithinPartitions(
        results.valid_f1.desc(), "candidate"
    )
    leaderboard = sorted_results.drop("candidate", "c", "max_depth")
    write_csv(leaderboard, f"{output_dir}/{MODEL_RESULTS}")
    ModelStore(results.sparkSession, model_dir).save(best_bundle)
    log.info("Saved the best model, %s, to %s", best_bundle.classifier.name, model_dir)
    return leaderboard


def train_and_select(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    settings: DatasetSettings = DatasetSettings(),
    ingest_settings: IngestSettings = IngestSettings(),
    candidates: Sequence[Candidate] = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Run the end-to-end training job. Saves the readings, dataset, model results and best model."""
    with scratch_scope():
        dataset = build_training_dataset(
            spark, input_dir, output_dir, settings, ingest_settings
        )
        return save_best_model(dataset, model_dir, output_dir, candidates)


def train_live(
    readings: DataFrame,
    sensor_tables: Fleet,
    model_dir: str,
    output_dir: str,
    live_settings: LiveSettings,
    candidates: Sequence[Candidate] = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Run the training job on raw sensor values. Saves the dataset, model results and best model."""
    with scratch_scope():
        dataset = build_live_dataset(readings, sensor_tables, live_settings)
        write_csv(dataset.rows, f"{output_dir}/{TRAINING_DATASET}", compressed=True)
        return save_best_model(dataset, model_dir, output_dir, candidates)


def retrain_and_promote(
    dataset: LabelledDataset,
    store: ModelStore,
    candidate: Candidate = LogisticSettings(),
) -> DataFrame:
    """Fit a challenger model and promote it only if its validation F1 exceeds the served model's."""
    [challenger] = Trainer.of(dataset).fit([candidate])
    results = dict(
        zip(
            ("served", "new"),
            evaluate_held_out(dataset, [store.load(), challenger]),
            strict=True,
        )
    )
    promoted = results["new"]["valid_f1"] > results["served"]["valid_f1"]
    if promoted:
        store.save(challenger)
    [final_metrics] = evaluate_held_out(dataset, [store.load()])
    count_exprs = (f"count_if(split = '{split}') AS {split}_rows" for split in SPLITS)
    split_sizes = dataset.rows.selectExpr(*count_exprs).first().asDict()
    f1_scores = {
        f"{model}_{split}_f1": result[f"{split}_f1"]
        for model, result in results.items()
        for split in HOLDOUT_SPLITS
    }
    columns = [
        *(f"{name} bigint" for name in split_sizes),
        *(f"{name} double" for name in f1_scores),
    ]
    row = {
        **split_sizes,
        **f1_scores,
        "promoted": promoted,
        "final_valid_f1": final_metrics["valid_f1"],
    }
    schema = ", ".join([*columns, "promoted boolean", "final_valid_f1 double"])
    return create_local_df(dataset.rows.sparkSession, [row], schema)
