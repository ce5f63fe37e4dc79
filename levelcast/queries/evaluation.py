"""Queries that evaluate the saved models on the station readings."""

from pyspark.sql import DataFrame, SparkSession

from levelcast.models.logistic import LogisticModel
from levelcast.models.training import RESULTS_SCHEMA, evaluate_held_out, rank_results
from levelcast.operators import metrics, spans
from levelcast.operators.labels import HOLDOUT_SPLITS
from levelcast.operators.predictions import predict
from levelcast.operators.quality import flag_observed_levels
from levelcast.operators.resample import STATION_KEYS
from levelcast.plans import evidence
from levelcast.queries.snapshot import SERVED_MODEL, Snapshot
from levelcast.sources.csv import write_csv
from levelcast.sources.scratch import create_local_df


def evidence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the served model's confusion matrix and metrics on the test split of the saved dataset."""
    snapshot = Snapshot(spark, data_dir)
    dataset_path = snapshot.scratch("dataset")
    write_csv(snapshot.dataset().rows, dataset_path)
    return evidence.evidence_report(
        spark, dataset_path, snapshot.model_folder(), snapshot.scratch("evidence")
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's probability and label for every test row, for auditing."""
    snapshot = Snapshot(spark, data_dir)
    scored_df = evidence.score_test_split(
        snapshot.dataset().rows, snapshot.bundle(SERVED_MODEL)
    )
    return evidence.save_test_predictions(scored_df, snapshot.scratch("holdout"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class on the test split, with accuracy and averages."""
    snapshot = Snapshot(spark, data_dir)
    scored_df = evidence.score_test_split(
        snapshot.dataset().rows, snapshot.bundle(SERVED_MODEL)
    )
    return metrics.build_classification_report(metrics.confusion_matrix(scored_df))


def station_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served model per station and split, to find where it misses hazards or raises false alarms."""
    snapshot = Snapshot(spark, data_dir)
    return metrics.evaluate(
        snapshot.bundle(SERVED_MODEL).score(snapshot.dataset().rows),
        ["station_id", "split"],
    )


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by validation F1, breaking ties by simpler model, then by ascending name."""
    snapshot = Snapshot(spark, data_dir)
    bundles = snapshot.bundles()
    names = sorted(
        bundles,
        key=lambda name: (
            bundles[name].metadata.best_model_name != LogisticModel.name,
            name,
        ),
    )
    results = rank_results(
        evaluate_held_out(
            snapshot.dataset(), [bundles[name] for name in names], metrics.NINE_DECIMALS
        )
    )
    rows = [
        {"bundle_name": name, "model": bundles[name].metadata.best_model_name, **result}
        for name, result in zip(names, results, strict=True)
    ]
    return create_local_df(
        spark,
        rows,
        f"bundle_name string, model string, {RESULTS_SCHEMA}, place int, is_best boolean",
    )


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missed hazards and false alarms at every cutoff, and select the best on the validation split."""
    snapshot = Snapshot(spark, data_dir)
    return metrics.sweep_cutoffs(
        snapshot.bundle(SERVED_MODEL).score(snapshot.dataset().rows),
        HOLDOUT_SPLITS,
        choose_on="valid",
    )


def risk_band_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed hazard rate per risk band, reporting already hazardous bins separately."""
    snapshot = Snapshot(spark, data_dir)
    dataset = snapshot.dataset()
    return metrics.compute_band_reliability(
        snapshot.bundle(SERVED_MODEL).score(dataset.rows), dataset.threshold
    )


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served model with a persistence baseline, which assumes the level will not change."""
    snapshot = Snapshot(spark, data_dir)
    dataset = snapshot.dataset()
    return metrics.compare_with_persistence(
        snapshot.bundle(SERVED_MODEL).score(dataset.rows), dataset.threshold
    )


def gap_fill_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics for observed and interpolated bins, as interpolation adds look-ahead bias."""
    snapshot = Snapshot(spark, data_dir)
    scored_df = snapshot.bundle(SERVED_MODEL).score(
        snapshot.dataset().rows.filter("split = 'test'")
    )
    flagged_df = flag_observed_levels(scored_df, snapshot.table("station_readings"))
    return metrics.evaluate(flagged_df, ["signal_observed", "future_observed"])


def episode_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the served model warned in the 30 minutes before each hazard episode, and the lead time."""
    snapshot = Snapshot(spark, data_dir)
    dataset = snapshot.dataset()
    scores = predict(dataset.grid, snapshot.bundle(SERVED_MODEL), STATION_KEYS)
    return spans.compute_episode_warnings(
        dataset.grid, scores, dataset.threshold, dataset.settings.horizon_steps
    )
