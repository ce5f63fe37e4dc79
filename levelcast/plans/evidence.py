"""Evaluate a saved model on the test split and report the results."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from levelcast.functions.risk import decision_label
from levelcast.functions.sql import finite_or_null, quoted
from levelcast.models.bundle import ModelBundle
from levelcast.operators.metrics import (
    CONFUSION_CELLS,
    METRICS,
    build_classification_report,
    evaluate,
)
from levelcast.plans.outputs import EVIDENCE_REPORT, TEST_PREDICTIONS
from levelcast.sources.csv import read_csv, require_columns, write_csv
from levelcast.sources.files import SharedPath
from levelcast.sources.model_store import ModelStore
from levelcast.sources.scratch import materialize, create_local_df

_REPORT_SCHEMA = ", ".join(
    [
        "model_name string, main_signal string, prediction_horizon_minutes int, hazard_threshold double",
        "test_rows bigint",
        *(f"{name} bigint" for name in CONFUSION_CELLS),
        *(f"{name} double" for name in METRICS),
    ]
)


def score_test_split(dataset: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Return the test rows with their ``risk_score``. Raises ValueError if the test split is empty."""
    test_df = bundle.score(dataset.filter("split = 'test'"))
    scored = materialize(
        test_df.select("time", "station_id", "split", "target", "risk_score")
    )
    if scored.isEmpty():
        raise ValueError("the dataset has no test rows")
    return scored


def save_test_predictions(scored: DataFrame, output_dir: str) -> DataFrame:
    """Write the predicted probability and label of every scored test row for auditing."""
    predictions = scored.selectExpr(
        "time",
        "station_id",
        "target",
        "risk_score AS predicted_probability",
        f"{decision_label('risk_score')} AS predicted_label",
    )
    write_csv(predictions, f"{output_dir}/{TEST_PREDICTIONS}")
    return predictions


def evidence_report(
    spark: SparkSession, dataset_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Write the nested JSON report and the per-row test predictions. Returns the report as one flat row."""
    SharedPath(spark, dataset_path).require("training dataset")
    bundle = ModelStore(spark, model_dir).load()
    scored = score_test_split(
        _read_dataset(spark, dataset_path, bundle.metadata.feature_columns), bundle
    )
    metrics = evaluate(scored, ["split"]).collect()[0].asDict()
    report_metadata = {
        "model_name": bundle.metadata.best_model_name,
        "main_signal": bundle.metadata.main_signal,
        "prediction_horizon_minutes": bundle.metadata.prediction_horizon_minutes,
        "hazard_threshold": bundle.metadata.hazard_threshold,
        "test_rows": metrics["bins"],
    }
    report_df = create_local_df(spark, [{**report_metadata, **metrics}], _REPORT_SCHEMA)
    report = {
        **report_metadata,
        "metrics": {name: metrics[name] for name in METRICS},
        "confusion_matrix": {name: metrics[name] for name in CONFUSION_CELLS},
        "classification_report": {
            row.label: _format_class_entry(row)
            for row in build_classification_report(report_df).collect()
        },
    }
    SharedPath(spark, f"{output_dir}/{EVIDENCE_REPORT}").write_json(report)
    save_test_predictions(scored, output_dir)
    return report_df


def _read_dataset(
    spark: SparkSession, path: str, feature_cols: Sequence[str]
) -> DataFrame:
    raw_df = read_csv(spark, path)
    require_columns(
        raw_df,
        ["split", "target", "station_id", "time", *feature_cols],
        f"the dataset {path}",
    )
    feature_exprs = (
        f"{finite_or_null(f'try_cast({quoted(name)} AS double)')} AS {quoted(name)}"
        for name in feature_cols
    )
    return raw_df.selectExpr(
        "station_id", "time", "split", "int(double(target)) AS target", *feature_exprs
    )


def _format_class_entry(row: Row) -> Any:
    """Format a classification report row as a scalar for accuracy, or a dict of all four metrics otherwise."""
    if row.label == "accuracy":
        return row.f1_score
    return {
        "precision": row.precision,
        "recall": row.recall,
        "f1-score": row.f1_score,
        "support": row.support,
    }
