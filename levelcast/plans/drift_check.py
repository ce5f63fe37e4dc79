"""Detect drift between live sensor readings and the model's training data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from levelcast.functions.parsing import parse_number, strip
from levelcast.operators.drift import compare_signals, live_values
from levelcast.operators.quantiles import PROFILE_COLUMNS
from levelcast.operators.sensors import Fleet
from levelcast.plans.outputs import DRIFT_REPORT
from levelcast.settings import DriftSettings
from levelcast.sources.csv import read_csv
from levelcast.sources.files import SharedPath

log = logging.getLogger(__name__)

# Candidate signal columns, in order of preference.
SIGNAL_COLUMNS = ("level_signal", "level")


def read_training_signal(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Read a saved dataset's signal as ``level_signal``. Non-numeric values become null."""
    SharedPath(spark, dataset_path).require("training dataset")
    raw_df = read_csv(spark, dataset_path)
    for name in SIGNAL_COLUMNS:
        if name in raw_df.columns:
            return raw_df.selectExpr(f"{strip(name)} AS cell").selectExpr(
                f"{parse_number('cell')} AS level_signal"
            )
    raise ValueError(
        f"the dataset {dataset_path} has neither of the columns {' and '.join(SIGNAL_COLUMNS)}"
    )


def drift_report(
    dataset_path: str,
    readings: DataFrame,
    sensor_tables: Fleet,
    output_dir: str,
    settings: DriftSettings,
) -> DataFrame:
    """Profile the training and live signals, write a JSON drift report and log a warning if drift is detected."""
    spark = readings.sparkSession
    training_signal = read_training_signal(spark, dataset_path)
    comparison = compare_signals(
        training_signal, live_values(readings, sensor_tables, settings), settings
    )
    profile_rows = comparison.collect()
    median_ratio = profile_rows[0].median_ratio
    drifted = profile_rows[0].drifted
    profiles = {
        row.name: {key: row[key] for key in ("name", *PROFILE_COLUMNS)}
        for row in profile_rows
    }
    report = {**profiles, "median_ratio": median_ratio, "drifted": drifted}
    SharedPath(spark, f"{output_dir}/{DRIFT_REPORT}").write_json(report)
    if drifted:
        log.warning(
            "The live median is %.3g times the training median: calibrate, or retrain on live values",
            median_ratio,
        )
    return comparison
