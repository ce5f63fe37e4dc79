"""Score each station in a readings file."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from levelcast.columns import FLAGS
from levelcast.functions.parsing import parse_flag, parse_number, parse_time, strip
from levelcast.functions.sql import evaluate_once, quoted
from levelcast.models.bundle import ModelBundle
from levelcast.operators.features import (
    DEFAULT_STATION,
    build_file_features,
    latest_features,
    select_scoring_readings,
)
from levelcast.operators.predictions import predict
from levelcast.operators.resample import STATION_KEYS, bin_readings
from levelcast.plans.outputs import FILE_PREDICTIONS
from levelcast.settings import RiskBands
from levelcast.sources.csv import read_csv, require_columns, write_csv
from levelcast.sources.model_store import ModelStore
from levelcast.sources.scratch import materialize

log = logging.getLogger(__name__)

# Shortened ISO timestamp formats used by spreadsheets and databases: no seconds, or an hour-only UTC offset.
COMMON_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd'T'HH:mm",
    "yyyy-MM-dd HH:mm:ss[.SSSSSS]X",
)


def read_readings_file(
    spark: SparkSession,
    path: str,
    signal: str,
    time_formats: Sequence[str] = COMMON_TIME_FORMATS,
) -> DataFrame:
    """Read the time, signal and flags from a CSV with a header, plus ``station_id`` and ``reading_id`` if present."""
    raw_df = read_csv(spark, path)
    required_cols = ["time", signal, *FLAGS]
    require_columns(raw_df, required_cols, f"the readings file {path}")
    optional_exprs = {
        "station_id": "station_id",
        "reading_id": "try_cast(reading_id AS bigint) AS reading_id",
    }
    return raw_df.withColumns(
        {name: F.expr(strip(quoted(name))) for name in required_cols}
    ).selectExpr(
        *(expr for name, expr in optional_exprs.items() if name in raw_df.columns),
        f"{evaluate_once(parse_time('time', time_formats))} AS time",
        f"{parse_number(quoted(signal))} AS {quoted(signal)}",
        *(f"{parse_flag(flag)} AS {flag}" for flag in FLAGS),
    )


def build_last_bin_features(readings: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Build features for each station's latest bin, resampling as in training instead of using raw rows."""
    step_minutes = bundle.metadata.step_minutes
    bins = bin_readings(
        select_scoring_readings(readings, bundle.metadata.main_signal),
        ["level_signal"],
        FLAGS,
        step_minutes,
    )
    return latest_features(bins, "level_signal", STATION_KEYS, step_minutes)


def score_file(
    spark: SparkSession,
    readings_path: str,
    model_dir: str,
    output_dir: str,
    bands: RiskBands = RiskBands(),
    resample: bool = False,
    time_formats: Sequence[str] = COMMON_TIME_FORMATS,
) -> DataFrame:
    """Write one risk prediction per station, from its latest six readings or, with ``resample``, its latest bin.

    Rows whose timestamp matches neither ISO format nor ``time_formats`` are dropped, and their count
    is logged. A file without a station column is treated as a single series. Nothing is written if no
    station can be scored.
    """
    return _score(
        spark, readings_path, model_dir, output_dir, bands, resample, time_formats
    )[0]


def score_file_with_audit(
    spark: SparkSession,
    readings_path: str,
    model_dir: str,
    output_dir: str,
    bands: RiskBands = RiskBands(),
    resample: bool = False,
    time_formats: Sequence[str] = COMMON_TIME_FORMATS,
) -> DataFrame:
    """Score as in ``score_file`` and return every station, scored or not, with ``kept_rows`` and ``dropped_rows``."""
    predictions, readings = _score(
        spark, readings_path, model_dir, output_dir, bands, resample, time_formats
    )
    count_exprs = F.expr("count(time) AS kept_rows"), F.expr(
        "count_if(time IS NULL) AS dropped_rows"
    )
    station_col = (
        F.col("station_id")
        if "station_id" in readings.columns
        else F.lit(DEFAULT_STATION).alias("station_id")
    )
    return (
        readings.groupBy(station_col)
        .agg(*count_exprs)
        .join(predictions, "station_id", "left")
    )


def compare_tail_and_grid(
    readings: DataFrame, bundle: ModelBundle, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Compare each station's risk from its latest six raw rows with its risk from features resampled as in training."""
    tail_scores = predict(
        build_file_features(readings, bundle.metadata.main_signal),
        bundle,
        [*STATION_KEYS, "oldest_time"],
        bands,
    )
    grid_scores = predict(
        build_last_bin_features(readings, bundle), bundle, STATION_KEYS, bands
    )
    return (
        tail_scores.alias("tail")
        .join(grid_scores.alias("grid"), "station_id")
        .selectExpr(
            "station_id",
            "tail.time AS tail_time",
            "(unix_micros(tail.time) - unix_micros(oldest_time)) / 1e6 AS tail_span_seconds",
            "tail.risk_score AS tail_score",
            "tail.risk_level AS tail_level",
            "grid.time AS grid_time",
            "grid.risk_score AS grid_score",
            "grid.risk_level AS grid_level",
            "tail.risk_level = grid.risk_level AS same_level",
        )
    )


def _score(
    spark: SparkSession,
    readings_path: str,
    model_dir: str,
    output_dir: str,
    bands: RiskBands,
    resample: bool,
    time_formats: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Score the file, write any predictions and return them along with all parsed readings."""
    bundle = ModelStore(spark, model_dir).load()
    signal = bundle.metadata.main_signal
    horizon_minutes = bundle.metadata.prediction_horizon_minutes
    readings = read_readings_file(spark, readings_path, signal, time_formats)
    observation = Observation()
    observed_df = readings.observe(
        observation, F.expr("count_if(time IS NULL) AS dropped")
    )
    features = (
        build_last_bin_features(observed_df, bundle)
        if resample
        else build_file_features(observed_df, signal)
    )
    scored = predict(features, bundle, STATION_KEYS, bands).drop("predicted_hazard_ts")
    predictions = materialize(
        scored.withColumn("predicted_hazard_minutes", F.lit(horizon_minutes))
    )
    if predictions.isEmpty():
        log.warning(
            "No station in %s has enough readings with a time to be scored",
            readings_path,
        )
        # Count directly, since Spark may discard observed metrics when a plan returns no rows.
        dropped_count = readings.filter("time IS NULL").count()
    else:
        write_csv(predictions, f"{output_dir}/{FILE_PREDICTIONS}")
        dropped_count = observation.get["dropped"]
    if dropped_count:
        log.warning(
            "Dropped %d rows of %s whose time is missing or in no known form",
            dropped_count,
            readings_path,
        )
    return predictions, readings
