"""Rescore stored predictions with another model, using the readings in each prediction's lookback window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.functions.sql import floor_div
from levelcast.functions.time import MINUTES_PER_HOUR, bin_index
from levelcast.models.bundle import ModelBundle
from levelcast.operators.features import IS_COMPLETE, latest_features
from levelcast.operators.predictions import predict, deduplicate_predictions
from levelcast.operators.resample import bin_readings
from levelcast.session import get_shuffle_partitions
from levelcast.settings import LiveSettings
from levelcast.sources.scratch import materialize

RESCORED_SCHEMA = (
    "location_id bigint, time_stamp timestamp, station_id string, model_version string, old_score double, "
    "old_level string, readings bigint, scored_bin timestamp, risk_score double, risk_level string"
)


def rescore(
    predictions: DataFrame,
    readings: DataFrame,
    bundle: ModelBundle,
    settings: LiveSettings,
) -> DataFrame:
    """Return the old and new risk of each distinct prediction, rescored over the lookback window ending at its bin.

    The new values are null where that window has insufficient history. Bins and predictions are joined
    on lookback-sized blocks, so a prediction is never compared with more than two windows of bins.
    Both inputs are counted first, so a longer history increases the partition count, not the partition size.
    """
    step = bundle.metadata.step_minutes
    lookback_bins = settings.lookback_hours * MINUTES_PER_HOUR // step
    baseline = materialize(
        deduplicate_predictions(predictions).selectExpr(
            "location_id",
            "time_stamp",
            "station_id",
            "model_version",
            "risk_score AS old_score",
            "risk_level AS old_level",
            f"{bin_index('time_stamp', step)} AS end_bin",
        )
    )
    series = readings.selectExpr(
        "string(sensor_id) AS station_id", "time_stamp AS time", "raw_value"
    )
    spark = predictions.sparkSession
    num_predictions = baseline.count()
    num_readings = readings.count()
    count_exprs = ["count(*) AS readings"]
    bins = bin_readings(
        series,
        ["raw_value"],
        (),
        step,
        counts=count_exprs,
        tasks=get_shuffle_partitions(spark, num_readings),
    )
    block_expr = F.expr(
        f"explode(array({floor_div('bin', lookback_bins)}, {floor_div('bin', lookback_bins)} + 1))"
    )
    lookbacks = baseline.selectExpr(
        "station_id", f"{floor_div('end_bin', lookback_bins)} AS block", "end_bin"
    )
    keys = lookbacks.columns
    block_partitioning = (
        get_shuffle_partitions(
            spark, 2 * num_readings + lookback_bins * num_predictions
        ),
        "station_id",
        "block",
    )
    bins_in_window = (
        lookbacks.repartition(*block_partitioning)
        .distinct()
        .join(
            bins.withColumn("block", block_expr).repartition(*block_partitioning),
            ["station_id", "block"],
        )
        .filter(f"bin > end_bin - {lookback_bins} AND bin <= end_bin")
        .withColumn(
            "readings", F.expr(f"sum(readings) OVER (PARTITION BY {', '.join(keys)})")
        )
    )
    features = latest_features(bins_in_window, "raw_value", [*keys, "readings"], step)
    scored = predict(
        features.withColumn("ok", F.expr(IS_COMPLETE)),
        bundle,
        [*keys, "readings", "ok"],
        settings.bands,
    )
    bin_partitioning = (
        get_shuffle_partitions(spark, 2 * num_predictions),
        "station_id",
        "end_bin",
    )
    return (
        baseline.repartition(*bin_partitioning)
        .join(scored.repartition(*bin_partitioning), ["station_id", "end_bin"], "left")
        .selectExpr(
            *baseline.columns[:-1],
            "nvl(readings, 0) AS readings",
            "if(ok, time, NULL) AS scored_bin",
            "if(ok, risk_score, NULL) AS risk_score",
            "if(ok, risk_level, NULL) AS risk_level",
        )
    )
