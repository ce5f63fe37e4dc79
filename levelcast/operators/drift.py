"""Detect scale drift between live values and the model's training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.columns import LEVEL_FEATURES
from levelcast.functions.risk import risk_level
from levelcast.functions.sql import double, finite_or_null
from levelcast.models.bundle import ModelBundle
from levelcast.operators.quantiles import (
    PROFILE_SCHEMA,
    unpivot_to_series,
    describe_series,
    compute_grouped_quantiles,
)
from levelcast.operators.sensors import Fleet, filter_since
from levelcast.settings import DriftSettings, RiskBands
from levelcast.sources.scratch import materialize, create_local_df

TRAINING = "training_signal"
LIVE = "live_raw_value"


def verdict(
    live_median: str, training_median: str, settings: DriftSettings
) -> list[str]:
    """Build SQL for ``median_ratio`` and ``drifted``. A zero training median gives a null ratio and is not flagged."""
    ratio = f"try_divide({live_median}, {training_median})"
    is_out_of_range = f"({ratio} < {double(settings.min_ratio)} OR {ratio} > {double(settings.max_ratio)}) IS TRUE"
    has_null_median = f"{live_median} IS NULL OR {training_median} IS NULL"
    return [
        f"{ratio} AS median_ratio",
        f"if({has_null_median}, NULL, {is_out_of_range}) AS drifted",
    ]


def level_values(
    readings: DataFrame, sensor_tables: Fleet, type_pattern: str
) -> DataFrame:
    """Return level sensor readings with a timestamp and a finite ``raw_value``. A matching node is not required."""
    valid_df = readings.filter(
        f"time_stamp IS NOT NULL AND {finite_or_null('raw_value')} IS NOT NULL"
    )
    return sensor_tables.attach(
        valid_df, sensor_tables.level_sensors(type_pattern).select("sensor_id")
    )


def live_values(
    readings: DataFrame, sensor_tables: Fleet, settings: DriftSettings
) -> DataFrame:
    """Return the ``level_values`` within the lookback window."""
    return level_values(
        filter_since(readings, settings.lookback_start),
        sensor_tables,
        settings.type_pattern,
    )


def compare_signals(
    train_df: DataFrame, live_df: DataFrame, settings: DriftSettings
) -> DataFrame:
    """Profile the training ``level_signal`` and the live ``raw_value``, adding the drift result to both rows."""
    # Materialize because quantiles take several passes, and a live source could change between them.
    values = materialize(
        unpivot_to_series(train_df, ["level_signal"]).union(
            unpivot_to_series(live_df, ["raw_value"], first=1)
        )
    )
    train_stats, live_stats = describe_series(values, 2)
    rows = [{"name": TRAINING, **train_stats}, {"name": LIVE, **live_stats}]
    profiles = create_local_df(
        train_df.sparkSession, rows, f"name string, {PROFILE_SCHEMA}"
    )
    return profiles.selectExpr(
        "*",
        *verdict(
            double(live_stats.get("p50")), double(train_stats.get("p50")), settings
        ),
    )


def sensor_drift(
    readings: DataFrame,
    sensor_tables: Fleet,
    training_median: float | None,
    settings: DriftSettings,
) -> DataFrame:
    """Check each level sensor for drift, to catch unit mismatches that the pooled check misses."""
    values = live_values(readings, sensor_tables, settings)
    medians = compute_grouped_quantiles(
        values, ["sensor_id"], "raw_value", {"live_median": 0.5}
    )
    sensors = sensor_tables.level_sensors(settings.type_pattern).join(
        medians, "sensor_id", "left"
    )
    return sensors.selectExpr(
        "sensor_id",
        "coalesce(value_count, 0) AS live_count",
        "live_median",
        f"{double(training_median)} AS training_median",
        *verdict("live_median", double(training_median), settings),
    )


def feature_drift(train_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Profile the distribution of each level feature in the training and live data."""
    series_keys = [
        {"source": source, "feature": feature}
        for source in ("train", "live")
        for feature in LEVEL_FEATURES
    ]
    live_series = unpivot_to_series(
        materialize(live_df), LEVEL_FEATURES, first=len(LEVEL_FEATURES)
    )
    profiles = describe_series(
        unpivot_to_series(train_df, LEVEL_FEATURES).union(live_series), len(series_keys)
    )
    rows = [key | profile for key, profile in zip(series_keys, profiles, strict=True)]
    return create_local_df(
        train_df.sparkSession, rows, f"source string, feature string, {PROFILE_SCHEMA}"
    )


def calibrated_scores(
    features: DataFrame, drift: DataFrame, bundle: ModelBundle, bands: RiskBands
) -> DataFrame:
    """Score live features before and after rescaling drifted sensors to the training median.

    Level features are proportional to the readings, so they can be scaled instead of recomputed.
    """
    scale_factors = drift.filter("drifted AND median_ratio > 0").selectExpr(
        "string(sensor_id) AS station_id", "1 / median_ratio AS factor"
    )
    raw_scores = (
        bundle.score(features, "raw_score")
        .join(scale_factors, "station_id", "left")
        .fillna({"factor": 1.0})
    )
    rescaled = raw_scores.withColumns(
        {feature: F.expr(f"{feature} * factor") for feature in LEVEL_FEATURES}
    )
    return bundle.score(rescaled).selectExpr(
        "station_id",
        "location_id",
        "time",
        "factor",
        "raw_score",
        f"{risk_level('raw_score', bands)} AS raw_level",
        "risk_score",
        f"{risk_level('risk_score', bands)} AS risk_level",
    )
