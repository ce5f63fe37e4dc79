"""Compute the model's 19 features for every bin, for the latest bin, or from the latest raw readings."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.columns import FEATURES, FLAGS
from levelcast.functions.levels import (
    MAX_LAG,
    calendar_features,
    interpolate,
    level_features,
    observed_point,
)
from levelcast.functions.sql import finite_or_null, over, quoted
from levelcast.functions.time import bin_start
from levelcast.operators.resample import (
    STATION_KEYS,
    BlockSpec,
    bin_readings,
    fill_grid,
)
from levelcast.settings import STEP_MINUTES, DatasetSettings

# Number of bins needed for a complete feature row.
HISTORY_BINS = MAX_LAG + 1

# On a grid, the longest lag is the last feature to become non-null.
IS_COMPLETE = f"level_lag_{MAX_LAG} IS NOT NULL"

# Number of recent raw readings per station used for file scoring.
TAIL_READINGS = 6

# Fallback station ID for readings files without a station_id column.
DEFAULT_STATION = "station_1"


def build_features_from_bins(
    bins: DataFrame,
    measures: Sequence[str],
    settings: DatasetSettings = DatasetSettings(),
    keys: Sequence[str] = STATION_KEYS,
    blocks: BlockSpec = BlockSpec(),
) -> DataFrame:
    """Gap-fill sparse bins into a regular grid and add ``time``, the signal's features and ``future_level``."""
    blocks = replace(blocks, back=MAX_LAG, ahead=settings.horizon_steps)
    window = over([*keys, "block"], "bin")
    lag_exprs = {
        f"back_{lag}": f"lag({settings.signal}, {lag}) {window}"
        for lag in range(1, HISTORY_BINS)
    }
    shifted = fill_grid(bins, measures, keys, blocks).selectExpr(
        "*",
        f"{bin_start('bin', settings.step_minutes)} AS time",
        *(f"{expr} AS {name}" for name, expr in lag_exprs.items()),
        f"lead({settings.signal}, {settings.horizon_steps}) {window} AS future_level",
    )
    return shifted.filter(blocks.owns_bin).selectExpr(
        *keys,
        "time",
        *(name for name in bins.columns if name not in (*keys, "bin")),
        *level_features([settings.signal, *lag_exprs]),
        *calendar_features("time"),
        "future_level",
    )


def grid_features(
    readings: DataFrame,
    settings: DatasetSettings = DatasetSettings(),
    keys: Sequence[str] = STATION_KEYS,
    blocks: BlockSpec = BlockSpec(),
) -> DataFrame:
    """Compute the features and ``future_level`` for every bin of every series."""
    bins = bin_readings(readings, [settings.signal], FLAGS, settings.step_minutes, keys)
    features = build_features_from_bins(bins, [settings.signal], settings, keys, blocks)
    return features.select(*keys, "time", *FEATURES, "future_level")


def grid_levels(
    readings: DataFrame, settings: DatasetSettings = DatasetSettings()
) -> DataFrame:
    """Compute ``level_signal`` and ``future_level`` for every bin, the only values needed for labelling."""
    bins = bin_readings(readings, [settings.signal], (), settings.step_minutes)
    return build_features_from_bins(bins, [settings.signal], settings).select(
        "station_id", "time", "level_signal", "future_level"
    )


def latest_features(
    bins: DataFrame,
    signal: str,
    keys: Sequence[str] = STATION_KEYS,
    step_minutes: int = STEP_MINUTES,
) -> DataFrame:
    """Compute features for each series' latest bin, matching the full grid without building it.

    The result depends only on the latest seven non-null bins and the latest seven null bins, so
    Spark drops the rest before the shuffle. Flags missing from ``bins`` default to 0.
    """
    recency_expr = (
        f"row_number() {over([*keys, f'{signal} IS NULL'], 'bin DESC')} AS recency"
    )
    latest_bins = bins.selectExpr("*", recency_expr).filter(
        f"recency <= {HISTORY_BINS}"
    )
    available_flags = [flag for flag in FLAGS if flag in bins.columns]
    summary = latest_bins.groupBy(*keys).agg(
        F.expr("min(bin) AS first_bin"),
        F.expr("max(bin) AS last_bin"),
        F.expr(f"sort_array(collect_list({observed_point(signal)})) AS points"),
        *(F.expr(f"max_by({flag}, bin) AS {flag}") for flag in available_flags),
    )
    neighbours_expr = (
        f"transform(sequence(last_bin, greatest(first_bin, last_bin - {MAX_LAG}), -1), bin -> named_struct("
        "'bin', bin, "
        "'before', try_element_at(filter(points, point -> point.bin <= bin), -1), "
        "'after', try_element_at(filter(points, point -> point.bin > bin), 1)))"
    )
    history = summary.selectExpr(
        "*",
        f"{bin_start('last_bin', step_minutes)} AS time",
        f"transform({neighbours_expr}, around -> {interpolate('around.bin', 'around.before', 'around.after')}) AS levels",
    )
    return history.selectExpr(
        *keys,
        "time",
        *level_features([f"get(levels, {lag})" for lag in range(HISTORY_BINS)]),
        *(flag if flag in available_flags else f"0 AS {flag}" for flag in FLAGS),
        *calendar_features("time"),
    )


def filter_complete_features(features: DataFrame) -> DataFrame:
    """Return the grid rows with no missing features."""
    return features.filter(IS_COMPLETE)


def select_scoring_readings(readings: DataFrame, signal: str = "level") -> DataFrame:
    """Select file scoring columns, with ``signal`` as ``level_signal``, and drop rows with a null time or station."""
    station_id_expr = (
        "station_id"
        if "station_id" in readings.columns
        else f"'{DEFAULT_STATION}' AS station_id"
    )
    reading_id_expr = (
        "reading_id"
        if "reading_id" in readings.columns
        else "bigint(NULL) AS reading_id"
    )
    return readings.selectExpr(
        station_id_expr,
        reading_id_expr,
        "time",
        f"{finite_or_null(quoted(signal))} AS level_signal",
        *(f"if({flag} = 1, 1, 0) AS {flag}" for flag in FLAGS),
    ).filter("time IS NOT NULL AND station_id IS NOT NULL")


def latest_readings(readings: DataFrame, limit: int = TAIL_READINGS) -> DataFrame:
    """Return each station's latest ``limit`` rows from ``select_scoring_readings``; ``recency`` 1 is the newest.

    Timestamp ties are broken by ``reading_id``, then by the reading's values, so the result never
    depends on partitioning. Each task keeps only its own latest rows before the shuffle.
    """
    order_by = ", ".join(
        f"{name} DESC" for name in ("time", "reading_id", "level_signal", *FLAGS)
    )
    return readings.selectExpr(
        "*", f"row_number() {over(STATION_KEYS, order_by)} AS recency"
    ).filter(f"recency <= {limit}")


def tail_features(
    latest_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one feature row per station that has all six ``latest_readings``, without resampling.

    Six rows provide only five lags, so ``level_lag_6`` uses the oldest row. ``oldest_time`` is that
    row's timestamp. ``passthrough_cols`` are preserved and must be constant within a station.
    """
    level_cols = [f"level_{recency}" for recency in range(1, TAIL_READINGS + 1)]
    agg_exprs = [
        "max(recency) AS tail_rows",
        "min(time) AS oldest_time",
        *(
            f"max(if(recency = {recency}, level_signal, NULL)) AS {name}"
            for recency, name in enumerate(level_cols, 1)
        ),
        *(f"max({name}) AS {name}" for name in ("time", *FLAGS, *passthrough_cols)),
    ]
    pivoted = (
        latest_df.groupBy("station_id")
        .agg(*map(F.expr, agg_exprs))
        .filter(f"tail_rows = {TAIL_READINGS}")
    )
    return pivoted.selectExpr(
        "station_id",
        *passthrough_cols,
        "oldest_time",
        "time",
        *level_features(level_cols),
        *FLAGS,
        *calendar_features("time"),
    )


def build_file_features(readings: DataFrame, signal: str = "level") -> DataFrame:
    """Build ``tail_features`` from a raw readings table."""
    return tail_features(latest_readings(select_scoring_readings(readings, signal)))
