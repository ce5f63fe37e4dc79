"""Approximate aggregations using mergeable sketches, for data too large to sort or scan twice."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelcast.functions.risk import meets_threshold
from levelcast.functions.sql import double, finite_or_null
from levelcast.functions.time import MINUTES_PER_HOUR, bin_index, bin_start, utc_day
from levelcast.operators.quantiles import (
    PROFILE_COLUMNS,
    PROFILE_QUANTILES,
    summary_stat_exprs,
)
from levelcast.operators.sensors import Fleet, filter_since, type_match_sql
from levelcast.settings import DriftSettings, LiveSettings

# The relative rank error of ``percentile_approx`` is 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

# A KLL sketch of this size takes about 24 kB and has a rank error of about 0.3%.
KLL_SIZE = 1000

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
HLL_BITS = 14

SUMMARY_SCHEMA = "count bigint, min double, max double, total double, sketch binary"


def sketch_agg_exprs(value_col: str) -> list[Column]:
    """Return aggregate expressions that reduce a column to a mergeable summary of bounded size."""
    return [
        *(
            F.expr(f"{agg_func}({value_col}) AS {agg_func}")
            for agg_func in ("count", "min", "max")
        ),
        F.expr(f"sum({value_col}) AS total"),
        F.expr(f"kll_sketch_agg_double({value_col}, {KLL_SIZE}) AS sketch"),
    ]


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge summaries into one row per group."""
    return summaries.groupBy(*keys).agg(
        F.expr("sum(count) AS count"),
        F.expr("min(min) AS min"),
        F.expr("max(max) AS max"),
        F.expr("sum(total) AS total"),
        F.expr(f"kll_merge_agg_double(sketch, {KLL_SIZE}) AS sketch"),
    )


def sketch_quantile_sql(quantile: float) -> str:
    """Return a SQL expression that estimates a quantile from a summary's KLL sketch."""
    return f"kll_sketch_get_quantile_double(sketch, {double(quantile)})"


def build_daily_summaries(readings: DataFrame, signal: str = "level") -> DataFrame:
    """Summarise the signal per station and UTC day."""
    valid_readings = readings.filter(
        f"time IS NOT NULL AND {finite_or_null(signal)} IS NOT NULL"
    )
    return valid_readings.groupBy(
        "station_id", F.expr(f"{utc_day('time')} AS day")
    ).agg(*sketch_agg_exprs(signal))


def estimate_rolling_levels(summaries: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate level statistics over a trailing window ending on each day from ``build_daily_summaries``."""
    keys = ["station_id", "day"]
    exploded = summaries.withColumn(
        "day", F.expr(f"explode(sequence(day, day + {window_days - 1}))")
    )
    merged = merge_summaries(exploded, keys).join(summaries, keys, "left_semi")
    quantile_exprs = (
        f"{sketch_quantile_sql(0.5)} AS p50",
        f"{sketch_quantile_sql(0.9)} AS p90",
    )
    return merged.selectExpr(*keys, "count", "min", *quantile_exprs, "max")


def approximate_thresholds(
    train_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate a threshold per hazard percentile, with the exact count of training rows it labels as hazards."""
    quantiles = [percentile / 100 for percentile in percentiles]
    thresholds = train_df.agg(
        F.percentile_approx("level_signal", quantiles, RANK_ACCURACY)
    ).first()[0]
    stack_args = ", ".join(
        f"{percentile}, count(*), {double(threshold)}, count_if({meets_threshold('future_level', double(threshold))})"
        for percentile, threshold in zip(
            percentiles, thresholds or [None] * len(percentiles), strict=True
        )
    )
    return train_df.selectExpr(
        f"stack({len(percentiles)}, {stack_args}) AS (hazard_percent, train_rows, threshold, hazards)"
    )


def profile_sensor_types(
    readings: DataFrame, sensor_tables: Fleet, settings: DriftSettings
) -> DataFrame:
    """Compute summary statistics and approximate quantiles of recent values per sensor type."""
    values = filter_since(readings, settings.lookback_start).selectExpr(
        "sensor_id", f"{finite_or_null('raw_value')} AS value"
    )
    by_type = sensor_tables.attach(
        values, sensor_tables.sensors.select("sensor_id", "sensor_type_id")
    ).groupBy("sensor_type_id")
    quantiles_expr = F.percentile_approx(
        "value", list(PROFILE_QUANTILES.values()), RANK_ACCURACY
    ).alias("estimates")
    type_stats = sensor_tables.types.join(
        by_type.agg(*summary_stat_exprs("value"), quantiles_expr),
        "sensor_type_id",
        "left",
    )
    column_exprs = {
        "ultrasonic": type_match_sql(settings.type_pattern),
        "count": "coalesce(count, 0)",
        **{name: f"estimates[{index}]" for index, name in enumerate(PROFILE_QUANTILES)},
    }
    profiles = type_stats.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    return profiles.select(
        "sensor_type_id", "type_name", "ultrasonic", *PROFILE_COLUMNS
    )


def estimate_fleet_coverage(
    readings: DataFrame, sensor_tables: Fleet, settings: LiveSettings
) -> DataFrame:
    """Count readings and estimate distinct sensors and locations in the lookback window ending at each full hour."""
    enriched = sensor_tables.attach(
        readings.filter("time_stamp IS NOT NULL"),
        sensor_tables.placed_sensors(settings.type_pattern),
    )
    hourly = enriched.groupBy(
        F.expr(f"{bin_index('time_stamp', MINUTES_PER_HOUR)} AS hour")
    ).agg(
        F.expr("count(*) AS readings"),
        F.expr(f"hll_sketch_agg(sensor_id, {HLL_BITS}) AS sensors"),
        F.expr(f"hll_sketch_agg(location_id, {HLL_BITS}) AS locations"),
    )
    windows = hourly.selectExpr(
        "*",
        f"explode(sequence(hour + 1, hour + {settings.lookback_hours})) AS end_hour",
    )
    return windows.groupBy(
        F.expr(f"{bin_start('end_hour', MINUTES_PER_HOUR)} AS window_end")
    ).agg(
        F.expr("sum(readings) AS readings"),
        *(
            F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in ("sensors", "locations")
        ),
    )
