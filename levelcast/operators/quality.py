"""Data quality metrics for station readings: completeness, ordering and plausibility."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.columns import ALL_FLAGS, MEASURES
from levelcast.functions.sql import BEFORE_CURRENT_ROW, finite_or_null, over
from levelcast.functions.time import bin_index, bin_start, plus_minutes, utc_day
from levelcast.operators.quantiles import describe
from levelcast.operators.resample import STATION_KEYS
from levelcast.settings import STEP_MINUTES, DatasetSettings

# Approximate maximum number of readings per chunk, and minimum number of chunks.
CHUNK_ROWS = 2_000_000
MIN_CHUNKS = 64


def flag_late_readings(readings: DataFrame, num_chunks: int | None = None) -> DataFrame:
    """Add ``late``, true if the same station has a reading with a later time and a smaller ``reading_id``.

    This requires a running maximum over all of a station's readings. It is computed within ID chunks
    of roughly equal size, each seeded with the maximum of the preceding chunks.
    """
    num_chunks = num_chunks or max(math.ceil(readings.count() / CHUNK_ROWS), MIN_CHUNKS)
    with_arrival = readings.withColumn("arrival", F.expr("double(reading_id)"))
    boundaries = with_arrival.approxQuantile(
        "arrival", [i / num_chunks for i in range(1, num_chunks)], 1 / num_chunks
    )
    splits = [float("-inf"), *sorted({0.0, *boundaries}), float("inf")]
    chunked = Bucketizer(
        splits=splits, inputCol="arrival", outputCol="chunk"
    ).transform(with_arrival)
    keys = [*STATION_KEYS, "chunk"]
    prior_chunk_max = (
        chunked.groupBy(*keys)
        .agg(F.expr("max(time) AS newest"))
        .selectExpr(
            *keys,
            f"max(newest) {over(STATION_KEYS, 'chunk', BEFORE_CURRENT_ROW)} AS carried",
        )
    )
    running_max = (
        f"greatest(carried, max(time) {over(keys, 'reading_id', BEFORE_CURRENT_ROW)})"
    )
    return chunked.join(prior_chunk_max, keys).selectExpr(
        *readings.columns, f"(time < {running_max}) IS TRUE AS late"
    )


def compute_daily_quality(
    readings: DataFrame, step_minutes: int = STEP_MINUTES
) -> DataFrame:
    """Count observed bins, duplicate timestamps, late rows, missing levels and flags per station and UTC day.

    Readings with a null timestamp are grouped under a null day.
    """
    count_conditions = {
        "readings": "true",
        "late_readings": "late",
        "missing_levels": f"{finite_or_null('level')} IS NULL",
        "flagged_readings": " OR ".join(f"{flag} = 1" for flag in ALL_FLAGS),
        **{flag: f"{flag} = 1" for flag in ALL_FLAGS},
    }
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in count_conditions]
    per_time = (
        flag_late_readings(readings)
        .groupBy("station_id", "time")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    per_bin = per_time.groupBy(
        "station_id", F.expr(f"{bin_index('time', step_minutes)} AS bin")
    ).agg(
        *sum_exprs, F.expr("sum(if(time IS NULL, 0, readings - 1)) AS repeated_times")
    )
    per_day = per_bin.groupBy(
        "station_id", F.expr(f"{utc_day(bin_start('bin', step_minutes))} AS day")
    ).agg(
        *sum_exprs,
        F.expr("sum(repeated_times) AS repeated_times"),
        F.expr(
            "count_if(bin IS NOT NULL AND readings > missing_levels) AS observed_bins"
        ),
    )
    coverage_cols = (
        "readings",
        "repeated_times",
        "late_readings",
        "missing_levels",
        "observed_bins",
    )
    return per_day.select(
        "station_id", "day", *coverage_cols, "flagged_readings", *ALL_FLAGS
    )


def profile_signals(readings: DataFrame) -> DataFrame:
    """Compute exact summary statistics per station and measure, ignoring readings with a null timestamp."""
    stack_args = ", ".join(
        f"'{measure}', if(time IS NULL, NULL, {finite_or_null(measure)})"
        for measure in MEASURES
    )
    unpivoted = readings.selectExpr(
        "station_id", f"stack({len(MEASURES)}, {stack_args}) AS (measure, value)"
    )
    return describe(unpivoted, ["station_id", "measure"], "value")


def flag_observed_levels(
    df: DataFrame, readings: DataFrame, settings: DatasetSettings = DatasetSettings()
) -> DataFrame:
    """Add ``signal_observed`` and ``future_observed``, true where the level was measured rather than imputed."""
    step = settings.step_minutes
    observed = readings.filter(
        f"time IS NOT NULL AND {finite_or_null(settings.signal)} IS NOT NULL"
    )
    start = bin_start(bin_index("time", step), step)
    stack_expr = f"stack(2, {start}, false, {plus_minutes(start, -settings.horizon_minutes)}, true) AS (time, is_future)"
    flags = (
        observed.selectExpr("station_id", stack_expr)
        .groupBy("station_id", "time")
        .agg(
            F.expr("bool_or(NOT is_future) AS signal_observed"),
            F.expr("bool_or(is_future) AS future_observed"),
        )
    )
    return df.join(flags, ["station_id", "time"], "left").fillna(
        False, ["signal_observed", "future_observed"]
    )
