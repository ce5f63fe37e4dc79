"""Time interval operators for hazard episodes, outages and sensor sessions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.functions.risk import meets_threshold
from levelcast.functions.sql import BEFORE_CURRENT_ROW, double, finite_or_null, over
from levelcast.functions.time import (
    MICROS_PER_MINUTE,
    bin_index,
    bin_start,
    plus_minutes,
)
from levelcast.operators.resample import (
    BLOCK_BINS,
    BlockSpec,
    bin_readings,
    build_grid_segments,
)
from levelcast.settings import STEP_MINUTES


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, str],
    gap_minutes: int = 0,
) -> DataFrame:
    """Merge each group's spans (``start_time`` to ``end_time``) that are at most ``gap_minutes`` apart.

    ``agg_funcs`` maps each additional column to its aggregate function. Each group is sorted
    in a single task, so callers should pre-aggregate it or partition it into blocks.
    """
    order_by = "start_time, end_time"
    merge_cutoff = plus_minutes(
        f"max(end_time) {over(keys, order_by, BEFORE_CURRENT_ROW)}", gap_minutes
    )
    with_boundaries = spans.selectExpr(
        "*", f"if(start_time <= {merge_cutoff}, NULL, start_time) AS opening"
    )
    with_merged_start = with_boundaries.selectExpr(
        "*", f"max(opening) {over(keys, order_by)} AS opened"
    )
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in {"end_time": "max", **agg_funcs}.items()
    ]
    return with_merged_start.groupBy(*keys, F.expr("opened AS start_time")).agg(
        *agg_exprs
    )


def hazard_episodes(
    grid: DataFrame,
    threshold: float | None,
    step_minutes: int = STEP_MINUTES,
    block_bins: int = BLOCK_BINS,
) -> DataFrame:
    """Find runs of consecutive bins whose ``level_signal`` meets the threshold.

    Runs are first found within time blocks. Only those touching a block boundary (at most two per
    block) are then merged per station.
    """
    agg_funcs = {"bins": "sum", "peak_level": "max", "level_total": "sum"}
    block_minutes = block_bins * step_minutes
    hazard_bins = grid.filter(
        meets_threshold("level_signal", double(threshold))
    ).selectExpr(
        "station_id",
        f"{bin_index('time', block_minutes)} AS block",
        "time AS start_time",
        f"{plus_minutes('time', step_minutes)} AS end_time",
        "1L AS bins",
        "level_signal AS peak_level",
        "level_signal AS level_total",
    )
    at_boundary = f"start_time = {bin_start('block', block_minutes)} OR end_time = {bin_start('block + 1', block_minutes)}"
    block_spans = merge_spans(hazard_bins, ["station_id", "block"], agg_funcs)
    rekeyed_spans = block_spans.withColumn(
        "block", F.expr(f"if({at_boundary}, NULL, block)")
    )
    grid_ends = grid.groupBy("station_id").agg(
        F.expr(f"{plus_minutes('max(time)', step_minutes)} AS grid_end")
    )
    episodes = merge_spans(rekeyed_spans, ["station_id", "block"], agg_funcs)
    ongoing_flags = grid_ends.selectExpr(
        "station_id", "grid_end AS end_time", "true AS ongoing"
    )
    return episodes.join(ongoing_flags, ["station_id", "end_time"], "left").selectExpr(
        "station_id",
        "start_time",
        "end_time",
        "bins",
        "peak_level",
        "level_total / bins AS mean_level",
        "ongoing IS TRUE AS ongoing",
    )


def compute_episode_warnings(
    grid: DataFrame,
    scores: DataFrame,
    threshold: float | None,
    lookback_bins: int,
    step_minutes: int = STEP_MINUTES,
) -> DataFrame:
    """Report whether any of the ``lookback_bins`` before each hazard episode scored high risk, and the lead time."""
    threshold_sql = double(threshold)
    onsets = grid.filter(
        f"{meets_threshold('level_signal', threshold_sql)} AND {meets_threshold('level_lag_1', threshold_sql)} IS NOT TRUE"
    )
    lead_expr = f"explode(sequence({step_minutes}, {lookback_bins * step_minutes}, {step_minutes})) AS lead_minutes"
    prior_bins = onsets.selectExpr(
        "station_id", "time AS start_time", lead_expr
    ).withColumn(
        "time",
        F.expr(
            f"timestamp_micros(unix_micros(start_time) - lead_minutes * {MICROS_PER_MINUTE}L)"
        ),
    )
    agg_exprs = (
        "int(count(risk_score)) AS prior_bins",
        "max(risk_score) AS max_prior_score",
        "bool_or(risk_level <=> 'high') AS warned",
        "max(if(risk_level = 'high', lead_minutes, NULL)) AS lead_minutes",
    )
    scored = prior_bins.join(scores, ["station_id", "time"], "left")
    return scored.groupBy("station_id", "start_time").agg(*map(F.expr, agg_exprs))


def find_outages(
    readings: DataFrame, step_minutes: int = STEP_MINUTES, block_bins: int = BLOCK_BINS
) -> DataFrame:
    """Find runs of consecutive bins with no measured level, without generating rows for the missing bins."""
    bins = bin_readings(readings, ["level"], (), step_minutes)
    gaps = build_grid_segments(
        bins, ["level"], blocks=BlockSpec(block_bins)
    ).selectExpr(
        "station_id",
        "level_before.bin AS last_observed",
        "level_before.value AS level_before",
        "level_after.value AS level_after",
        "start + int(start = bin AND level IS NOT NULL) AS first_unobserved",
        "stop",
        "stop - start - int(start = bin) AS empty_bins",
    )
    by_outage = gaps.filter("first_unobserved < stop").groupBy(
        "station_id", "last_observed"
    )
    kind_expr = (
        "CASE WHEN level_before IS NULL THEN if(level_after IS NULL, 'whole', 'leading') "
        "ELSE if(level_after IS NULL, 'trailing', 'inner') END"
    )
    agg_exprs = (
        "min(first_unobserved) AS start",
        "max(stop) AS stop",
        "sum(empty_bins) AS empty_bins",
        "max(level_before) AS level_before",
        "max(level_after) AS level_after",
    )
    return by_outage.agg(*map(F.expr, agg_exprs)).selectExpr(
        "station_id",
        f"{bin_start('start', step_minutes)} AS start_time",
        f"{bin_start('stop', step_minutes)} AS end_time",
        "stop - start AS bins",
        "empty_bins",
        "level_before",
        "level_after",
        f"{kind_expr} AS kind",
    )


def sessionise_readings(
    readings: DataFrame, gap_minutes: int, existing_sessions: DataFrame | None = None
) -> DataFrame:
    """Split each sensor's readings into sessions at gaps over ``gap_minutes``, merging in ``existing_sessions``.

    Readings in the same ``gap_minutes``-wide bin always share a session, so they are pre-aggregated
    to one row before the shuffle, regardless of how often a sensor reports.
    """
    by_sensor_bin = readings.dropna(subset=["sensor_id", "time_stamp"]).groupBy(
        "sensor_id", F.expr(f"{bin_index('time_stamp', gap_minutes)} AS bin")
    )
    agg_exprs = (
        "min(time_stamp) AS start_time",
        "max(time_stamp) AS end_time",
        "count(*) AS readings",
        f"count({finite_or_null('raw_value')}) AS valid_readings",
    )
    spans = by_sensor_bin.agg(*map(F.expr, agg_exprs)).drop("bin")
    spans = spans if existing_sessions is None else spans.unionByName(existing_sessions)
    return merge_spans(
        spans, ["sensor_id"], {"readings": "sum", "valid_readings": "sum"}, gap_minutes
    )
