"""DuckDB SQL equivalents of the station queries."""

from levelcast.columns import ALL_FLAGS, FEATURES, FLAGS, MEASURES
from levelcast.queries.shared_sql import (
    MINUTE_US,
    PROFILE_AGGREGATES,
    STEP_US,
    format_each,
    features,
    finite_or_null_sql,
    floor_to_step_sql,
    grid,
    label_rows_sql,
)

READINGS = "SELECT * EXCLUDE (time), epoch_us(time) AS us FROM station_readings"
FEATURE_ROWS = features(grid(READINGS))
LABELLED_ROWS = label_rows_sql(FEATURE_ROWS)
TRAINING_MEDIAN = f"(SELECT median(level_signal) FROM ({LABELLED_ROWS}))"

_WITH_LATE_FLAG = f"""
    SELECT *, coalesce(us < max(us) OVER (PARTITION BY station_id ORDER BY reading_id), false) AS late
    FROM ({READINGS})"""


def tails(readings_sql: str = READINGS) -> str:
    """Build SQL that computes features from each station's latest six readings."""
    return f"""
    WITH newest AS (
        SELECT *, count(*) OVER (PARTITION BY station_id) AS readings FROM ({readings_sql}) WHERE us IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY us DESC, reading_id DESC) <= 6
    ), listed AS (
        SELECT station_id, readings, max(us) AS us, min(us) AS oldest_us,
               list({finite_or_null_sql('level')} ORDER BY us, reading_id) AS x,
               {format_each('coalesce(max(({0} = 1)::INT), 0) AS {0}', FLAGS)}
        FROM newest WHERE readings >= 6 GROUP BY station_id, readings
    )
    SELECT *, make_timestamp(us) AS time,
           x[6] AS level_signal, x[5] AS level_lag_1, x[3] AS level_lag_3, x[1] AS level_lag_6,
           x[6] - x[5] AS level_diff_1, x[6] - x[3] AS level_diff_3, x[6] - x[1] AS level_diff_6,
           list_avg(x[4:6]) AS level_roll_mean_3, list_avg(x) AS level_roll_mean_6, list_max(x) AS level_roll_max_6,
           list_stddev_samp(x[4:6]) AS level_roll_std_3, hour(time)::INT AS hour, (isodow(time) - 1)::INT AS day_of_week
    FROM listed"""


STATION_GRID = f"""
    SELECT station_id, time, {format_each('{0}', MEASURES + ALL_FLAGS)} FROM ({grid(READINGS, MEASURES, ALL_FLAGS)})"""

GRID_FEATURES = f"SELECT station_id, time, {format_each('{0}', FEATURES)}, future_level FROM ({FEATURE_ROWS})"

HAZARD_LABELS = f"SELECT station_id, time, level_signal, future_level, split, hazard_threshold, target FROM ({LABELLED_ROWS})"

HAZARD_COUNTS = f"""
    SELECT station_id, split, count(*) AS bins, sum(target)::BIGINT AS hazards, sum(target) / count(*) AS hazard_rate,
           min(time) AS first_time, max(time) AS last_time
    FROM ({LABELLED_ROWS}) GROUP BY ALL"""

FEATURE_MATRIX = f"""
    WITH dataset AS MATERIALIZED ({LABELLED_ROWS})
    SELECT station_id, time, split, target,
           {format_each("coalesce({0}, (SELECT median({0}) FROM dataset WHERE split = 'train'), 0)::DOUBLE AS {0}", FEATURES)},
           {format_each('(dataset.{0} IS NULL)::INT', FEATURES, ' + ')} AS filled_features
    FROM dataset"""

TAIL_FEATURES = (
    f"SELECT station_id, time, {format_each('{0}', FEATURES)} FROM ({tails()})"
)

STATION_SIGNAL_PROFILES = f"""
    SELECT station_id, measure, {PROFILE_AGGREGATES}
    FROM (SELECT station_id, unnest({list(MEASURES)}) AS measure,
                 unnest([{format_each('CASE WHEN time IS NOT NULL AND isfinite({0}) THEN {0} END', MEASURES)}]) AS value
          FROM station_readings)
    GROUP BY ALL"""

STATION_OUTAGES = f"""
    WITH numbered AS (
        SELECT *, count(level_mean) OVER w AS run, lag(level_mean) OVER w AS earlier, lead(level_mean) OVER w AS later
        FROM ({grid(READINGS)}) WINDOW w AS (PARTITION BY station_id ORDER BY us)
    )
    SELECT station_id, min(time) AS start_time, make_timestamp(max(us) + {STEP_US}) AS end_time, count(*) AS bins,
           count(*) FILTER (readings = 0) AS empty_bins, max(earlier) AS level_before, max(later) AS level_after,
           ['whole', 'leading', 'trailing', 'inner'][1 + count(later) + 2 * count(earlier)] AS kind
    FROM numbered WHERE level_mean IS NULL GROUP BY station_id, run"""

DAILY_STATION_QUALITY = f"""
    SELECT station_id, make_timestamp(us)::DATE AS day, count(*) AS readings,
           count(us) - count(DISTINCT us) AS repeated_times,
           count(*) FILTER (late) AS late_readings, count(*) - count({finite_or_null_sql('level')}) AS missing_levels,
           count(DISTINCT {floor_to_step_sql('us')}) FILTER (isfinite(level)) AS observed_bins,
           count(*) FILTER (1 IN ({format_each('{0}', ALL_FLAGS)})) AS flagged_readings,
           {format_each('count(*) FILTER ({0} = 1) AS {0}', ALL_FLAGS)}
    FROM ({_WITH_LATE_FLAG}) GROUP BY 1, 2"""

HAZARD_EPISODES = f"""
    WITH marked AS (
        SELECT *, level >= (SELECT max(hazard_threshold) FROM ({LABELLED_ROWS})) - 1e-9 AS hazardous
        FROM ({grid(READINGS)})
    ), numbered AS (
        SELECT *, count(*) FILTER (NOT hazardous) OVER w AS run, lead(us) OVER w IS NULL AS is_last
        FROM marked WINDOW w AS (PARTITION BY station_id ORDER BY us)
    )
    SELECT station_id, min(time) AS start_time, make_timestamp(max(us) + {STEP_US}) AS end_time, count(*) AS bins,
           max(level) AS peak_level, avg(level) AS mean_level, bool_or(is_last) AS ongoing
    FROM numbered WHERE hazardous GROUP BY station_id, run"""

_SWEEP_KEYS = "signal, step_minutes, horizon_steps"

LABEL_SETTINGS_SWEEP = f"""
    WITH grids AS (
        SELECT 5 AS step_minutes, * FROM ({grid(READINGS, MEASURES, ())})
        UNION ALL SELECT 15, * FROM ({grid(READINGS, MEASURES, (), step=f'(15 * {MINUTE_US})')})
    ), signals AS (
        SELECT step_minutes, station_id, us, unnest({list(MEASURES)}) AS signal,
               unnest([{format_each('{0}', MEASURES)}]) AS level_signal
        FROM grids
    ), outcomes AS MATERIALIZED (
        SELECT *, lead(level_signal, horizon_steps) OVER (PARTITION BY {_SWEEP_KEYS}, station_id ORDER BY us) AS future_level
        FROM (SELECT *, unnest([3, 6, 12]) AS horizon_steps FROM signals)
    ), datasets AS (
        SELECT 90 AS hazard_percent, * FROM ({label_rows_sql('FROM outcomes', _SWEEP_KEYS, 0.9)})
        UNION ALL SELECT 95, * FROM ({label_rows_sql('FROM outcomes', _SWEEP_KEYS, 0.95)})
    ), combinations AS (
        SELECT *, unnest([90, 95]) AS hazard_percent FROM (
            SELECT *, unnest([3, 6, 12]) AS horizon_steps FROM (
                SELECT *, unnest([5, 15]) AS step_minutes FROM (SELECT unnest({list(MEASURES)}) AS signal)))
    )
    SELECT {_SWEEP_KEYS}, hazard_percent, max(hazard_threshold) AS hazard_threshold,
           {format_each("count(*) FILTER (split = '{0}') AS {0}_rows", ('train', 'valid', 'test'))},
           {format_each("count(*) FILTER (split = '{0}' AND target = 1) AS {0}_hazards", ('train', 'valid', 'test'))}
    FROM combinations LEFT JOIN datasets USING ({_SWEEP_KEYS}, hazard_percent) GROUP BY ALL"""

STATION_THRESHOLDS = f"""
    SELECT station_id, count(*) AS bins, count(*) FILTER (split = 'train') AS train_bins,
           max(own) AS own_threshold, max(hazard_threshold) AS pooled_threshold,
           sum((future_level >= own - 1e-9)::INT)::BIGINT AS own_hazards, sum(target)::BIGINT AS pooled_hazards
    FROM (SELECT *, quantile_cont(CASE WHEN split = 'train' THEN level_signal END, 0.9)
                        OVER (PARTITION BY station_id) AS own
          FROM ({LABELLED_ROWS}))
    GROUP BY station_id"""

REFRESH_GRID_FEATURES = f"""
    SELECT station_id, time, {format_each('{0}', FEATURES)}, future_level, coalesce(late_readings, 0) AS late_readings
    FROM ({FEATURE_ROWS}) LEFT JOIN (
        SELECT station_id, {floor_to_step_sql('us')} AS us, count(*) AS late_readings FROM ({_WITH_LATE_FLAG}) WHERE late
        GROUP BY ALL
    ) USING (station_id, us)"""
