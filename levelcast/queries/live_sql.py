"""DuckDB reference SQL for the live scoring queries."""

from levelcast.columns import FEATURES, FLAGS
from levelcast.queries.shared_sql import (
    NOW_US,
    HOUR_US,
    MINUTE_US,
    STEP_US,
    format_each,
    features,
    finite_or_null_sql,
    floor_to_step_sql,
    grid,
    label_rows_sql,
    scored,
)

ULTRASONIC_SENSORS = "SELECT sensor.* FROM sensor JOIN sensor_type USING (sensor_type_id) WHERE type_name ILIKE '%ultrasonic%'"

READINGS_WITH_LOCATION = f"""
    SELECT sensor_id::VARCHAR AS station_id, sensor_id, location_id, epoch_us(time_stamp) AS us,
           {finite_or_null_sql('raw_value')} AS level, {format_each('0 AS {0}', FLAGS)}
    FROM sensor_reading JOIN ({ULTRASONIC_SENSORS}) USING (sensor_id) JOIN sensor_node USING (node_id)
    WHERE time_stamp IS NOT NULL"""

SENSOR_VALUES = """
    SELECT sensor_id::VARCHAR AS sensor, epoch_us(time_stamp) AS measured_us, raw_value
    FROM sensor_reading WHERE isfinite(raw_value)"""

META_JSON = """
    json_object('model_name', bundle.best_model_name, 'model_version', 'phase1_v1', 'phase', 'hardware_level_only',
                'main_signal', bundle.main_signal, 'hazard_threshold', bundle.hazard_threshold,
                'prediction_horizon_minutes', bundle.prediction_horizon_minutes,
                'station_id', station_id, 'sensor_type', 'Ultrasonic')::VARCHAR AS meta_json"""

_LOCATIONS = "SELECT sensor_id::VARCHAR AS station_id, location_id FROM sensor JOIN sensor_node USING (node_id)"
_LOOKBACK_READINGS = (
    f"SELECT * FROM ({READINGS_WITH_LOCATION}) WHERE us >= {NOW_US} - 6 * {HOUR_US}"
)
_HAS_RECENT_PREDICTION = f"location_id IN (SELECT location_id FROM prediction WHERE epoch_us(time_stamp) >= {NOW_US} - 5 * {MINUTE_US})"


def latest_rows_sql(
    readings_sql: str = _LOOKBACK_READINGS, keys: str = "station_id"
) -> str:
    """Return SQL for the latest row of each sensor's resampled grid, dropping it if any feature is null."""
    return f"""
    SELECT * FROM (
        SELECT * FROM ({features(grid(readings_sql, keys=keys), keys)}) QUALIFY us = max(us) OVER (PARTITION BY {keys})
    ) JOIN ({_LOCATIONS}) USING (station_id) WHERE {format_each('{0} IS NOT NULL', FEATURES, ' AND ')}"""


def inserted(candidates_sql: str) -> str:
    """Return SQL for the scored candidates a run inserts: those at a known location with no recent prediction."""
    return f"""
    SELECT station_id, location_id, time AS time_stamp, risk_score, risk_level,
           make_timestamp(us + bundle.prediction_horizon_minutes * {MINUTE_US}) AS predicted_hazard_ts, {META_JSON}
    FROM ({candidates_sql}) WHERE location_id IS NOT NULL AND NOT {_HAS_RECENT_PREDICTION}"""


def _scheduled_scores_sql(first_run_us: str, interval_us: str) -> str:
    run_readings_sql = f"""
        SELECT * FROM (SELECT unnest(generate_series({first_run_us}, {NOW_US}, {interval_us})) AS run_us)
        JOIN ({READINGS_WITH_LOCATION}) ON us BETWEEN run_us - 6 * {HOUR_US} AND run_us"""
    return scored(latest_rows_sql(run_readings_sql, "run_us, station_id"))


LIVE_READINGS = f"""
    SELECT station_id, sensor_id, location_id, make_timestamp(us) AS time, level AS level_signal, {format_each('{0}', FLAGS)}
    FROM ({_LOOKBACK_READINGS})"""

LIVE_FEATURES = f"SELECT station_id, location_id, time, {format_each('{0}', FEATURES)} FROM ({latest_rows_sql()})"

LIVE_PREVIEW = f"""
    SELECT station_id, location_id, time, risk_score, risk_level, predicted_hazard_ts, {META_JSON}
    FROM ({scored(latest_rows_sql())})"""

SCORE_LIVE = inserted(scored(latest_rows_sql()))

SCORE_LIVE_RESTART = f"""
    WITH kept AS (
        SELECT station_id,
               if(max(epoch_us(time_stamp)) OVER (PARTITION BY location_id) >= {NOW_US} - 5 * {MINUTE_US}, 1, 2) AS stored
        FROM ({SCORE_LIVE})
    )
    SELECT station_id, location_id, time, coalesce(stored + 1, 0)::BIGINT AS logged,
           coalesce(stored, 0)::BIGINT AS inserted
    FROM ({LIVE_FEATURES}) LEFT JOIN kept USING (station_id)"""

LIVE_RUN_COUNTS = f"""
    SELECT (SELECT count(*) FROM ({_LOOKBACK_READINGS})) AS fetched_rows,
           (SELECT count(DISTINCT sensor_id) FROM ({_LOOKBACK_READINGS})) AS fetched_stations, count(*) AS built_stations,
           (SELECT count(DISTINCT sensor_id) FROM ({_LOOKBACK_READINGS})) - count(*) AS skipped_stations,
           count(*) FILTER (location_id IS NULL) AS unlocated, count(location_id) FILTER (is_recent) AS suppressed,
           count(location_id) FILTER (NOT is_recent) AS inserted
    FROM (SELECT *, {_HAS_RECENT_PREDICTION} AS is_recent FROM ({LIVE_FEATURES}))"""

LIVE_SENSOR_OUTCOMES = f"""
    WITH activity AS (
        SELECT sensor_id, count(*) AS seen, count({finite_or_null_sql('raw_value')}) AS usable,
               min(epoch_us(time_stamp)) AS first_us, max(epoch_us(time_stamp)) AS last_us
        FROM sensor_reading WHERE epoch_us(time_stamp) >= {NOW_US} - 6 * {HOUR_US} GROUP BY sensor_id
    )
    SELECT sensor_id, location_id, coalesce(seen, 0) AS readings, make_timestamp(last_us) AS last_time,
           CASE WHEN sensor_id NOT IN (SELECT sensor_id FROM ({ULTRASONIC_SENSORS})) THEN 'other_type'
                WHEN n.node_id IS NULL THEN 'no_node'
                WHEN seen IS NULL THEN 'no_readings'
                WHEN {floor_to_step_sql('last_us')} - {floor_to_step_sql('first_us')} < 6 * {STEP_US} THEN 'short_history'
                WHEN usable = 0 THEN 'no_values'
                WHEN location_id IS NULL THEN 'no_location'
                WHEN {_HAS_RECENT_PREDICTION} THEN 'suppressed' ELSE 'inserted' END AS outcome
    FROM sensor s LEFT JOIN sensor_node n ON s.node_id = n.node_id LEFT JOIN activity USING (sensor_id)"""

_FIRST_RUN = f"({NOW_US} - 18 * {MINUTE_US})"

_RUNS = ", ".join(
    f"""after_{run + 1} AS MATERIALIZED (
        FROM after_{run} UNION ALL BY NAME
        SELECT run_us, station_id, location_id, us, risk_score, risk_level FROM candidates c
        WHERE run_us = {_FIRST_RUN} + {2 * run} * {MINUTE_US} AND location_id IS NOT NULL
          AND NOT EXISTS (FROM after_{run} p
                          WHERE p.location_id = c.location_id AND p.us >= c.run_us - 5 * {MINUTE_US}))"""
    for run in range(10)
)

SCORE_LIVE_SCHEDULE = f"""
    WITH candidates AS MATERIALIZED ({_scheduled_scores_sql(_FIRST_RUN, f'2 * {MINUTE_US}')}), after_0 AS (
        SELECT location_id, epoch_us(time_stamp) AS us FROM prediction WHERE epoch_us(time_stamp) < {_FIRST_RUN}
    ), {_RUNS}
    SELECT make_timestamp(run_us) AS run_time, station_id, location_id, make_timestamp(us) AS time_stamp, risk_score,
           risk_level
    FROM after_10 WHERE run_us IS NOT NULL"""

LIVE_BACKTEST = f"""
    SELECT make_timestamp(run_us) AS run_time, station_id, time, risk_score, risk_level,
           avg(raw_value) AS observed_level,
           (avg(raw_value) >= max(bundle.hazard_threshold) - 1e-9)::INT AS hazard
    FROM ({_scheduled_scores_sql(f'{NOW_US} - 47 * {HOUR_US}', HOUR_US)}) LEFT JOIN ({SENSOR_VALUES})
      ON sensor = station_id AND {floor_to_step_sql('measured_us')} = epoch_us(predicted_hazard_ts)
    GROUP BY 1, 2, 3, 4, 5"""

LIVE_TRAINING_DATASET = f"""
    SELECT station_id, location_id, time, {format_each('{0}', FEATURES)}, future_level, target, split
    FROM ({label_rows_sql(features(grid(f'SELECT * FROM ({READINGS_WITH_LOCATION}) WHERE us >= {NOW_US} - 168 * {HOUR_US}')))})
    JOIN ({_LOCATIONS}) USING (station_id)"""

SENSOR_READING_AUDIT = f"""
    WITH plain AS (SELECT sensor_id, epoch_us(time_stamp) AS us, {finite_or_null_sql('raw_value')} AS value FROM sensor_reading)
    SELECT sensor_id, verdict, count(*) AS readings,
           make_timestamp(min(us)) AS first_time, make_timestamp(max(us)) AS last_time
    FROM (
        SELECT *, CASE WHEN sensor_id IS NULL OR sensor_id NOT IN (SELECT sensor_id FROM sensor) THEN 'unknown_sensor'
                       WHEN us IS NULL THEN 'no_time'
                       WHEN us < epoch_us(TIMESTAMP '1971-01-01') THEN 'reset_clock'
                       WHEN us > {NOW_US} THEN 'future_time'
                       WHEN value IS NULL THEN 'no_value'
                       WHEN row_number() OVER (PARTITION BY sensor_id, us, value) > 1 THEN 'repeat'
                       WHEN min(value) OVER same_time < max(value) OVER same_time THEN 'conflict'
                       ELSE 'clean' END AS verdict
        FROM plain WINDOW same_time AS (PARTITION BY sensor_id, us))
    GROUP BY sensor_id, verdict"""
