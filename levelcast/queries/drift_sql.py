"""DuckDB reference SQL for the drift queries."""

from levelcast.columns import LEVEL_FEATURES
from levelcast.queries.live_sql import (
    READINGS_WITH_LOCATION,
    ULTRASONIC_SENSORS,
    latest_rows_sql,
)
from levelcast.queries.shared_sql import (
    NOW_US,
    HOUR_US,
    PROFILE_AGGREGATES,
    format_each,
    scored,
)
from levelcast.queries.stations_sql import LABELLED_ROWS, TRAINING_MEDIAN

LAST_DAY_READINGS = f"SELECT * FROM sensor_reading WHERE isfinite(raw_value) AND epoch_us(time_stamp) >= {NOW_US} - 24 * {HOUR_US}"

_DRIFT_VERDICT = """
    live_median / nullif(training_median, 0) AS median_ratio,
    CASE WHEN live_median + training_median IS NOT NULL
         THEN coalesce(median_ratio < 0.5 OR median_ratio > 2, false) END AS drifted"""

DRIFT_REPORT = f"""
    WITH sides AS (
        SELECT 'training_signal' AS name, {PROFILE_AGGREGATES} FROM (SELECT level_signal AS value FROM ({LABELLED_ROWS}))
        UNION ALL SELECT 'live_raw_value', {PROFILE_AGGREGATES}
                  FROM (SELECT raw_value AS value FROM ({LAST_DAY_READINGS}) JOIN ({ULTRASONIC_SENSORS}) USING (sensor_id))
    )
    SELECT * EXCLUDE (live_median, training_median), {_DRIFT_VERDICT}
    FROM (SELECT *, max(p50) FILTER (name = 'live_raw_value') OVER () AS live_median,
                 max(p50) FILTER (name = 'training_signal') OVER () AS training_median FROM sides)"""

SENSOR_DRIFT = f"""
    SELECT *, {_DRIFT_VERDICT} FROM (
        SELECT sensor_id, count(raw_value) AS live_count, median(raw_value) AS live_median,
               {TRAINING_MEDIAN} AS training_median
        FROM ({ULTRASONIC_SENSORS}) LEFT JOIN ({LAST_DAY_READINGS}) USING (sensor_id) GROUP BY sensor_id)"""

FEATURE_DRIFT = f"""
    WITH sources AS (
        SELECT unnest(['train', 'live']) AS source
        UNION ALL BY NAME SELECT 'train' AS source, * FROM ({LABELLED_ROWS}) WHERE split = 'train'
        UNION ALL BY NAME SELECT 'live' AS source, * FROM ({latest_rows_sql()})
    )
    SELECT source, feature, {PROFILE_AGGREGATES}
    FROM (SELECT source, unnest({list(LEVEL_FEATURES)}) AS feature, unnest([{format_each('{0}', LEVEL_FEATURES)}]) AS value
          FROM sources)
    GROUP BY ALL"""

_RESCALED_READINGS = f"""
    SELECT * REPLACE (level * factor AS level) FROM ({READINGS_WITH_LOCATION}) JOIN factors USING (station_id)
    WHERE us >= {NOW_US} - 6 * {HOUR_US}"""

SCORE_LIVE_CALIBRATED = f"""
    WITH factors AS MATERIALIZED (
        SELECT sensor_id::VARCHAR AS station_id,
               CASE WHEN drifted AND median_ratio > 0 THEN 1 / median_ratio ELSE 1 END AS factor
        FROM ({SENSOR_DRIFT})
    )
    SELECT station_id, plain.location_id, plain.time, factor,
           plain.risk_score AS raw_score, plain.risk_level AS raw_level, rescaled.risk_score, rescaled.risk_level
    FROM ({scored(latest_rows_sql())}) plain JOIN ({scored(latest_rows_sql(_RESCALED_READINGS))}) rescaled USING (station_id)
    JOIN factors USING (station_id)"""
