"""DuckDB SQL equivalents of the queries for intermediate job results."""

from levelcast.columns import ALL_FLAGS, FEATURES, FLAGS, MEASURES
from levelcast.queries.drift_sql import LAST_DAY_READINGS
from levelcast.queries.live_sql import ULTRASONIC_SENSORS
from levelcast.queries.shared_sql import (
    format_each,
    finite_or_null_sql,
    floor_to_step_sql,
)
from levelcast.queries.stations_sql import FEATURE_ROWS, LABELLED_ROWS, READINGS

BUCKET_AGGREGATE = f"""
    SELECT station_id, make_timestamp({floor_to_step_sql('us')}) AS time, count(*) AS readings,
           {format_each('avg({0}) FILTER (isfinite({0})) AS {0}', MEASURES)},
           {format_each('(count(*) FILTER ({0} = 1) > 0)::INT AS {0}', ALL_FLAGS)}
    FROM ({READINGS}) WHERE us IS NOT NULL GROUP BY 1, 2"""

TIME_SPLIT = f"""
    SELECT split, max(time_rank) - min(time_rank) + 1 AS times, min(time) AS first_time, max(time) AS last_time,
           count(*) AS bins, sum(target)::BIGINT AS hazards, hazard_threshold
    FROM ({LABELLED_ROWS}) GROUP BY ALL"""

_IMPUTATION_TEMPLATE = """
    SELECT '{0}' AS feature, coalesce(median({0}) FILTER (split = 'train'), 0)::DOUBLE AS fill_value,
           count(*) - count({0}) AS filled_rows
    FROM dataset"""

MEDIAN_IMPUTE = f"WITH dataset AS MATERIALIZED ({LABELLED_ROWS}) {format_each(_IMPUTATION_TEMPLATE, FEATURES, ' UNION ALL ')}"

LAST_N_PER_STATION = f"""
    SELECT station_id, reading_id, make_timestamp(us) AS time, {finite_or_null_sql('level')} AS level_signal,
           {format_each('coalesce({0} = 1, false)::INT AS {0}', FLAGS)},
           row_number() OVER (PARTITION BY station_id ORDER BY us DESC, reading_id DESC)::INT AS recency
    FROM ({READINGS}) WHERE us IS NOT NULL QUALIFY recency <= 6"""

LATEST_PER_STATION = f"""
    SELECT station_id, time, {format_each('{0}', FEATURES)}
    FROM ({FEATURE_ROWS}) QUALIFY us = max(us) OVER (PARTITION BY station_id)"""

READINGS_WITH_TYPE = f"""
    SELECT sensor_id, make_timestamp(epoch_us(time_stamp)) AS time_stamp, raw_value
    FROM ({LAST_DAY_READINGS}) JOIN ({ULTRASONIC_SENSORS}) USING (sensor_id)"""
