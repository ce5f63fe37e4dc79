"""DuckDB SQL equivalents of the streaming job results after all input has been processed."""

from levelcast.columns import ALL_FLAGS, MEASURES
from levelcast.queries.files_sql import INGEST_STATION_FILES
from levelcast.queries.live_sql import (
    READINGS_WITH_LOCATION,
    SENSOR_VALUES,
    latest_rows_sql,
)
from levelcast.queries.shared_sql import (
    HOUR_US,
    MINUTE_US,
    format_each,
    finite_or_null_sql,
    floor_to_step_sql,
    grid,
    scored,
)
from levelcast.queries.stations_sql import READINGS, tails
from levelcast.queries.stored_sql import IN_PREDICTED_PERIOD, STORED_PREDICTIONS

STREAM_STATION_FILES = f"""
    SELECT station_id, make_timestamp({floor_to_step_sql('epoch_us(time)')}) AS time, count(*) AS readings,
           {format_each('avg({0}) AS {0}', MEASURES)}, {format_each('coalesce(max({0}), 0) AS {0}', ALL_FLAGS)}
    FROM ({INGEST_STATION_FILES}) GROUP BY 1, 2"""

STREAM_SENSOR_BINS = f"""
    SELECT sensor_id, make_timestamp({floor_to_step_sql('us')}) AS time, location_id, count(*) AS readings,
           count(level) AS valid_readings, avg(level) AS level_signal
    FROM ({READINGS_WITH_LOCATION}) GROUP BY ALL"""

STREAM_STATION_GRID = f"SELECT station_id, time, readings, level_mean IS NOT NULL AS observed, level FROM ({grid(READINGS)})"

_OWN_LOOKBACK = f"""
    SELECT *, max(us) OVER (PARTITION BY station_id) AS last_us FROM ({READINGS_WITH_LOCATION})
    QUALIFY us >= last_us - 6 * {HOUR_US}"""

STREAM_LIVE_RISK = f"""
    SELECT station_id, location_id, make_timestamp(last_us) AS last_reading, time, risk_score, risk_level,
           predicted_hazard_ts
    FROM ({scored(latest_rows_sql(_OWN_LOOKBACK, 'station_id, last_us'))})"""

STREAM_TAIL_RISK = f"""
    SELECT station_id, readings, make_timestamp(oldest_us) AS oldest_time, time, risk_score, risk_level
    FROM ({scored(tails())})"""

STREAM_SUPPRESS_DUPLICATES = f"""
    WITH RECURSIVE instants AS MATERIALIZED (
        SELECT location_id, time_stamp, count(*) AS copies, max(risk_score) AS score,
               row_number() OVER (PARTITION BY location_id ORDER BY time_stamp) AS turn
        FROM ({STORED_PREDICTIONS}) GROUP BY location_id, time_stamp
    ), decided AS (
        SELECT *, time_stamp AS kept FROM instants WHERE turn = 1
        UNION ALL
        SELECT i.*, if(i.time_stamp <= d.kept + INTERVAL 5 MINUTE, d.kept, i.time_stamp)
        FROM decided d JOIN instants i ON i.location_id = d.location_id AND i.turn = d.turn + 1
    )
    SELECT location_id, kept AS time_stamp, sum(copies) FILTER (d.time_stamp = kept)::BIGINT AS predictions,
           max(score) FILTER (d.time_stamp = kept) AS max_risk_score,
           coalesce(sum(copies) FILTER (d.time_stamp != kept), 0)::BIGINT AS suppressed
    FROM decided d GROUP BY location_id, kept"""

STREAM_PREDICTION_OUTCOMES = f"""
    SELECT station_id, time_stamp, predicted_hazard_ts, risk_score, count(*) AS readings,
           avg(raw_value) AS observed_level
    FROM (SELECT station_id, time_stamp, predicted_hazard_ts, max(risk_score) AS risk_score FROM ({STORED_PREDICTIONS})
          GROUP BY ALL)
    JOIN ({SENSOR_VALUES}) ON {IN_PREDICTED_PERIOD} GROUP BY ALL"""

STREAM_SENSOR_UPTIME = f"""
    WITH silences AS (
        SELECT *, us - lag(us) OVER (PARTITION BY sensor_id ORDER BY us) AS silence
        FROM (SELECT *, epoch_us(time_stamp) AS us FROM sensor_reading
              WHERE sensor_id IS NOT NULL AND time_stamp IS NOT NULL)
    ), numbered AS (
        SELECT *, count(*) FILTER (silence > 30 * {MINUTE_US}) OVER (PARTITION BY sensor_id ORDER BY us) AS spell
        FROM silences
    )
    SELECT sensor_id, make_timestamp(min(us)) AS start_time, make_timestamp(max(us)) AS end_time, count(*) AS readings,
           count({finite_or_null_sql('raw_value')}) AS valid_readings
    FROM numbered GROUP BY sensor_id, spell"""
