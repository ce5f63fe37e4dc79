"""DuckDB SQL equivalents of the queries on stored predictions."""

from levelcast.columns import FLAGS
from levelcast.queries.live_sql import SCORE_LIVE, SENSOR_VALUES
from levelcast.queries.shared_sql import (
    CONFUSION_COUNTS,
    HOUR_US,
    PRECISION_RECALL_F1,
    STEP_US,
    band,
    format_each,
    features,
    floor_to_step_sql,
    grid,
    provenance_field_sql,
    scored,
)

STORED_PREDICTIONS = f"""
    SELECT location_id, make_timestamp(epoch_us(time_stamp)) AS time_stamp, {provenance_field_sql('station_id')} AS station_id,
           {provenance_field_sql('model_version')} AS model_version, risk_score, risk_level,
           make_timestamp(epoch_us(predicted_hazard_ts)) AS predicted_hazard_ts,
           try_cast({provenance_field_sql('hazard_threshold')} AS DOUBLE) AS threshold
    FROM prediction"""

IN_PREDICTED_PERIOD = f"sensor = station_id AND measured_us - epoch_us(predicted_hazard_ts) BETWEEN 0 AND {STEP_US} - 1"

# Detect NaN by string comparison: DuckDB uses file min/max statistics to constant-fold isnan() to false.
STORED_PREDICTION_SKILL = f"""
    WITH judged_rows AS (
        SELECT model_version, risk_score >= 0.5 AND risk_score::VARCHAR != 'nan' AS alarm,
               ((SELECT avg(raw_value) FROM ({SENSOR_VALUES}) WHERE {IN_PREDICTED_PERIOD}) >= threshold - 1e-9)::INT AS target
        FROM ({STORED_PREDICTIONS})
    )
    SELECT *, {PRECISION_RECALL_F1}
    FROM (SELECT model_version, count(*) AS predictions, count(target) AS judged, {CONFUSION_COUNTS} FROM judged_rows
          GROUP BY ALL)"""

COMPACT_PREDICTIONS = f"""
    SELECT * EXCLUDE (threshold), count(*) OVER same AS copies FROM ({STORED_PREDICTIONS})
    WINDOW same AS (PARTITION BY location_id, time_stamp, station_id, model_version)
    QUALIFY row_number() OVER (same ORDER BY risk_score DESC, predicted_hazard_ts DESC, risk_level DESC) = 1"""

_BIN_END_US = f"{floor_to_step_sql('epoch_us(time_stamp)')} + {STEP_US}"

_LOOKBACK_READINGS = f"""
    SELECT station_id, end_us, epoch_us(time_stamp) AS us, raw_value AS level, {format_each('0 AS {0}', FLAGS)}
    FROM (SELECT DISTINCT station_id, {_BIN_END_US} AS end_us FROM ({STORED_PREDICTIONS})) JOIN sensor_reading
      ON sensor_id::VARCHAR = station_id AND epoch_us(time_stamp) BETWEEN end_us - 6 * {HOUR_US} AND end_us - 1"""

_LAST_BINS = f"""
    SELECT * FROM ({features(grid(_LOOKBACK_READINGS, keys='station_id, end_us'), 'station_id, end_us')})
    QUALIFY us = max(us) OVER (PARTITION BY station_id, end_us) AND level_lag_6 IS NOT NULL"""

RESCORE_STORED_PREDICTIONS = f"""
    SELECT location_id, time_stamp, station_id, model_version, p.risk_score AS old_score, p.risk_level AS old_level,
           coalesce(seen, 0) AS readings, n.time AS scored_bin, n.risk_score, n.risk_level
    FROM (SELECT *, {_BIN_END_US} AS end_us FROM ({COMPACT_PREDICTIONS})) p
    LEFT JOIN (SELECT station_id, end_us, count(*) AS seen FROM ({_LOOKBACK_READINGS}) GROUP BY ALL) USING (station_id, end_us)
    LEFT JOIN ({scored(_LAST_BINS)}) n USING (station_id, end_us)"""

REBAND_PREDICTIONS = f"""
    SELECT model_version, risk_level AS old_level, {band('risk_score')} AS new_level,
           count(*) AS predictions, count(DISTINCT location_id) AS locations
    FROM ({STORED_PREDICTIONS}) GROUP BY ALL"""

_QUALIFY_LATEST_PER_LOCATION = "QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY time_stamp DESC, risk_score DESC) = 1"

UPSERT_LOCATION_RISK = f"""
    WITH merged AS (
        SELECT location_id, s.risk_score AS previous_score,
               CASE WHEN s.time_stamp IS NULL THEN 'inserted' WHEN r.time_stamp >= s.time_stamp THEN 'updated'
                    ELSE 'kept' END AS action,
               if(action = 'kept', s.time_stamp, r.time_stamp) AS latest,
               if(action = 'kept', s.risk_score, r.risk_score) AS score
        FROM (FROM ({STORED_PREDICTIONS}) {_QUALIFY_LATEST_PER_LOCATION}) s FULL JOIN (FROM ({SCORE_LIVE}) {_QUALIFY_LATEST_PER_LOCATION}) r USING (location_id)
    )
    SELECT location_id, latest AS time_stamp, score AS risk_score, {band('score')} AS risk_level,
           CASE WHEN action != 'inserted' THEN {band('previous_score')} END AS previous_level, action
    FROM merged"""
