"""DuckDB reference SQL for the station scoring queries."""

from levelcast.queries.shared_sql import floor_to_step_sql, score_forest_sql, scored
from levelcast.queries.stations_sql import FEATURE_ROWS, tails

FILE_PREDICTION_COLUMNS = "station_id, time, risk_score, risk_level, bundle.prediction_horizon_minutes AS predicted_hazard_minutes"

SCORE_FILE = f"SELECT {FILE_PREDICTION_COLUMNS} FROM ({scored(tails())})"

SCORE_FILE_RESAMPLED = f"""
    SELECT {FILE_PREDICTION_COLUMNS} FROM ({scored(FEATURE_ROWS)}) QUALIFY us = max(us) OVER (PARTITION BY station_id)"""

SCORE_HISTORY = f"SELECT station_id, time, risk_score, risk_level, predicted_hazard_ts FROM ({scored(FEATURE_ROWS)})"

SCORE_HISTORY_FOREST = f"SELECT station_id, time, risk_score, risk_level FROM ({score_forest_sql(FEATURE_ROWS)})"

MODEL_BUNDLE_ROUND_TRIP = f"""
    SELECT bundle.bundle_name, station_id, bundle.best_model_name, bundle.hazard_threshold,
           bundle.prediction_horizon_minutes, array_to_string(bundle.feature_columns, ',') AS feature_order, risk_score
    FROM (({scored(tails(), 'true')}) UNION ALL BY NAME ({score_forest_sql(tails())}))"""

TAIL_GRID_SKEW = f"""
    SELECT t.station_id, t.time AS tail_time, (t.us - t.oldest_us) / 1e6 AS tail_span_seconds,
           t.risk_score AS tail_score, t.risk_level AS tail_level,
           g.time AS grid_time, g.risk_score AS grid_score, g.risk_level AS grid_level,
           t.risk_level = g.risk_level AS same_level
    FROM ({scored(tails())}) t
    JOIN ({scored(FEATURE_ROWS)}) g ON t.station_id = g.station_id AND g.us = {floor_to_step_sql('t.us')}"""
