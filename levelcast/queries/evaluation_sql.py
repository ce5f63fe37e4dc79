"""DuckDB reference SQL for the model evaluation queries."""

from levelcast.queries.shared_sql import (
    CONFUSION_COUNTS,
    PRECISION_RECALL_F1,
    format_each,
    score_forest_sql,
    label_rows_sql,
    metrics,
    scored,
)
from levelcast.queries.stations_sql import FEATURE_ROWS, HAZARD_EPISODES, LABELLED_ROWS

SCORED_ROWS = scored(LABELLED_ROWS)

_TEST_ROWS = f"SELECT * FROM ({SCORED_ROWS}) WHERE split = 'test'"
_HOLDOUT_ROWS = f"SELECT * FROM ({LABELLED_ROWS}) WHERE split != 'train'"

EVIDENCE_REPORT = f"""
    SELECT bundle.best_model_name AS model_name, bundle.main_signal, bundle.prediction_horizon_minutes,
           bundle.hazard_threshold, bins AS test_rows, * EXCLUDE (bundle, bins)
    FROM ({metrics(_TEST_ROWS, 'bundle')})"""

HOLDOUT_PREDICTIONS = f"""
    SELECT time, station_id, target, risk_score AS predicted_probability, (risk_score >= 0.5)::INT AS predicted_label
    FROM ({_TEST_ROWS})"""

CLASSIFICATION_REPORT = f"""
    WITH tallies AS (
        SELECT class, count(*) FILTER (target = class) AS support,
               count(*) FILTER (predicted_label = class) AS predicted,
               count(*) FILTER (target = class AND predicted_label = class) AS correct
        FROM (SELECT *, unnest([0, 1]) AS class FROM ({HOLDOUT_PREDICTIONS})) GROUP BY class
    ), classes AS (
        SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS p, coalesce(correct / nullif(support, 0), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM tallies WHERE support + predicted > 0
    )
    SELECT class::VARCHAR AS label, p AS "precision", r AS recall, f AS f1_score, support FROM classes
    UNION ALL SELECT 'accuracy', {format_each('sum(correct) / sum(support)', ('p', 'r', 'f'))}, sum(support)::BIGINT
              FROM classes
    UNION ALL SELECT 'macro avg', {format_each('avg({0})', ('p', 'r', 'f'))}, sum(support)::BIGINT FROM classes
    UNION ALL SELECT 'weighted avg', {format_each('sum({0} * support) / sum(support)', ('p', 'r', 'f'))}, sum(support)::BIGINT
              FROM classes"""

STATION_METRICS = metrics(SCORED_ROWS, "station_id, split")

_ALL_MODEL_SCORES = f"""
    SELECT bundle.bundle_name, split, target, risk_score
    FROM (({scored(_HOLDOUT_ROWS, 'true')}) UNION ALL BY NAME ({score_forest_sql(_HOLDOUT_ROWS)}))"""

_SPLIT_METRICS = """
    coalesce(max("precision") FILTER (split = '{0}'), 0) AS {0}_precision,
    coalesce(max(recall) FILTER (split = '{0}'), 0) AS {0}_recall,
    coalesce(max(f1_score) FILTER (split = '{0}'), 0) AS {0}_f1, max(roc_auc) FILTER (split = '{0}') AS {0}_roc_auc"""

COMPARE_STORED_MODELS = f"""
    SELECT *, row_number() OVER (ORDER BY valid_f1 DESC, model != 'logistic_regression', bundle_name)::INT AS place,
           place = 1 AS is_best
    FROM (SELECT bundle_name, best_model_name AS model, {format_each(_SPLIT_METRICS, ('valid', 'test'))}
          FROM model_bundle LEFT JOIN ({metrics(_ALL_MODEL_SCORES, 'bundle_name, split')}) USING (bundle_name)
          GROUP BY ALL)"""

CUTOFF_SWEEP = f"""
    WITH cutoffs AS (
        SELECT *, unnest(range(101))::INT AS cutoff_percent FROM (SELECT unnest(['valid', 'test']) AS split)
    ), alarms AS (
        SELECT *, cutoff_percent < 100 AND risk_score >= cutoff_percent / 100 AS alarm
        FROM cutoffs LEFT JOIN (SELECT split, target, risk_score FROM ({SCORED_ROWS})) USING (split)
    ), sweep AS MATERIALIZED (
        SELECT *, {PRECISION_RECALL_F1}, false_positive / nullif(false_positive + true_negative, 0) AS false_alarm_rate
        FROM (SELECT split, cutoff_percent, {CONFUSION_COUNTS} FROM alarms GROUP BY ALL)
    )
    SELECT *, cutoff_percent = (
        SELECT first(cutoff_percent ORDER BY f1_score DESC, cutoff_percent) FROM sweep WHERE split = 'valid') AS chosen
    FROM sweep"""

RISK_BAND_RELIABILITY = f"""
    SELECT split, coalesce(level_signal >= hazard_threshold - 1e-9, false) AS already_hazardous, risk_level,
           count(*) AS bins, count(DISTINCT station_id) AS stations, sum(target)::BIGINT AS hazards,
           sum(target) / count(*) AS hazard_rate, avg(risk_score) AS mean_score
    FROM ({SCORED_ROWS}) GROUP BY ALL"""

PERSISTENCE_BASELINE = f"""
    SELECT *, {PRECISION_RECALL_F1} FROM (
        SELECT split, forecast, {CONFUSION_COUNTS}
        FROM (SELECT split, target, unnest(['model', 'no_change']) AS forecast,
                     unnest([risk_score >= 0.5, level_signal >= hazard_threshold - 1e-9]) AS alarm
              FROM ({SCORED_ROWS}))
        GROUP BY ALL)"""

_WITH_OBSERVED_FLAGS = f"""
    SELECT *, level_mean IS NOT NULL AS signal_observed,
           lead(level_mean, 6) OVER (PARTITION BY station_id ORDER BY us) IS NOT NULL AS future_observed
    FROM ({FEATURE_ROWS})"""

GAP_FILL_METRICS = metrics(
    f"SELECT * FROM ({scored(label_rows_sql(_WITH_OBSERVED_FLAGS))}) WHERE split = 'test'",
    "signal_observed, future_observed",
)

EPISODE_WARNINGS = f"""
    SELECT e.station_id, start_time, count(risk_score)::INT AS prior_bins, max(risk_score) AS max_prior_score,
           count(*) FILTER (risk_level = 'high') > 0 AS warned,
           date_diff('minute', min(s.time) FILTER (risk_level = 'high'), start_time)::INT AS lead_minutes
    FROM ({HAZARD_EPISODES}) e LEFT JOIN ({scored(FEATURE_ROWS)}) s
      ON e.station_id = s.station_id
      AND s.time BETWEEN start_time - INTERVAL 30 MINUTE AND start_time - INTERVAL 5 MINUTE
    GROUP BY 1, 2"""
