"""Building blocks of the DuckDB statements. They favour plainness over speed and share only names with the jobs.

Times are handled as microseconds since 1970, in columns named ``us``, and returned as UTC timestamps.
"""

from levelcast.columns import FEATURES, FLAGS

MINUTE_US = "60000000::BIGINT"
STEP_US = f"(5 * {MINUTE_US})"
HOUR_US = f"(60 * {MINUTE_US})"
NOW_US = "epoch_us(TIMESTAMP '2025-03-12 12:00:00')"

CONFUSION_COUNTS = """
    count(*) FILTER (target = 0 AND NOT alarm) AS true_negative,
    count(*) FILTER (target = 0 AND alarm) AS false_positive,
    count(*) FILTER (target = 1 AND NOT alarm) AS false_negative,
    count(*) FILTER (target = 1 AND alarm) AS true_positive
"""

PRECISION_RECALL_F1 = """
    coalesce(true_positive / nullif(true_positive + false_positive, 0), 0) AS "precision",
    coalesce(true_positive / nullif(true_positive + false_negative, 0), 0) AS recall,
    coalesce(2 * true_positive / nullif(2 * true_positive + false_positive + false_negative, 0), 0) AS f1_score
"""

PROFILE_AGGREGATES = """
    count(value) AS count, min(value) AS min,
    quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.99) AS p99,
    max(value) AS max, avg(value) AS mean, stddev_samp(value) AS std
"""


def format_each(template: str, names: tuple, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in names)


def finite_or_null_sql(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def floor_to_step_sql(us: str, step: str = STEP_US) -> str:
    return f"({us} - (({us} % {step}) + {step}) % {step})"


def band(score: str) -> str:
    return f"CASE WHEN {score} < 0.35 THEN 'low' WHEN {score} < 0.65 THEN 'medium' ELSE 'high' END"


def provenance_field_sql(key: str) -> str:
    return f"CASE WHEN json_valid(meta_json) THEN json_extract_string(meta_json, '$.{key}') END"


def grid(
    readings: str,
    measures: tuple = ("level",),
    flags: tuple = FLAGS,
    keys: str = "station_id",
    step: str = STEP_US,
) -> str:
    """The interpolated grid of ``readings``, which have ``us``. ``<measure>_mean`` is null where filled."""
    means = format_each(f"avg({finite_or_null_sql('{0}')}) AS {{0}}_mean", measures)
    neighbours = """
        last_value({0}_mean IGNORE NULLS) OVER up AS {0}_v0,
        last_value(CASE WHEN {0}_mean IS NOT NULL THEN us END IGNORE NULLS) OVER up AS {0}_t0,
        last_value({0}_mean IGNORE NULLS) OVER down AS {0}_v1,
        last_value(CASE WHEN {0}_mean IS NOT NULL THEN us END IGNORE NULLS) OVER down AS {0}_t1"""
    line = f"{{0}}_v0 + ({{0}}_v1 - {{0}}_v0) / (({{0}}_t1 - {{0}}_t0) // {step}) * ((us - {{0}}_t0) // {step})"
    return f"""
    WITH occupied AS (
        SELECT {keys}, {floor_to_step_sql('us', step)} AS us, count(*) AS readings, {means}
               {format_each(', max(({0} = 1)::INT) AS {0}', flags, '')}
        FROM ({readings}) WHERE us IS NOT NULL GROUP BY ALL
    ), every_bin AS (
        SELECT {keys}, unnest(generate_series(min(us), max(us), {step})) AS us FROM occupied GROUP BY {keys}
    ), bracketed AS (
        SELECT *, {format_each(neighbours, measures)}
        FROM every_bin LEFT JOIN occupied USING ({keys}, us)
        WINDOW up AS (PARTITION BY {keys} ORDER BY us), down AS (PARTITION BY {keys} ORDER BY us DESC)
    )
    SELECT {keys}, us, make_timestamp(us) AS time, coalesce(readings, 0) AS readings,
           {format_each(f'{{0}}_mean, coalesce({{0}}_mean, {line}, {{0}}_v0, {{0}}_v1) AS {{0}}', measures)}
           {format_each(', coalesce({0}, 0) AS {0}', flags, '')}
    FROM bracketed"""


def features(bins: str, keys: str = "station_id") -> str:
    return f"""
    SELECT *, level AS level_signal,
           {format_each('lag(level, {0}) OVER w AS level_lag_{0}', (1, 3, 6))},
           {format_each('level - lag(level, {0}) OVER w AS level_diff_{0}', (1, 3, 6))},
           avg(level) OVER (w ROWS 2 PRECEDING) AS level_roll_mean_3,
           avg(level) OVER (w ROWS 5 PRECEDING) AS level_roll_mean_6,
           max(level) OVER (w ROWS 5 PRECEDING) AS level_roll_max_6,
           stddev_samp(level) OVER (w ROWS 2 PRECEDING) AS level_roll_std_3,
           hour(time)::INT AS hour, (isodow(time) - 1)::INT AS day_of_week, lead(level, 6) OVER w AS future_level
    FROM ({bins}) WINDOW w AS (PARTITION BY {keys} ORDER BY us)"""


def label_rows_sql(rows: str, settings: str = "NULL", percentile: float = 0.9) -> str:
    """``rows`` with split, threshold and target, separately for each value of the ``settings`` columns."""
    return f"""
    WITH ranked AS (
        SELECT *, dense_rank() OVER (PARTITION BY {settings} ORDER BY us) - 1 AS time_rank
        FROM ({rows}) WHERE level_signal IS NOT NULL AND future_level IS NOT NULL
    ), parted AS (
        SELECT *, CASE WHEN time_rank < floor((max(time_rank) OVER w + 1) * 0.70::DOUBLE) THEN 'train'
                       WHEN time_rank < floor((max(time_rank) OVER w + 1) * 0.85::DOUBLE) THEN 'valid'
                       ELSE 'test' END AS split
        FROM ranked WINDOW w AS (PARTITION BY {settings})
    ), learned AS (
        SELECT *, quantile_cont(CASE WHEN split = 'train' THEN level_signal END, {percentile})
                      OVER (PARTITION BY {settings}) AS hazard_threshold
        FROM parted
    )
    SELECT *, coalesce(future_level >= hazard_threshold - 1e-9, false)::INT AS target FROM learned"""


def scored(rows: str, bundles: str = "bundle_name = 'current'") -> str:
    """``rows`` with the ``risk_score`` and ``risk_level`` of each logistic bundle that meets the condition."""
    return f"""
    SELECT *, {band('risk_score')} AS risk_level FROM (
        SELECT r.*, b AS bundle, make_timestamp(us + b.prediction_horizon_minutes * {MINUTE_US}) AS predicted_hazard_ts,
               1 / (1 + exp(least(700, -(b.intercept + {format_each(_WEIGHTED_FEATURE, FEATURES, ' + ')})))) AS risk_score
        FROM ({rows}) r JOIN model_bundle b ON {bundles} AND best_model_name != 'random_forest')"""


def score_forest_sql(rows: str) -> str:
    """``rows`` with the ``risk_score`` of each forest, found by walking every row down every tree."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT r.*, b AS bundle, row_number() OVER () AS row_id, [{format_each(_IMPUTED_FEATURE, FEATURES)}] AS vector
        FROM ({rows}) r JOIN model_bundle b ON best_model_name = 'random_forest'
    ), tree_nodes AS MATERIALIZED (
        SELECT tree_id, position, unnest(node), list_position({list(FEATURES)}, node.feature) AS slot
        FROM (SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS position, unnest(nodes) AS node FROM model_tree)
    ), walk AS (
        SELECT row_id, tree_id, 0 AS position FROM inputs JOIN model_tree t ON t.bundle_name = bundle.bundle_name
        UNION ALL
        SELECT row_id, tree_id, CASE WHEN vector[slot] <= threshold THEN left_child ELSE right_child END
        FROM walk JOIN tree_nodes USING (tree_id, position) JOIN inputs USING (row_id) WHERE slot IS NOT NULL
    ), means AS (
        SELECT row_id, avg(probability) AS risk_score
        FROM walk JOIN tree_nodes USING (tree_id, position) WHERE slot IS NULL GROUP BY row_id
    )
    SELECT *, {band('risk_score')} AS risk_level FROM inputs JOIN means USING (row_id)"""


def metrics(rows: str, keys: str) -> str:
    """All figures per group; the area under the ROC curve comes from the positives' rank sum."""
    return f"""
    WITH ranks AS (
        SELECT *, risk_score >= 0.5 AS alarm, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
        FROM ({rows}) WINDOW w AS (PARTITION BY {keys} ORDER BY round(risk_score, 9))
    ), counts AS (
        SELECT {keys}, count(*) AS bins, {CONFUSION_COUNTS}, sum(target) AS positives, sum(target * mid_rank) AS rank_sum
        FROM ranks GROUP BY {keys}
    )
    SELECT * EXCLUDE (positives, rank_sum), (true_positive + true_negative) / bins AS accuracy, {PRECISION_RECALL_F1},
           (rank_sum - positives * (positives + 1) / 2) / nullif(positives * (bins - positives), 0) AS roc_auc,
           false_positive / nullif(false_positive + true_negative, 0) AS false_alarm_rate,
           false_negative / nullif(false_negative + true_positive, 0) AS miss_rate
    FROM counts"""


_IMPUTED_FEATURE = "coalesce(r.{0}, b.medians[list_position(b.feature_columns, '{0}')])"
_WEIGHTED_FEATURE = (
    "b.weights[list_position(b.feature_columns, '{0}')] * " + _IMPUTED_FEATURE
)
