"""Column names and table schemas shared by every job."""

# Station measurements in cm: raw value, value with errors removed, depth, and level above datum.
MEASURES = ("raw_value", "value_no_err", "depth_s", "level")

# Quality flags: manually removed, forward-filled, timestamp corrected, out of range, stuck, spike.
FLAGS = ("man_remove", "ffill", "stamp", "outbound", "frozen", "outlier")

# Only some stations log "stuck at a high value". It is passed through but not used as a feature.
OPTIONAL_FLAG = "frozen_high"
ALL_FLAGS = (*FLAGS, OPTIONAL_FLAG)

# Required station file columns. Missing columns are reported in this order.
REQUIRED_COLUMNS = ("time", "raw_value", "value_no_err", *FLAGS, "depth_s", "level")

# Maps alternative header names used by data loggers to canonical column names.
HEADER_ALIASES = {"value_no_errors": "value_no_err"}

# Model features, in training order.
LEVEL_FEATURES = (
    "level_signal",
    "level_lag_1",
    "level_lag_3",
    "level_lag_6",
    "level_diff_1",
    "level_diff_3",
    "level_diff_6",
    "level_roll_mean_3",
    "level_roll_mean_6",
    "level_roll_max_6",
    "level_roll_std_3",
)
CALENDAR_FEATURES = ("hour", "day_of_week")
FEATURES = (*LEVEL_FEATURES, *FLAGS, *CALENDAR_FEATURES)


def schema_ddl(names: tuple[str, ...], sql_type: str) -> str:
    """Build a DDL schema string in which every column in ``names`` has type ``sql_type``."""
    return ", ".join(f"{name} {sql_type}" for name in names)


READINGS_SCHEMA = f"station_id string, time timestamp, {schema_ddl(MEASURES, 'double')}, {schema_ddl(ALL_FLAGS, 'int')}"

FEATURES_SCHEMA = (
    f"station_id string, time timestamp, {schema_ddl(LEVEL_FEATURES, 'double')}, {schema_ddl(FLAGS, 'int')}, "
    f"{schema_ddl(CALENDAR_FEATURES, 'int')}, future_level double"
)

DATASET_SCHEMA = (
    f"{READINGS_SCHEMA}, {schema_ddl(LEVEL_FEATURES, 'double')}, {schema_ddl(CALENDAR_FEATURES, 'int')}, "
    "future_level double, target int, split string"
)

PREDICTION_SCHEMA = (
    "location_id bigint, time_stamp timestamp, risk_score double, risk_level string, "
    "predicted_hazard_ts timestamp, meta_json string"
)

SENSOR_SCHEMAS = {
    "sensor_reading": "sensor_id bigint, time_stamp timestamp, raw_value double",
    "sensor": "sensor_id bigint, sensor_type_id bigint, node_id bigint",
    "sensor_type": "sensor_type_id bigint, type_name string",
    "sensor_node": "node_id bigint, location_id bigint",
}
