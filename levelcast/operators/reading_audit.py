"""Validate live readings to detect bad data that scoring silently drops or accepts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.columns import SENSOR_SCHEMAS
from levelcast.functions.sql import finite_or_null
from levelcast.functions.time import instant
from levelcast.sources.scratch import materialize

CLEAN = "clean"

QUARANTINE_SCHEMA = f"{SENSOR_SCHEMAS['sensor_reading']}, verdict string"

# A reset clock restarts from the Unix epoch (1970).
_CLOCK_RESET_CUTOFF = datetime(1971, 1, 1, tzinfo=UTC)

# Batch size for exploding duplicate counts back into rows, which bounds the size of each array.
_RUN = 10_000


def validate_readings(
    readings: DataFrame, sensors: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per distinct reading and ``verdict``, with the row count in ``copies``.

    The first matching rule applies: unknown_sensor, no_time, reset_clock, future_time, no_value,
    repeat (all duplicates but one), conflict (another finite value exists for the same sensor and
    timestamp), otherwise clean.
    """
    reading_keys = ["sensor_id", "time_stamp"]
    deduplicated = materialize(
        readings.groupBy(*reading_keys, "raw_value").agg(F.expr("count(*) AS copies"))
    )
    conflict_flags = deduplicated.groupBy(reading_keys).agg(
        F.expr(f"count({finite_or_null('raw_value')}) > 1 AS disputed")
    )
    flagged = deduplicated.join(
        conflict_flags.filter("disputed"), reading_keys, "left"
    ).join(sensors.selectExpr("sensor_id", "true AS registered"), "sensor_id", "left")
    fault_conditions = {
        "unknown_sensor": "registered IS NULL",
        "no_time": "time_stamp IS NULL",
        "reset_clock": f"time_stamp < {instant(_CLOCK_RESET_CUTOFF)}",
        "future_time": f"time_stamp > {instant(as_of)}",
        "no_value": f"{finite_or_null('raw_value')} IS NULL",
    }
    fault_expr = (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'"
            for name, condition in fault_conditions.items()
        )
        + " END"
    )
    return (
        flagged.withColumn("fault", F.expr(fault_expr))
        .withColumn("repeats", F.expr("if(fault IS NULL, copies - 1, 0)"))
        .selectExpr(
            *reading_keys,
            "raw_value",
            f"stack(2, nvl(fault, if(disputed, 'conflict', '{CLEAN}')), copies - repeats, 'repeat', repeats) "
            "AS (verdict, copies)",
        )
        .filter("copies > 0")
    )


def get_invalid_readings(validated: DataFrame) -> DataFrame:
    """Return one ``QUARANTINE_SCHEMA`` row for every reading that failed validation."""
    batches = validated.filter(f"verdict != '{CLEAN}'").selectExpr(
        "*", f"explode(sequence(1, copies, {_RUN})) AS first"
    )
    exploded = batches.selectExpr(
        "*", f"explode(sequence(first, least(first + {_RUN - 1}, copies)))"
    )
    return exploded.select("sensor_id", "time_stamp", "raw_value", "verdict")


def count_verdicts(validated: DataFrame) -> DataFrame:
    """Return the reading count and time range per sensor and verdict."""
    aggregates = (
        "sum(copies) AS readings",
        "min(time_stamp) AS first_time",
        "max(time_stamp) AS last_time",
    )
    return validated.groupBy("sensor_id", "verdict").agg(*map(F.expr, aggregates))
