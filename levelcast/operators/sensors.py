"""Select live level sensors, look up their locations and process their recent readings."""

import re
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.columns import FLAGS
from levelcast.functions.sql import finite_or_null, floor_div, over, text
from levelcast.functions.time import (
    MICROS_PER_MINUTE,
    MINUTES_PER_HOUR,
    bin_index,
    epoch_micros,
    instant,
)
from levelcast.operators.features import (
    HISTORY_BINS,
    filter_complete_features,
    latest_features,
)
from levelcast.operators.predictions import get_recently_scored_locations
from levelcast.operators.resample import bin_readings
from levelcast.operators.skew import lookup_join
from levelcast.session import get_shuffle_partitions
from levelcast.settings import LEVEL_SENSOR_PATTERN, STEP_MINUTES, LiveSettings

# Key columns of a live series: the sensor ID as a string, and its nullable location ID.
LIVE_KEYS = ("station_id", "location_id")


@dataclass(frozen=True)
class Fleet:
    """The ``sensor``, ``sensor_type`` and ``sensor_node`` tables."""

    sensors: DataFrame
    types: DataFrame
    nodes: DataFrame

    @cached_property
    def size(self) -> int:
        return self.sensors.count()

    def level_sensors(self, pattern: str = LEVEL_SENSOR_PATTERN) -> DataFrame:
        """Return sensors whose type name contains ``pattern``, with or without a node."""
        return self.sensors.join(
            self.types.filter(type_match_sql(pattern)), "sensor_type_id", "left_semi"
        )

    def placed_sensors(self, pattern: str = LEVEL_SENSOR_PATTERN) -> DataFrame:
        """Return level sensors that have a node, with the node's ``location_id``."""
        return (
            self.level_sensors(pattern)
            .join(self.nodes, "node_id")
            .select("sensor_id", "location_id")
        )

    def attach(self, df: DataFrame, sensors: DataFrame) -> DataFrame:
        """Inner join ``df`` to ``sensors``, a subset of the registered sensors, on ``sensor_id``."""
        return lookup_join(df, sensors, ["sensor_id"], self.size)


@dataclass(frozen=True)
class Schedule:
    """A fixed-interval run schedule from ``first`` to ``last``, inclusive."""

    first: datetime
    last: datetime
    every_minutes: int

    @property
    def clocks(self) -> list[datetime]:
        interval = timedelta(minutes=self.every_minutes)
        return [
            self.first + run * interval
            for run in range((self.last - self.first) // interval + 1)
        ]

    def lookback_start(self, settings: LiveSettings) -> datetime:
        """Return the start of the first run's lookback window."""
        return self.first - timedelta(hours=settings.lookback_hours)

    def tasks(self, tables: Fleet, settings: LiveSettings, step_minutes: int) -> int:
        """Return the partition count needed for all sensors' bins and their per-run copies."""
        num_bins = (self.last - self.lookback_start(settings)) // timedelta(
            minutes=step_minutes
        ) + 1
        return get_shuffle_partitions(
            tables.sensors.sparkSession,
            tables.size * (num_bins + len(self.clocks) * HISTORY_BINS),
        )


def type_match_sql(pattern: str) -> str:
    """Build a SQL predicate for a case-insensitive substring match on ``type_name``."""
    return f"(type_name RLIKE {text('(?iu)' + re.escape(pattern))}) IS TRUE"


def filter_since(readings: DataFrame, start: datetime) -> DataFrame:
    """Keep readings at or after ``start``. There is no upper bound because sensor clocks may run ahead."""
    return readings.filter(f"time_stamp >= {instant(start)}")


def to_station_readings(
    readings: DataFrame, tables: Fleet, pattern: str = LEVEL_SENSOR_PATTERN
) -> DataFrame:
    """Convert readings from level sensors with a node to the station schema, uncalibrated and with no flags set."""
    return tables.attach(
        readings.filter("time_stamp IS NOT NULL"), tables.placed_sensors(pattern)
    ).selectExpr(
        "string(sensor_id) AS station_id",
        "sensor_id",
        "location_id",
        "time_stamp AS time",
        f"{finite_or_null('raw_value')} AS level_signal",
        *(f"0 AS {flag}" for flag in FLAGS),
    )


def get_live_readings(
    readings: DataFrame, tables: Fleet, settings: LiveSettings
) -> DataFrame:
    """Apply ``to_station_readings`` to the readings in a live run's lookback window."""
    return to_station_readings(
        filter_since(readings, settings.lookback_start), tables, settings.type_pattern
    )


def bin_live_readings(
    station_readings: DataFrame, step_minutes: int = STEP_MINUTES
) -> DataFrame:
    return bin_readings(
        station_readings,
        ["level_signal"],
        (),
        step_minutes,
        LIVE_KEYS,
        ["count(*) AS readings"],
    )


def live_features(bins: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Compute features for each sensor's latest bin, omitting sensors with insufficient history."""
    return filter_complete_features(
        latest_features(bins, "level_signal", LIVE_KEYS, step_minutes)
    )


def build_scheduled_features(
    readings: DataFrame,
    tables: Fleet,
    schedule: Schedule,
    settings: LiveSettings,
    step_minutes: int = STEP_MINUTES,
) -> DataFrame:
    """Compute point-in-time ``live_features`` for each scheduled ``run_time``, without look-ahead.

    All runs are computed in a single pass. Readings are pre-aggregated by bin and by the range of runs
    whose lookback includes them, so the schedule bounds the row count per sensor. The partial sums are
    replicated to the runs that need them only after the last shuffle. More sensors or a longer schedule
    increase the partition count, not the partition size.
    """
    interval_micros = schedule.every_minutes * MICROS_PER_MINUTE
    lookback_micros = settings.lookback_hours * MINUTES_PER_HOUR * MICROS_PER_MINUTE
    start_micros = epoch_micros(schedule.first)
    elapsed = f"unix_micros(time) - {start_micros}L"
    in_range = filter_since(readings, schedule.lookback_start(settings)).filter(
        f"time_stamp <= {instant(schedule.last)}"
    )
    num_partitions = schedule.tasks(tables, settings, step_minutes)
    station_readings = to_station_readings(in_range, tables, settings.type_pattern)
    partitioned = station_readings.withColumn(
        "bin", F.expr(bin_index("time", step_minutes))
    ).repartition(num_partitions, "station_id", "bin")
    grouped = partitioned.groupBy(
        *LIVE_KEYS,
        "bin",
        F.expr(
            f"greatest({floor_div(f'{elapsed} - 1', interval_micros)} + 1, 0) AS first_run"
        ),
        F.expr(
            f"least({floor_div(f'{elapsed} + {lookback_micros}L', interval_micros)}, {len(schedule.clocks) - 1}) AS last_run"
        ),
    )
    partial_sums = grouped.agg(
        F.expr("sum(level_signal) AS total"), F.expr("count(level_signal) AS valid")
    )
    active_sums = _expire_superseded_bins(
        partial_sums.repartition(num_partitions, "station_id")
    ).filter("first_run <= last_run")
    per_run = active_sums.selectExpr(
        "*", "explode(sequence(first_run, last_run)) AS run"
    )
    run_time = F.expr(
        f"timestamp_micros({start_micros}L + run * {interval_micros}L) AS run_time"
    )
    mean = F.expr("try_divide(sum(total), sum(valid)) AS level_signal")
    bins = per_run.groupBy(run_time, *LIVE_KEYS, "bin").agg(mean)
    return filter_complete_features(
        latest_features(bins, "level_signal", ["run_time", *LIVE_KEYS], step_minutes)
    )


def classify_sensor_outcomes(
    readings: DataFrame,
    tables: Fleet,
    predictions: DataFrame,
    settings: LiveSettings,
    step_minutes: int = STEP_MINUTES,
) -> DataFrame:
    """Label each registered sensor with its live run outcome: ``inserted``, or the reason no prediction is stored."""
    activity = (
        filter_since(readings, settings.lookback_start)
        .groupBy("sensor_id")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr(f"count({finite_or_null('raw_value')}) AS valid"),
            F.expr("min(time_stamp) AS first_time"),
            F.expr("max(time_stamp) AS last_time"),
        )
    )
    sensors = (
        tables.sensors.join(tables.types, "sensor_type_id", "left")
        .join(tables.nodes.withColumn("has_node", F.lit(True)), "node_id", "left")
        .join(
            get_recently_scored_locations(predictions, settings).withColumn(
                "is_recent", F.lit(True)
            ),
            "location_id",
            "left",
        )
        .join(activity, "sensor_id", "left")
    )
    bin_span = f"{bin_index('last_time', step_minutes)} - {bin_index('first_time', step_minutes)} + 1"
    skip_conditions = {
        "other_type": f"NOT ({type_match_sql(settings.type_pattern)})",
        "no_node": "has_node IS NULL",
        "no_readings": "readings IS NULL",
        "short_history": f"{bin_span} < {HISTORY_BINS}",
        "no_values": "valid = 0",
        "no_location": "location_id IS NULL",
        "suppressed": "is_recent",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in skip_conditions.items()
    )
    return sensors.selectExpr(
        "sensor_id",
        "location_id",
        "coalesce(readings, 0) AS readings",
        "last_time",
        f"CASE {when_clauses} ELSE 'inserted' END AS outcome",
    )


def summarise_run(outcomes: DataFrame) -> DataFrame:
    """Aggregate the output of ``classify_sensor_outcomes`` into a single-row summary of a live run."""
    fetched = outcomes.filter("outcome NOT IN ('other_type', 'no_node', 'no_readings')")
    return fetched.selectExpr(
        "coalesce(sum(readings), 0) AS fetched_rows",
        "count(*) AS fetched_stations",
        "count_if(outcome IN ('no_location', 'suppressed', 'inserted')) AS built_stations",
        "count_if(outcome IN ('short_history', 'no_values')) AS skipped_stations",
        "count_if(outcome = 'no_location') AS unlocated",
        "count_if(outcome = 'suppressed') AS suppressed",
        "count_if(outcome = 'inserted') AS inserted",
    )


def _expire_superseded_bins(partial_sums: DataFrame) -> DataFrame:
    """Cap each bin's ``last_run`` once enough newer bins are available for ``latest_features`` to ignore it."""
    partition_keys = ["station_id", "has_value"]
    ranked = partial_sums.withColumn("has_value", F.expr("valid > 0")).selectExpr(
        "*", f"dense_rank() {over(partition_keys, 'bin')} AS n"
    )
    successor_window = over(
        partition_keys,
        "n",
        f"RANGE BETWEEN {HISTORY_BINS} FOLLOWING AND {HISTORY_BINS} FOLLOWING",
    )
    return ranked.withColumn(
        "last_run", F.expr(f"least(last_run, min(first_run) {successor_window} - 1)")
    )
