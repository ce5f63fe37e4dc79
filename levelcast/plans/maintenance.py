"""Table maintenance jobs. Each makes a single commit, so it is safe to interrupt and rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.columns import (
    FEATURES_SCHEMA,
    FLAGS,
    MEASURES,
    PREDICTION_SCHEMA,
    READINGS_SCHEMA,
)
from levelcast.functions.sql import UP_TO_CURRENT_ROW, finite_or_null, over
from levelcast.functions.time import MINUTES_PER_DAY, bin_index
from levelcast.operators.features import build_features_from_bins
from levelcast.operators.predictions import (
    count_band_transitions,
    get_latest_location_risk,
    reassign_risk_levels,
    deduplicate_predictions,
)
from levelcast.operators.resample import BlockSpec, bin_readings
from levelcast.operators.skew import lookup_join
from levelcast.settings import DatasetSettings, RiskBands
from levelcast.sources.scratch import materialize
from levelcast.sources.table import Table

_STATION_TIME_KEYS = ("station_id", "time")

# A late reading affects bins up to the next day with a value, and the day after that through lag features.
# Rebuilding that second day requires its overlap with a third, and a value from a fourth for interpolation.
_REACH_DAYS = 4

_LOCATION_RISK_SCHEMA = (
    "location_id bigint, time_stamp timestamp, risk_score double, risk_level string, "
    "previous_level string, action string"
)


def prediction_table(spark: SparkSession, path: str) -> Table:
    """Return the prediction table, with one commit per run until ``compact_predictions`` runs or 1,000 accumulate."""
    return Table(spark, path, PREDICTION_SCHEMA, compact_after=1000)


def readings_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, f"{READINGS_SCHEMA}, origin string", _STATION_TIME_KEYS)


def feature_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark, path, f"{FEATURES_SCHEMA}, late_readings bigint", _STATION_TIME_KEYS
    )


def location_risk_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, _LOCATION_RISK_SCHEMA, ["location_id"])


def store_readings(table: Table, readings: DataFrame) -> None:
    """Initialize a ``readings_table`` with the readings that have a non-null time."""
    measures = {measure: F.expr(finite_or_null(measure)) for measure in MEASURES}
    table.overwrite(
        readings.filter("time IS NOT NULL").withColumns(
            {**measures, "origin": F.lit("stored")}
        )
    )


def upsert_readings(table: Table, new_readings: DataFrame) -> None:
    """Upsert readings by station and time, replacing all stored rows with a matching key."""
    table.upsert(new_readings.withColumn("origin", F.lit("delivered")))


def store_features(
    table: Table, readings: DataFrame, settings: DatasetSettings = DatasetSettings()
) -> None:
    """Initialize a ``feature_table`` from the existing readings."""
    table.overwrite(
        _build_features(
            readings.withColumn("late", F.lit(False)), settings, BlockSpec()
        )
    )


def refresh_features(
    table: Table, readings: DataFrame, settings: DatasetSettings = DatasetSettings()
) -> None:
    """Incrementally refresh a ``feature_table``, given all readings with the new ones flagged ``late``.

    Only the station-days that a late reading can affect, through interpolation, lags or future
    levels, are rewritten, and only the readings of the surrounding days are binned and sorted.
    """
    dated_readings = readings.filter("time IS NOT NULL").withColumn(
        "day", F.expr(bin_index("time", MINUTES_PER_DAY))
    )
    affected_readings = lookup_join(
        dated_readings,
        materialize(_find_affected_days(dated_readings, settings)),
        ["station_id", "day"],
    )
    daily_blocks = BlockSpec(
        MINUTES_PER_DAY // settings.step_minutes, changes="late_readings"
    )
    table.upsert(_build_features(affected_readings, settings, daily_blocks))


def compact_predictions(table: Table) -> DataFrame:
    """Remove duplicates written by repeated runs. Returns the remaining rows with their copy counts."""
    deduplicated_df = materialize(deduplicate_predictions(table.read()))
    table.overwrite(deduplicated_df)
    return deduplicated_df.drop("meta_json")


def reband_predictions(table: Table, bands: RiskBands = RiskBands()) -> DataFrame:
    """Recompute stored risk levels using ``bands``. Returns the row count for each band transition."""
    stored_df = table.read()
    table.overwrite(reassign_risk_levels(stored_df, bands))
    return materialize(count_band_transitions(stored_df, bands))


def store_location_risk(
    table: Table, predictions: DataFrame, bands: RiskBands = RiskBands()
) -> None:
    """Initialize a ``location_risk_table`` from each location's latest stored prediction."""
    table.overwrite(
        get_latest_location_risk(predictions, bands).selectExpr(
            "*", "risk_level AS previous_level", "'kept' AS action"
        )
    )


def upsert_location_risk(
    table: Table, predictions: DataFrame, bands: RiskBands = RiskBands()
) -> None:
    """Upsert a run's latest risk per location, skipping locations that already have a newer record."""
    current_df = table.read().selectExpr(
        "location_id", "time_stamp AS stored_time", "risk_level AS previous_level"
    )
    incoming_df = get_latest_location_risk(predictions, bands).join(
        current_df, "location_id", "left"
    )
    action_expr = "if(stored_time IS NULL, 'inserted', 'updated') AS action"
    table.upsert(
        incoming_df.filter(
            "stored_time IS NULL OR time_stamp >= stored_time"
        ).selectExpr("*", action_expr)
    )


def _find_affected_days(
    dated_readings: DataFrame, settings: DatasetSettings
) -> DataFrame:
    """Return the station-days within ``_REACH_DAYS`` of a late reading, counting only days with a value."""
    days_df = dated_readings.groupBy("station_id", "day").agg(
        F.expr("bool_or(late) AS late"),
        F.expr(f"int(count({finite_or_null(settings.signal)}) > 0) AS observed"),
    )
    indexed_df = days_df.selectExpr(
        "*", f"sum(observed) {over(['station_id'], 'day', UP_TO_CURRENT_ROW)} AS place"
    )
    range_window = over(
        ["station_id"],
        "place",
        f"RANGE BETWEEN {_REACH_DAYS} PRECEDING AND {_REACH_DAYS} FOLLOWING",
    )
    return (
        indexed_df.selectExpr(
            "station_id", "day", f"bool_or(late) {range_window} AS near"
        )
        .filter("near")
        .drop("near")
    )


def _build_features(
    readings: DataFrame, settings: DatasetSettings, blocks: BlockSpec
) -> DataFrame:
    signal_columns = [settings.signal]
    count_exprs = ["count_if(late) AS late_readings"]
    bins = bin_readings(
        readings, signal_columns, FLAGS, settings.step_minutes, counts=count_exprs
    )
    return build_features_from_bins(bins, signal_columns, settings, blocks=blocks)
