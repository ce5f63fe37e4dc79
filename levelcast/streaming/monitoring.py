"""Streaming jobs that monitor drift, prediction outcomes and sensor uptime."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.functions.sql import double, floor_div
from levelcast.functions.time import (
    MINUTES_PER_HOUR,
    bin_index,
    bin_start,
    plus_minutes,
)
from levelcast.operators.drift import level_values, verdict
from levelcast.operators.outcomes import with_observed_levels, to_reading_sums
from levelcast.operators.predictions import with_provenance
from levelcast.operators.sensors import Fleet
from levelcast.operators.sketches import (
    SUMMARY_SCHEMA,
    sketch_quantile_sql,
    merge_summaries,
    sketch_agg_exprs,
)
from levelcast.operators.spans import sessionise_readings
from levelcast.settings import STEP_MINUTES, DriftSettings
from levelcast.sources.history import distinct_values
from levelcast.sources.scratch import materialize
from levelcast.streaming.job import MergingJob, get_batch_tag


class HourlyDrift(MergingJob):
    """Compares the median of the lookback window ending at each full hour with the training median.

    Each reading is added to one hourly quantile sketch. Sliding windows are built by merging those
    sketches, which avoids duplicating every reading across its 24 overlapping windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fleet: Fleet,
        training_median: float | None,
        settings: DriftSettings,
    ):
        super().__init__(spark, folder)
        self.fleet = fleet
        self.training_median = training_median
        self.settings = settings
        self.hours = self._table("hours", f"hour bigint, {SUMMARY_SCHEMA}", ["hour"])
        self.windows = self._table(
            "windows",
            "window_end timestamp, count bigint, min double, max double, mean double, live_median double, "
            "training_median double, median_ratio double, drifted boolean",
            ["window_end"],
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = get_batch_tag(batch_id)
        levels_df = level_values(batch_df, self.fleet, self.settings.type_pattern)
        hour_expr = F.expr(f"{bin_index('time_stamp', MINUTES_PER_HOUR)} AS hour")
        incoming_df = levels_df.groupBy(hour_expr).agg(*sketch_agg_exprs("raw_value"))
        existing_df = self.hours.read().join(incoming_df, "hour", "left_semi")
        self.hours.upsert(
            merge_summaries(existing_df.unionByName(incoming_df), ["hour"]), tag
        )

        end_hours_expr = f"explode(sequence(hour + 1, hour + {self.settings.lookback_hours})) AS end_hour"
        affected_windows_df = self.hours.read_commit(tag).selectExpr(end_hours_expr)
        sketches_df = (
            self.hours.read()
            .selectExpr("*", end_hours_expr)
            .join(affected_windows_df, "end_hour", "left_semi")
        )
        windows_df = merge_summaries(sketches_df, ["end_hour"]).selectExpr(
            "*",
            f"{bin_start('end_hour', MINUTES_PER_HOUR)} AS window_end",
            "total / count AS mean",
            f"{sketch_quantile_sql(0.5)} AS live_median",
            f"{double(self.training_median)} AS training_median",
        )
        self.windows.upsert(
            windows_df.selectExpr(
                "*", *verdict("live_median", "training_median", self.settings)
            ),
            tag,
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class PredictionOutcomes(MergingJob):
    """Joins each prediction to the level observed at its predicted time, regardless of arrival order.

    Both streams are archived in one table, with duplicates aggregated. A batch reads only the archive
    partitions around its own rows and updates only the predictions that those rows can affect.
    """

    _KEYS = ("station_id", "time_stamp", "predicted_hazard_ts")
    _PERIOD_BINS = 6 * MINUTES_PER_HOUR // STEP_MINUTES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        common_ddl = "predicted_hazard_ts timestamp, risk_score double, readings bigint"
        archive_schema = (
            f"station_id string, bin bigint, time timestamp, {common_ddl}, total double"
        )
        self.seen = self._history(
            "seen", archive_schema, floor_div("bin", self._PERIOD_BINS)
        )
        outcome_schema = f"station_id string, time_stamp timestamp, {common_ddl}, observed_level double"
        partition_expr = bin_index(
            "predicted_hazard_ts", self._PERIOD_BINS * STEP_MINUTES
        )
        self.outcomes = self._history(
            "outcomes", outcome_schema, partition_expr, self._KEYS
        )

    def prepare(self, predictions_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        station_predictions_df = with_provenance(predictions_df, "station_id").filter(
            "station_id IS NOT NULL"
        )
        projected_df = station_predictions_df.selectExpr(
            "station_id", "time_stamp AS time", "predicted_hazard_ts", "risk_score"
        )
        combined_df = projected_df.unionByName(
            to_reading_sums(readings_df), allowMissingColumns=True
        )
        return combined_df.withColumn(
            "bin",
            F.expr(bin_index("coalesce(predicted_hazard_ts, time)", STEP_MINUTES)),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        max_risk_expr = F.expr("max(risk_score) AS risk_score")
        sum_exprs = (F.expr("sum(readings) AS readings"), F.expr("sum(total) AS total"))
        aggregated_df = batch_df.groupBy(
            "station_id", "bin", "time", "predicted_hazard_ts"
        ).agg(max_risk_expr, *sum_exprs)
        incoming_df = self.seen.write(aggregated_df, batch_id)

        # An outcome window can overlap the next bin, so it needs that bin's readings and is affected by new rows there.
        adjacent_partitions = ", ".join(
            floor_div(f"bin + {offset}", self._PERIOD_BINS) for offset in (-1, 1)
        )
        join_keys = ["station_id", "bin"]
        archive_df = self.seen.read(
            distinct_values(incoming_df, f"explode(array({adjacent_partitions}))")
        )
        prediction_bins_df = archive_df.filter(
            "predicted_hazard_ts IS NOT NULL"
        ).withColumn("bin", F.expr("explode(array(bin, bin + 1))"))
        affected_df = prediction_bins_df.join(
            incoming_df.select(join_keys).distinct(), join_keys
        )
        predictions_df = materialize(
            affected_df.withColumnRenamed("time", "time_stamp")
            .groupBy(*self._KEYS)
            .agg(max_risk_expr)
        )
        first_bin = bin_index("predicted_hazard_ts", STEP_MINUTES)
        required_bins_df = predictions_df.selectExpr(
            "station_id", f"explode(array({first_bin}, {first_bin} + 1)) AS bin"
        ).distinct()
        readings_df = archive_df.filter("predicted_hazard_ts IS NULL").join(
            required_bins_df, join_keys
        )
        outcomes_df = with_observed_levels(
            predictions_df,
            readings_df.select("station_id", "time", "readings", "total"),
        )
        self.outcomes.write(outcomes_df.filter("readings IS NOT NULL"), batch_id)

    def result(self) -> DataFrame:
        return self.outcomes.read()


class SensorUptime(MergingJob):
    """Sessionises each sensor's readings, splitting on gaps over ``gap_minutes``. A late row can merge two sessions."""

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        schema = "sensor_id bigint, start_time timestamp, end_time timestamp, readings bigint, valid_readings bigint"
        self.spells = self._table("spells", schema, ["sensor_id", "start_time"])

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        time_bounds_df = batch_df.groupBy("sensor_id").agg(
            F.expr(f"{plus_minutes('min(time_stamp)', -self.gap_minutes)} AS earliest"),
            F.expr(f"{plus_minutes('max(time_stamp)', self.gap_minutes)} AS latest"),
        )
        overlapping_df = (
            self.spells.read()
            .join(time_bounds_df, "sensor_id")
            .filter("end_time >= earliest AND start_time <= latest")
        )
        existing_df = overlapping_df.select(self.spells.columns)
        # Delete the sessions that the batch can affect and replace them with the recomputed ones.
        tombstones_df = existing_df.withColumn("withdrawn", F.lit(True))
        changes_df = tombstones_df.unionByName(
            sessionise_readings(batch_df, self.gap_minutes, existing_df),
            allowMissingColumns=True,
        )
        self.spells.upsert(
            changes_df, get_batch_tag(batch_id), remove_where="withdrawn"
        )

    def result(self) -> DataFrame:
        return self.spells.read()
