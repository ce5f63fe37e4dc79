"""Streaming jobs that maintain the latest risk score for each sensor or station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.columns import FLAGS, schema_ddl
from levelcast.functions.time import MINUTES_PER_HOUR, bin_index, plus_minutes
from levelcast.models.bundle import ModelBundle
from levelcast.operators.features import (
    IS_COMPLETE,
    latest_features,
    latest_readings,
    tail_features,
    select_scoring_readings,
)
from levelcast.operators.predictions import predict
from levelcast.operators.resample import STATION_KEYS, bin_readings
from levelcast.operators.sensors import Fleet, to_station_readings
from levelcast.operators.skew import lookup_join
from levelcast.settings import LiveSettings, RiskBands
from levelcast.sources.history import distinct_values
from levelcast.streaming.job import MergingJob, get_batch_tag

_RISK = "time timestamp, risk_score double, risk_level string"

LIVE_RISK_SCHEMA = f"station_id string, location_id bigint, last_reading timestamp, {_RISK}, predicted_hazard_ts timestamp"


class LiveRisk(MergingJob):
    """Scores each sensor's latest bin using the lookback window that ends at that sensor's last reading.

    Readings in the window are appended to hourly partitions, and a batch reads only the hours and sensors
    it needs. A sensor's score is deleted if its window no longer has enough history, e.g. after an outage.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fleet: Fleet,
        bundle: ModelBundle,
        settings: LiveSettings,
    ):
        super().__init__(spark, folder)
        self.fleet = fleet
        self.bundle = bundle
        self.settings = settings
        reading_schema = "station_id string, time timestamp, level_signal double"
        self.lookbacks = self._history(
            "lookbacks", reading_schema, bin_index("time", MINUTES_PER_HOUR)
        )
        self.sensors = self._table(
            "sensors",
            "station_id string, location_id bigint, last_reading timestamp",
            STATION_KEYS,
        )
        self.risk = self._table("risk", LIVE_RISK_SCHEMA, STATION_KEYS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["station_id", "location_id", "last_reading"]
        step_minutes = self.bundle.metadata.step_minutes
        bins_df = bin_readings(
            self._advance(batch_df, batch_id), ["level_signal"], (), step_minutes, keys
        )
        features_df = latest_features(
            bins_df, "level_signal", keys, step_minutes
        ).withColumn("complete", F.expr(IS_COMPLETE))
        scored_df = predict(
            features_df, self.bundle, [*keys, "complete"], self.settings.bands
        )
        self.publish(
            scored_df.withColumn(
                "risk_score", F.expr("if(complete, risk_score, NULL)")
            ),
            batch_id,
        )

    def publish(self, scored_df: DataFrame, batch_id: int) -> None:
        """Upsert the risk scores of the updated sensors. A null score deletes the existing row."""
        self.risk.upsert(
            scored_df, get_batch_tag(batch_id), remove_where="risk_score IS NULL"
        )

    def result(self) -> DataFrame:
        return self.risk.read()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the state tables with ``batch_df`` and return the lookback readings of its sensors."""
        incoming_df = to_station_readings(
            batch_df, self.fleet, self.settings.type_pattern
        )
        latest_df = incoming_df.groupBy("station_id", "location_id").agg(
            F.expr("max(time) AS newest")
        )
        sensor_state_df = latest_df.join(
            self.sensors.read().drop("location_id"), "station_id", "left"
        )
        self.sensors.upsert(
            sensor_state_df.withColumn(
                "last_reading", F.greatest("last_reading", "newest")
            ),
            get_batch_tag(batch_id),
        )
        updated_sensors_df = self.sensors.read_commit(get_batch_tag(batch_id))
        lookback_start = plus_minutes(
            "last_reading", -self.settings.lookback_hours * MINUTES_PER_HOUR
        )

        def filter_to_lookback(readings_df: DataFrame) -> DataFrame:
            return lookup_join(
                readings_df, updated_sensors_df, STATION_KEYS, self.fleet.size
            ).filter(f"time >= {lookback_start}")

        self.lookbacks.write(
            filter_to_lookback(incoming_df.select(self.lookbacks.columns)), batch_id
        )
        hours_expr = f"explode(sequence({bin_index(lookback_start, MINUTES_PER_HOUR)}, {bin_index('last_reading', MINUTES_PER_HOUR)}))"
        return filter_to_lookback(
            self.lookbacks.read(distinct_values(updated_sensors_df, hours_expr))
        )


class TailRisk(MergingJob):
    """Streaming version of file scoring: maintains each station's six latest readings and the resulting risk score."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bundle: ModelBundle,
        bands: RiskBands = RiskBands(),
    ):
        super().__init__(spark, folder)
        self.bundle = bundle
        self.bands = bands
        reading_schema = f"station_id string, reading_id bigint, time timestamp, level_signal double, {schema_ddl(FLAGS, 'int')}"
        self.tails = self._table(
            "tails", f"{reading_schema}, recency int, readings bigint", STATION_KEYS
        )
        self.risk = self._table(
            "risk",
            f"station_id string, readings bigint, oldest_time timestamp, {_RISK}",
            STATION_KEYS,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_scoring_readings(stream_df, self.bundle.metadata.main_signal)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = get_batch_tag(batch_id)
        batch_counts_df = batch_df.groupBy(*STATION_KEYS).agg(
            F.expr("count(*) AS arrived")
        )
        existing_df = self.tails.read()
        joined_df = existing_df.filter("recency = 1").join(
            batch_counts_df, "station_id", "right"
        )
        counts_df = joined_df.selectExpr(
            "station_id", "nvl(readings, 0) + arrived AS readings"
        )
        self.tails.upsert(
            latest_readings(existing_df.select(batch_df.columns).union(batch_df)).join(
                counts_df, "station_id"
            ),
            tag,
        )
        features_df = tail_features(self.tails.read_commit(tag), ["readings"])
        self.risk.upsert(
            predict(
                features_df,
                self.bundle,
                ["station_id", "readings", "oldest_time"],
                self.bands,
            ),
            tag,
        )

    def result(self) -> DataFrame:
        return self.risk.read()
