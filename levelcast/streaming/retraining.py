"""Concurrent scoring and retraining streams that share only a model folder."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.columns import SENSOR_SCHEMAS
from levelcast.functions.time import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    bin_index,
    epoch_micros,
)
from levelcast.models.training import OneClassError, Trainer
from levelcast.operators.sensors import Fleet, filter_since
from levelcast.plans.training import LIVE_TRAINING_HOURS, build_live_dataset
from levelcast.settings import LiveSettings, LogisticSettings
from levelcast.sources.model_store import ModelStore
from levelcast.streaming.job import MergingJob, get_batch_tag
from levelcast.streaming.risk import LIVE_RISK_SCHEMA, LiveRisk

log = logging.getLogger(__name__)

# Key in ``fit_settings`` for the ID of the last batch that a model was trained on.
LAST_BATCH = "last_batch"


class Retraining(MergingJob):
    """Archives the reading stream by day and, after each batch, saves a logistic model trained on recent data.

    Use a long trigger interval, such as one hour. If the training data contains only one class,
    the served model is left unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fleet: Fleet,
        model_store: ModelStore,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
        lookback_hours: int = LIVE_TRAINING_HOURS,
    ):
        super().__init__(spark, folder)
        self.fleet = fleet
        self.models = model_store
        self.clock = clock
        self.lookback_hours = lookback_hours
        self.archive = self._history(
            "archive",
            SENSOR_SCHEMAS["sensor_reading"],
            bin_index("time_stamp", MINUTES_PER_DAY),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        live_settings = LiveSettings(self.clock(), self.lookback_hours)
        self.archive.write(
            filter_since(batch_df, live_settings.lookback_start), batch_id
        )
        first_day = epoch_micros(live_settings.lookback_start) // (
            MINUTES_PER_DAY * MICROS_PER_MINUTE
        )
        readings_df = self.archive.read(
            [day for day in self.archive.periods() if day >= first_day]
        )
        try:
            [bundle] = Trainer.of(
                build_live_dataset(readings_df, self.fleet, live_settings)
            ).fit([LogisticSettings()])
        except OneClassError as error:
            log.warning("Keeping the served model: %s", error)
        else:
            self.models.save(
                replace(
                    bundle, fit_settings={**bundle.fit_settings, LAST_BATCH: batch_id}
                )
            )

    def result(self) -> DataFrame:
        return self.archive.read()


class HotSwapLiveRisk(LiveRisk):
    """A ``LiveRisk`` job that loads each newly saved model on its next batch, without a restart.

    A model from ``Retraining`` scores only batches after the last one it was trained on, even if it
    is saved earlier. The result is a log of all scores, each with its batch and model version.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fleet: Fleet,
        model_store: ModelStore,
        settings: LiveSettings,
    ):
        self.models = model_store
        self.version = model_store.latest()
        super().__init__(spark, folder, fleet, model_store.load(self.version), settings)
        scores_schema = (
            f"tag string, model_version int, main_signal string, {LIVE_RISK_SCHEMA}"
        )
        self.scores = self._history(
            "scores", scores_schema, bin_index("time", MINUTES_PER_DAY)
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self.models.latest()
        while True:
            if version != self.version:
                self.version, self.bundle = version, self.models.load(version)
                log.info(
                    "Loaded model version %d at batch %d", version.number, batch_id
                )
            if (
                self.bundle.fit_settings.get(LAST_BATCH, -1) < batch_id
                or version.number == 1
            ):
                return super().merge(batch_df, batch_id)
            version = self.models.latest(before=version)

    def publish(self, scored_df: DataFrame, batch_id: int) -> None:
        # Write the score log first, so the risk table still matches it if the batch is replayed with a newer model.
        if not self.risk.has_commit(get_batch_tag(batch_id)):
            signal = self.bundle.metadata.main_signal
            provenance = {
                "tag": get_batch_tag(batch_id),
                "model_version": self.version.number,
                "main_signal": signal,
            }
            enriched_df = scored_df.withColumns(
                {name: F.lit(value) for name, value in provenance.items()}
            )
            super().publish(self.scores.write(enriched_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return (
            self.scores.read()
            .filter("risk_score IS NOT NULL")
            .withColumnRenamed("tag", "batch")
        )
