"""Live scoring job: score each sensor's latest bin and store the deduplicated predictions."""

import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.functions.time import epoch_micros, instant
from levelcast.models.bundle import ModelBundle
from levelcast.operators.outcomes import backtest
from levelcast.operators.predictions import (
    to_prediction_schema,
    build_candidate_predictions,
    predict,
    suppress_duplicates,
)
from levelcast.operators.sensors import (
    Fleet,
    Schedule,
    bin_live_readings,
    live_features,
    get_live_readings,
    build_scheduled_features,
)
from levelcast.plans.outputs import LIVE_PREVIEW, PREDICTION_LOG
from levelcast.settings import LiveSettings
from levelcast.sources.csv import append_csv, read_csv, write_csv
from levelcast.sources.database import SensorDatabase
from levelcast.sources.files import SharedPath
from levelcast.sources.model_store import ModelStore
from levelcast.sources.scratch import materialize, create_local_df
from levelcast.sources.table import Table

log = logging.getLogger(__name__)

_LOG_SCHEMA = (
    "station_id string, location_id bigint, time timestamp, risk_score double, risk_level string, "
    "predicted_hazard_ts timestamp, meta_json string, logged_at timestamp"
)


class PredictionStore(Protocol):
    """Storage backend for predictions: a ``Table`` or a database's prediction table."""

    def read(self) -> DataFrame:
        """Return all stored predictions."""

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` atomically."""


@dataclass(frozen=True)
class RunCounts:
    fetched_rows: int
    fetched_stations: int
    built_stations: int
    kept: int

    @property
    def skipped_stations(self) -> int:
        return self.fetched_stations - self.built_stations


@dataclass(frozen=True)
class LiveRunResult:
    """Predictions before (``scored``) and after (``kept``) deduplication, with per-stage counts."""

    scored: DataFrame
    kept: DataFrame
    counts: RunCounts


@dataclass(frozen=True)
class LiveJob:
    """Scores ``readings`` with the model in ``model_dir``. Each run depends only on persisted state.

    When loaded from a ``database``, ``readings`` covers a single lookback window, so scheduled runs
    fetch their readings separately.
    """

    readings: DataFrame
    fleet: Fleet
    model_dir: str
    output_dir: str
    settings: LiveSettings
    database: SensorDatabase | None = None

    @classmethod
    def from_database(
        cls,
        database: SensorDatabase,
        model_dir: str,
        output_dir: str,
        settings: LiveSettings,
    ) -> "LiveJob":
        readings = database.readings(
            settings.lookback_start, settings.clock, settings.type_pattern
        )
        return cls(
            readings, database.fleet(), model_dir, output_dir, settings, database
        )

    def run(self, store: PredictionStore) -> LiveRunResult:
        """Preview, deduplicate, log and insert predictions. Writes nothing if there is nothing to score."""
        result = self.prepare(store)
        if result.counts.kept:
            store.append(to_prediction_schema(result.kept))
        log.info("Inserted %d predictions", result.counts.kept)
        return result

    def prepare(self, store: PredictionStore) -> LiveRunResult:
        """Score, deduplicate and log predictions before the insert, so they are logged even if it fails."""
        bundle = self._load_model()
        # Materialize so that the source, which keeps changing, is read only once.
        bins = materialize(self._bins(bundle))
        scored_df, scored_count = self._score(bins, bundle)
        # Materialize: if recomputed after the insert, these rows would be dropped as their own duplicates.
        deduplicated_df = materialize(
            suppress_duplicates(scored_df, store.read(), self.settings).select(
                scored_df.columns
            )
        )
        fetched_counts = bins.selectExpr(
            "nvl(sum(readings), 0)", "count(DISTINCT station_id)"
        ).first()
        counts = RunCounts(*fetched_counts, scored_count, deduplicated_df.count())
        log.info("%s, %d stations skipped", counts, counts.skipped_stations)
        if counts.kept:
            log_df = deduplicated_df.withColumn(
                "logged_at", F.expr(instant(datetime.now(UTC)))
            )
            append_csv(log_df, f"{self.output_dir}/{PREDICTION_LOG}")
        return LiveRunResult(scored_df, deduplicated_df, counts)

    def preview(self) -> DataFrame:
        """Dry run: return every sensor's prediction without deduplicating, logging or inserting."""
        bundle = self._load_model()
        return self._score(self._bins(bundle), bundle)[0]

    def read_log(self) -> DataFrame:
        """Return every prediction logged for insertion, with the time of its run."""
        spark = self.readings.sparkSession
        path = f"{self.output_dir}/{PREDICTION_LOG}"
        if not SharedPath(spark, path).exists():
            return create_local_df(spark, [], _LOG_SCHEMA)
        return read_csv(spark, path, _LOG_SCHEMA)

    def catch_up(self, store: Table, schedule: Schedule) -> DataFrame:
        """Backfill the runs of ``schedule`` in order, each using only the readings up to its run time.

        Each commit is tagged with its run time, so an interrupted backfill resumes at the first
        unfinished run. Returns the rows stored by the schedule's runs, with their ``run_time``.
        """
        commit_tags = {clock: f"run_{epoch_micros(clock)}" for clock in schedule.clocks}
        pending = [
            clock for clock, tag in commit_tags.items() if not store.has_commit(tag)
        ]
        if pending:
            bundle = self._load_model()
            features = self._scheduled_features(
                replace(schedule, first=pending[0]), bundle
            )
            scored_df = materialize(
                build_candidate_predictions(
                    features, bundle, self.settings, ["run_time"]
                )
            )
            for clock in pending:
                run_df = scored_df.filter(f"run_time = {instant(clock)}")
                deduplicated_df = suppress_duplicates(
                    run_df, store.read(), replace(self.settings, clock=clock)
                )
                store.append(to_prediction_schema(deduplicated_df), commit_tags[clock])
        run_dfs = (
            store.read_commit(tag).withColumn("run_time", F.expr(instant(clock)))
            for clock, tag in commit_tags.items()
        )
        return reduce(DataFrame.union, run_dfs)

    def backtest(self, schedule: Schedule) -> DataFrame:
        """Replay the runs of ``schedule`` and pair each prediction with the level observed afterwards."""
        bundle = self._load_model()
        features = self._scheduled_features(schedule, bundle)
        scored_df = predict(
            features, bundle, ["run_time", "station_id"], self.settings.bands
        )
        step = bundle.metadata.step_minutes
        horizon = bundle.metadata.prediction_horizon_minutes
        outcome_start = schedule.lookback_start(self.settings) + timedelta(
            minutes=horizon - step
        )
        outcome_end = schedule.last + timedelta(minutes=horizon + step)
        outcome_readings = self._readings_for(schedule).filter(
            f"time_stamp >= {instant(outcome_start)} AND time_stamp < {instant(outcome_end)}"
        )
        observed_df = self.fleet.attach(
            outcome_readings, self.fleet.placed_sensors(self.settings.type_pattern)
        )
        tasks = schedule.tasks(self.fleet, self.settings, step)
        outcomes_df = backtest(
            scored_df, observed_df, bundle.metadata.hazard_threshold, step, tasks
        )
        return outcomes_df.select(
            "run_time",
            "station_id",
            "time",
            "risk_score",
            "risk_level",
            "observed_level",
            "hazard",
        )

    def _load_model(self) -> ModelBundle:
        return ModelStore(self.readings.sparkSession, self.model_dir).load()

    def _bins(self, bundle: ModelBundle) -> DataFrame:
        return bin_live_readings(
            get_live_readings(self.readings, self.fleet, self.settings),
            bundle.metadata.step_minutes,
        )

    def _scheduled_features(self, schedule: Schedule, bundle: ModelBundle) -> DataFrame:
        readings = self._readings_for(schedule)
        return build_scheduled_features(
            readings, self.fleet, schedule, self.settings, bundle.metadata.step_minutes
        )

    def _readings_for(self, schedule: Schedule) -> DataFrame:
        if not self.database:
            return self.readings
        return self.database.readings(
            schedule.lookback_start(self.settings),
            schedule.last,
            self.settings.type_pattern,
        )

    def _score(self, bins: DataFrame, bundle: ModelBundle) -> tuple[DataFrame, int]:
        scored_df = materialize(
            build_candidate_predictions(
                live_features(bins, bundle.metadata.step_minutes), bundle, self.settings
            )
        )
        scored_count = scored_df.count()
        if scored_count and self.settings.save_preview:
            write_csv(scored_df, f"{self.output_dir}/{LIVE_PREVIEW}")
        return scored_df, scored_count
