"""Hazard forecasting for water-level sensors: train, score, report and watch."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import MISSING, fields
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from levelcast.operators.sensors import Fleet
from levelcast.operators.station_lines import audit_files, extract_file_headers
from levelcast.plans import (
    drift_check,
    evidence,
    file_scoring,
    ingest,
    maintenance,
    training,
)
from levelcast.plans.live_scoring import LiveJob
from levelcast.plans.outputs import CELL_AUDIT, FILE_AUDIT
from levelcast.queries.catalog import all_queries
from levelcast.session import build_session
from levelcast.settings import (
    DatasetSettings,
    DriftSettings,
    ForestSettings,
    IngestSettings,
    LiveSettings,
    LogisticSettings,
    RiskBands,
)
from levelcast.sources.csv import write_csv
from levelcast.sources.data_folder import SCHEMAS, DataFolder
from levelcast.sources.database import SensorDatabase
from levelcast.sources.model_store import ModelStore
from levelcast.sources.scratch import materialize
from levelcast.sources.station_files import list_files, number_lines, watch_files
from levelcast.streaming.bins import StationFileBins
from levelcast.streaming.job import StreamJob
from levelcast.streaming.retraining import HotSwapLiveRisk

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame]

_PATHS = {
    "input": "folder with one CSV file per station",
    "output": "where the results go",
    "model": "model folder",
    "readings": "CSV file, or folder of CSV parts, with the readings to score",
    "dataset": "the saved training dataset",
    "data": "folder of Parquet tables",
    "predictions": "table folder that holds the predictions instead of a database",
    "inbox": "folder in which Parquet files of sensor readings arrive",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("levelcast").setLevel(options.log_level.upper())
    spark = spark or build_session(
        overrides=dict(setting.split("=", 1) for setting in options.conf)
    )
    options.command(spark, options).show(truncate=40)


def _audit(spark: SparkSession, options: Options) -> DataFrame:
    """Validate every file and cell in a station folder before a run."""
    settings = _build_settings(IngestSettings, options)
    lines_df = number_lines(list_files(spark, options.input, suffix=""))
    write_csv(
        ingest.audit_and_quarantine(lines_df, options.output, settings),
        f"{options.output}/{CELL_AUDIT}",
    )
    file_audit_df = materialize(
        audit_files(lines_df, extract_file_headers(lines_df), settings.time_formats)
    )
    write_csv(file_audit_df, f"{options.output}/{FILE_AUDIT}")
    return file_audit_df


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest a folder of station files into a single table of cleaned readings."""
    settings = _build_settings(IngestSettings, options)
    return ingest.ingest_station_files(
        spark, options.input, options.output, settings
    ).readings


def _build_dataset(spark: SparkSession, options: Options) -> DataFrame:
    """Turn a folder of station files into the labelled training dataset."""
    settings = _build_settings(DatasetSettings, options), _build_settings(
        IngestSettings, options
    )
    return training.build_training_dataset(
        spark, options.input, options.output, *settings
    ).rows


def _train(spark: SparkSession, options: Options) -> DataFrame:
    """Train logistic regression and random forest models on station files, and save the better one."""
    settings = _build_settings(DatasetSettings, options), _build_settings(
        IngestSettings, options
    )
    candidates = _build_settings(LogisticSettings, options), _build_settings(
        ForestSettings, options
    )
    return training.train_and_select(
        spark, options.input, options.model, options.output, *settings, candidates
    )


def _train_live(spark: SparkSession, options: Options) -> DataFrame:
    """Train on raw sensor readings instead of station files, and save the dataset and the better model."""
    settings = _build_settings(LiveSettings, options)
    readings_df, sensor_tables = _read_sensor_tables(spark, options, settings)
    candidates = _build_settings(LogisticSettings, options), _build_settings(
        ForestSettings, options
    )
    return training.train_live(
        readings_df, sensor_tables, options.model, options.output, settings, candidates
    )


def _score_file(spark: SparkSession, options: Options) -> DataFrame:
    """Score every station in a readings file, and report how many rows were dropped for invalid timestamps."""
    paths = (options.readings, options.model, options.output)
    bands = _build_settings(RiskBands, options)
    time_formats = (*options.time_formats, *file_scoring.COMMON_TIME_FORMATS)
    return file_scoring.score_file_with_audit(
        spark, *paths, bands, options.resample, time_formats
    )


def _score_live(spark: SparkSession, options: Options) -> DataFrame:
    """Score the live sensors once and store the deduplicated predictions."""
    settings = _build_settings(
        LiveSettings, options, bands=_build_settings(RiskBands, options)
    )
    if options.predictions:
        store = maintenance.prediction_table(spark, options.predictions)
    else:
        store = SensorDatabase(
            spark, options.database_url, connections=options.connections
        ).predictions()
    return (
        LiveJob(
            *_read_sensor_tables(spark, options, settings),
            options.model,
            options.output,
            settings,
        )
        .run(store)
        .kept
    )


def _tidy_predictions(spark: SparkSession, options: Options) -> DataFrame:
    """Deduplicate a file-based prediction table and recompute its risk levels from the configured bands."""
    table = maintenance.prediction_table(spark, options.predictions)
    maintenance.compact_predictions(table)
    return maintenance.reband_predictions(table, _build_settings(RiskBands, options))


def _evidence(spark: SparkSession, options: Options) -> DataFrame:
    """Evaluate a saved model on the test split of a saved dataset."""
    return evidence.evidence_report(
        spark, options.dataset, options.model, options.output
    )


def _drift(spark: SparkSession, options: Options) -> DataFrame:
    """Check live readings for drift against the level signal of a saved dataset."""
    settings = _build_settings(DriftSettings, options)
    readings_df, sensor_tables = _read_sensor_tables(spark, options, settings)
    return drift_check.drift_report(
        options.dataset, readings_df, sensor_tables, options.output, settings
    )


def _watch_files(spark: SparkSession, options: Options) -> DataFrame:
    """Clean and bin station files as they arrive."""
    stream_df = watch_files(spark, options.input, f"{options.output}/arrivals")
    return _run_streaming_job(
        StationFileBins(spark, options.output), stream_df, options
    )


def _watch_sensors(spark: SparkSession, options: Options) -> DataFrame:
    """Score sensor readings as they arrive, always using the latest saved model."""
    settings = LiveSettings(bands=_build_settings(RiskBands, options))
    sensor_tables = DataFolder(spark, options.data).fleet()
    model_store = ModelStore(spark, options.model)
    job = HotSwapLiveRisk(spark, options.output, sensor_tables, model_store, settings)
    return _run_streaming_job(
        job,
        spark.readStream.schema(SCHEMAS["sensor_reading"]).parquet(options.inbox),
        options,
    )


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query on a data folder."""
    query = all_queries()[options.name]
    requires_clock = "clock" in inspect.signature(query).parameters
    if requires_clock and not options.clock:
        raise ValueError(
            f"the query {options.name} needs --clock, the time at which the tables were exported"
        )
    result_df = (
        query(spark, options.data, clock=options.clock)
        if requires_clock
        else query(spark, options.data)
    )
    if not options.output:
        return result_df
    result_df.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _run_streaming_job(
    job: StreamJob, stream_df: DataFrame, options: Options
) -> DataFrame:
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.writer(stream_df).trigger(**trigger).start().awaitTermination()
    return job.result()


def _read_sensor_tables(
    spark: SparkSession, options: Options, settings: LiveSettings | DriftSettings
) -> tuple[DataFrame, Fleet]:
    if options.data:
        folder = DataFolder(spark, options.data)
        return folder.table("sensor_reading"), folder.fleet()
    database = SensorDatabase(
        spark, options.database_url, connections=options.connections
    )
    return (
        database.readings(
            settings.lookback_start, settings.clock, settings.type_pattern
        ),
        database.fleet(),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="levelcast", description=__doc__, allow_abbrev=False
    )
    parser.add_argument("--log-level", default="INFO")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, paths: Sequence[str], *settings: type
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, allow_abbrev=False
        )
        sub.set_defaults(command=command)
        for path in paths:
            sub.add_argument(f"--{path}", required=True, help=_PATHS[path])
        for settings_cls in settings:
            _add_settings_arguments(sub, settings_cls)
        return sub

    add_command("audit", _audit, ["input", "output"], IngestSettings)
    add_command("ingest", _ingest, ["input", "output"], IngestSettings)
    add_command(
        "build-dataset",
        _build_dataset,
        ["input", "output"],
        IngestSettings,
        DatasetSettings,
    )
    model_settings = (LogisticSettings, ForestSettings)
    add_command(
        "train",
        _train,
        ["input", "model", "output"],
        IngestSettings,
        DatasetSettings,
        *model_settings,
    )
    train_live = add_command(
        "train-live", _train_live, ["model", "output"], *model_settings
    )
    train_live.add_argument(
        "--clock", type=_moment, default=argparse.SUPPRESS, help="default: now"
    )
    train_live.add_argument(
        "--lookback-hours",
        type=int,
        default=training.LIVE_TRAINING_HOURS,
        help="default: a week",
    )
    score_file = add_command(
        "score-file", _score_file, ["readings", "model", "output"], RiskBands
    )
    score_file.add_argument(
        "--resample",
        action="store_true",
        help="score the last bin instead of six raw rows",
    )
    score_file.add_argument(
        "--time-formats",
        nargs="+",
        default=(),
        help="Spark datetime patterns of further forms",
    )
    score_live = add_command(
        "score-live", _score_live, ["model", "output"], LiveSettings, RiskBands
    )
    score_live.add_argument("--predictions", help=_PATHS["predictions"])
    add_command("tidy-predictions", _tidy_predictions, ["predictions"], RiskBands)
    add_command("evidence", _evidence, ["dataset", "model", "output"])
    drift = add_command("drift", _drift, ["dataset", "output"], DriftSettings)
    for sub in (train_live, score_live, drift):
        sub.add_argument(
            "--database-url",
            default=os.getenv("DATABASE_URL"),
            help="JDBC URL; default: $DATABASE_URL",
        )
        sub.add_argument(
            "--connections",
            type=int,
            default=SensorDatabase.connections,
            help="default: %(default)s",
        )
        sub.add_argument(
            "--data",
            help="folder with the sensor tables as Parquet, instead of the database",
        )
    watch_files = add_command("watch-files", _watch_files, ["input", "output"])
    watch_sensors = add_command(
        "watch-sensors", _watch_sensors, ["inbox", "data", "model", "output"], RiskBands
    )
    for sub in (watch_files, watch_sensors):
        sub.add_argument(
            "--every",
            help="run on at this interval, such as '1 minute'; default: catch up and stop",
        )
    query = add_command("query", _query, ["data"])
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--clock",
        type=_moment,
        help="time of the export, for the queries on live readings",
    )
    query.add_argument("--output", help="new folder for the whole result, as Parquet")
    return parser


def _add_settings_arguments(
    parser: argparse.ArgumentParser, settings_cls: type
) -> None:
    """Add a CLI option for each field of a settings dataclass that has a supported type."""
    group = parser.add_argument_group(
        settings_cls.__name__, settings_cls.__doc__.replace("``", "")
    )
    type_kwargs = {
        **{scalar_type: {"type": scalar_type} for scalar_type in (int, float, str)},
        bool: {"action": argparse.BooleanOptionalAction},
        datetime: {"type": _moment},
        tuple[str, ...]: {"nargs": "+"},
    }
    for field in fields(settings_cls):
        if field.type in type_kwargs:
            default = "now" if field.default is MISSING else field.default
            flag = "--" + field.name.replace("_", "-")
            group.add_argument(
                flag,
                default=argparse.SUPPRESS,
                help=f"default: {default}",
                **type_kwargs[field.type],
            )


def _build_settings(
    settings_cls: type, options: Options, **nested_settings: Any
) -> Any:
    overrides = {
        field.name: getattr(options, field.name)
        for field in fields(settings_cls)
        if field.name in options
    }
    return settings_cls(**overrides, **nested_settings)


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
